-- The first thing wrong with each tick.
SELECT seq, symbol,
    CASE WHEN symbol IS NULL AND timestamp IS NULL
            AND coalesce(bid, bid_qty, ask, ask_qty, last, volume, vwap, low, high, change,
                change_pct) IS NULL THEN 'unparsed'
        WHEN coalesce(symbol, '') = '' THEN 'no_symbol'
        WHEN timestamp IS NULL THEN 'no_timestamp'
        WHEN last IS NULL OR NOT isfinite(last) OR last <= 0 THEN 'bad_price'
        WHEN isfinite(bid) AND isfinite(ask) AND bid > ask THEN 'crossed_quote'
        WHEN isfinite(low) AND last < low OR isfinite(high) AND last > high THEN 'out_of_range'
        ELSE 'ok' END AS verdict
FROM ticks
