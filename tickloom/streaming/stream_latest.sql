-- Each symbol's newest tick and its number of ticks.
SELECT seq, symbol, bid, bid_qty, ask, ask_qty, last, volume, vwap, low, high, change, change_pct,
    timestamp, count(*) OVER (PARTITION BY symbol) AS tick_count
FROM ticks
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC NULLS LAST, seq DESC) = 1
