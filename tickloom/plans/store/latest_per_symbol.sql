-- Each symbol's newest whole tick.
SELECT seq, symbol, bid, bid_qty, ask, ask_qty, last, volume, vwap, low, high, change, change_pct,
    timestamp
FROM ticks
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC NULLS LAST, seq DESC) = 1
