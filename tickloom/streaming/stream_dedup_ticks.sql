-- The first copy of every tick that came in time.
WITH flagged AS (
    SELECT *,
        epoch_us(max(timestamp) OVER (PARTITION BY symbol ORDER BY seq)) - epoch_us(timestamp)
            > 120000000 AS late
    FROM ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
)
SELECT min(seq) AS seq,
    symbol, bid, bid_qty, ask, ask_qty, last, volume, vwap, low, high, change, change_pct,
    timestamp
FROM flagged
WHERE NOT late
GROUP BY ALL
