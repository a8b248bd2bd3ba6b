-- Each opening buy with the next sell.
WITH signals AS (
    SELECT *,
        CASE WHEN last > ma5 AND last > ema5 AND rsi < 35 THEN 'BUY BIAS'
            WHEN last < ma5 AND last < ema5 AND rsi > 65 THEN 'SELL BIAS'
            ELSE 'HOLD' END AS signal
    FROM snapshots
    WHERE isfinite(last) AND isfinite(ma5) AND isfinite(ema5) AND isfinite(rsi)
        AND last > 0 AND symbol IS NOT NULL AND timestamp IS NOT NULL
),
turns AS (
    SELECT * FROM signals
    WHERE signal <> 'HOLD'
    WINDOW series AS (PARTITION BY symbol ORDER BY timestamp, seq)
    QUALIFY signal <> lag(signal, 1, 'SELL BIAS') OVER series
),
trips AS (
    SELECT symbol, (row_number() OVER series + 1) // 2 AS trip,
        seq AS entry_seq, timestamp AS entry_time, last AS entry_price,
        lead(seq) OVER series AS exit_seq, lead(timestamp) OVER series AS exit_time,
        lead(last) OVER series AS exit_price, exit_price / entry_price AS growth
    FROM turns
    WINDOW series AS (PARTITION BY symbol ORDER BY timestamp, seq)
    QUALIFY signal = 'BUY BIAS'
)
SELECT *,
    CASE WHEN growth IS NOT NULL
        THEN product(growth) OVER (PARTITION BY symbol ORDER BY trip) END AS total_growth
FROM trips
