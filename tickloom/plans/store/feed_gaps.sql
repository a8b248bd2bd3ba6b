-- Neighbouring ticks more than 120 seconds apart.
WITH used AS (
    SELECT * FROM ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(last)
)
SELECT symbol, lag(timestamp) OVER series AS gap_start, timestamp AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
    lag(last) OVER series AS last_before, last AS last_after
FROM used
WINDOW series AS (PARTITION BY symbol ORDER BY timestamp, seq)
QUALIFY gap_seconds > 120
