-- Prices far from the median of their symbol and hour.
WITH used AS (
    SELECT * FROM ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(last)
),
centred AS (
    SELECT *, median(last) OVER one_hour AS median_last
    FROM used
    WINDOW one_hour AS (PARTITION BY symbol, floor(epoch(timestamp) / 3600))
    QUALIFY count(*) OVER one_hour >= 5
)
SELECT seq, symbol, timestamp, last, median_last,
    median(abs(last - median_last)) OVER one_hour AS mad
FROM centred
WINDOW one_hour AS (PARTITION BY symbol, floor(epoch(timestamp) / 3600))
QUALIFY abs(last - median_last) > greatest(10 * mad, 0.05 * abs(median_last))
