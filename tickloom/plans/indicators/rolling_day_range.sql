-- Each tick's price range over the trailing 24 hours.
WITH used AS (
    SELECT *, floor(epoch(timestamp))::BIGINT AS epoch_second
    FROM ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(last)
)
SELECT seq, symbol, min(last) OVER one_day AS low_24h, max(last) OVER one_day AS high_24h,
    avg(last) OVER one_day AS mean_24h, count(*) OVER one_day AS ticks_24h
FROM used
WINDOW one_day AS (PARTITION BY symbol ORDER BY epoch_second RANGE 86400 PRECEDING)
