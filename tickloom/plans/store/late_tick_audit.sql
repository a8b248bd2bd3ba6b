-- How many ticks each lateness limit would drop.
WITH lags AS (
    SELECT symbol,
        (epoch_us(max(timestamp) OVER (PARTITION BY symbol ORDER BY seq)) - epoch_us(timestamp))
            / 1e6 AS lag_seconds
    FROM ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
),
trials AS (
    SELECT *, unnest([0, 5, 30, 120, 600]) AS limit_seconds FROM lags
)
SELECT symbol, limit_seconds, count(*) AS tick_count,
    count(*) FILTER (lag_seconds > limit_seconds) AS dropped, max(lag_seconds) AS max_lag_seconds
FROM trials
GROUP BY symbol, limit_seconds
