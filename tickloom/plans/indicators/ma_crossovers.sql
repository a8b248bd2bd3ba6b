-- The seconds in which the 30-second average passes the 120-second one.
WITH used AS (
    SELECT *, floor(epoch(timestamp))::BIGINT AS epoch_second
    FROM ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(last)
),
means AS (
    SELECT DISTINCT ON (symbol, epoch_second) symbol, to_timestamp(epoch_second) AS timestamp,
        avg(last) OVER (PARTITION BY symbol ORDER BY epoch_second RANGE 30 PRECEDING) AS ma30s,
        avg(last) OVER (PARTITION BY symbol ORDER BY epoch_second RANGE 120 PRECEDING) AS ma3m
    FROM used
),
sides AS (
    SELECT *, CASE WHEN ma30s > ma3m THEN 'up' ELSE 'down' END AS direction
    FROM means
    WHERE abs(ma30s - ma3m) > 1e-9 * greatest(abs(ma30s), abs(ma3m))
)
SELECT symbol, timestamp, direction, ma30s, ma3m
FROM sides
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY timestamp)
