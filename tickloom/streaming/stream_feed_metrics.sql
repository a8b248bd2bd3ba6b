-- Volume and health for each minute of arrivals.
WITH judged AS (
    SELECT *, coalesce(isfinite(last), false) AS usable FROM ticks
)
SELECT to_timestamp(floor(epoch(received_at) / 60) * 60) AS minute_start, count(*) AS input_rows,
    count(*) FILTER (NOT usable) AS invalid_rows,
    count(*) FILTER (timestamp IS NULL) AS undated_rows, max(timestamp) AS newest_event,
    CASE WHEN first(usable ORDER BY seq DESC) THEN 'LIVE' ELSE 'INVALID PAYLOAD' END AS health
FROM judged
GROUP BY minute_start
