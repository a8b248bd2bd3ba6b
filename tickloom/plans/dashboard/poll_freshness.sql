-- The age of what dashboards show, by symbol and hour.
WITH documents AS (
    SELECT *,
        CASE WHEN json_valid(body) AND NOT regexp_matches(body, '":\s*-?(NaN|Infinity)')
            THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM polls)
    WHERE http_status BETWEEN 200 AND 299
),
used AS (
    SELECT *,
        timezone('UTC', try_strptime(doc ->> '$.timestamp', '%Y-%m-%d %H:%M:%S')) AS shown
    FROM documents
    WHERE shown IS NOT NULL
),
aged AS (
    SELECT *, (epoch_us(polled_at) - epoch_us(shown)) / 1e6 AS age_seconds,
        shown = lag(shown) OVER (PARTITION BY session_id ORDER BY seq) AS repeated
    FROM used
)
SELECT symbol, to_timestamp(floor(epoch(polled_at) / 3600) * 3600) AS hour_start,
    count(*) AS poll_count, count(*) FILTER (repeated) AS repeats,
    count(DISTINCT session_id) AS sessions,
    avg(age_seconds) AS mean_age_seconds, max(age_seconds) AS max_age_seconds
FROM aged
GROUP BY symbol, hour_start
