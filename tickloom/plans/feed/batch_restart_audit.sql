-- Each streaming query's runs of batch numbers.
WITH steps AS (
    SELECT *, lag(batch_number) OVER (PARTITION BY query_name ORDER BY seq) AS earlier
    FROM (SELECT DISTINCT * FROM batch_posts)
    WHERE batch_number IS NOT NULL
),
runs AS (
    SELECT *,
        count(*) FILTER (earlier IS NULL OR batch_number < earlier)
            OVER (PARTITION BY query_name ORDER BY seq) AS run_number
    FROM steps
)
SELECT query_name, run_number, count(*) AS posts,
    first(batch_number ORDER BY seq) AS first_batch,
    first(batch_number ORDER BY seq DESC) AS last_batch,
    first(received_at ORDER BY seq) AS started_at,
    first(received_at ORDER BY seq DESC) AS ended_at,
    count(*) FILTER (batch_number = earlier) AS replayed,
    last_batch - first_batch + 1 - count(DISTINCT batch_number) AS skipped
FROM runs
GROUP BY query_name, run_number
