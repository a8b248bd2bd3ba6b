-- Each symbol's history in at most 120 equal runs of ticks.
WITH used AS (
    SELECT * FROM ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(last)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp, seq) - 1 AS i,
        count(*) OVER (PARTITION BY symbol) AS n
    FROM used
)
SELECT symbol, (i * least(n, 120) // n)::INTEGER AS point, count(*) AS tick_count,
    min(timestamp) AS start_time, max(timestamp) AS end_time,
    min(last) AS min_last, max(last) AS max_last, first(last ORDER BY i DESC) AS close
FROM numbered
GROUP BY symbol, point
