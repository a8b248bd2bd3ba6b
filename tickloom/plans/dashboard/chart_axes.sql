-- The value range of each chart, and the points of each line.
WITH valid AS (
    SELECT seq, symbol, timestamp, last,
        CASE WHEN isfinite(ma5) THEN ma5 END AS ma5,
        CASE WHEN isfinite(ma10) THEN ma10 END AS ma10,
        CASE WHEN isfinite(ma30) THEN ma30 END AS ma30
    FROM snapshots
    WHERE isfinite(last)
),
recent AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS updates
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) <= 120
),
history AS (
    SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY seq) - 1)::INTEGER AS position,
        count(*) OVER (PARTITION BY symbol) AS kept
    FROM recent
),
pooled AS (
    SELECT symbol, position, kept,
        unnest(['last', 'ma5', 'ma10', 'ma30']) AS series, unnest([last, ma5, ma10, ma30]) AS value
    FROM history
)
SELECT symbol, series, count(value) AS points, count(value) >= 2 AS drawn,
    CASE WHEN sum(count(value)) OVER chart >= 2 THEN min(min(value)) OVER chart END AS axis_min,
    CASE WHEN sum(count(value)) OVER chart >= 2 THEN max(max(value)) OVER chart END AS axis_max
FROM pooled
GROUP BY symbol, series
WINDOW chart AS (PARTITION BY symbol)
