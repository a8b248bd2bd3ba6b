-- The normalised points of the chart lines.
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
),
scaled AS (
    SELECT *, min(value) OVER chart AS lo, max(value) OVER chart AS hi
    FROM pooled
    WHERE value IS NOT NULL
    WINDOW chart AS (PARTITION BY symbol)
)
SELECT symbol, series, position, value, position / greatest(kept - 1, 1) AS x,
    CASE WHEN hi = lo THEN 0 ELSE (value - lo) / (hi - lo) END AS y
FROM scaled
QUALIFY count(*) OVER (PARTITION BY symbol, series) >= 2
