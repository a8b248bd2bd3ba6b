-- Each symbol's latest 120 valid snapshots.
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
)
SELECT symbol, position, seq, updates, timestamp, last, ma5, ma10, ma30
FROM history
