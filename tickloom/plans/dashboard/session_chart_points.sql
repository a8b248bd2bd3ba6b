-- The normalised points of the chart lines over each session's latest good polls.
WITH documents AS (
    SELECT seq, session_id,
        CASE WHEN json_valid(body) AND NOT regexp_matches(body, '":\s*-?(NaN|Infinity)')
            THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM polls)
    WHERE http_status BETWEEN 200 AND 299
),
recent AS (
    SELECT * FROM documents
    WHERE isfinite(TRY_CAST(doc ->> '$.last' AS DOUBLE))
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq DESC) <= 120
),
history AS (
    SELECT *, (row_number() OVER (PARTITION BY session_id ORDER BY seq) - 1)::INTEGER AS position,
        count(*) OVER (PARTITION BY session_id) AS kept
    FROM recent
),
pooled AS (
    SELECT *, TRY_CAST(doc ->> series AS DOUBLE) AS value
    FROM (SELECT *, unnest(['last', 'ma5', 'ma10', 'ma30']) AS series FROM history)
),
scaled AS (
    SELECT *, min(value) OVER chart AS lo, max(value) OVER chart AS hi
    FROM pooled
    WHERE isfinite(value)
    WINDOW chart AS (PARTITION BY session_id)
)
SELECT session_id, series, position, value, position / greatest(kept - 1, 1) AS x,
    CASE WHEN hi = lo THEN 0 ELSE (value - lo) / (hi - lo) END AS y
FROM scaled
QUALIFY count(*) OVER (PARTITION BY session_id, series) >= 2
