-- A dashboard's state after each poll.
WITH documents AS (
    SELECT *,
        CASE WHEN json_valid(body) AND NOT regexp_matches(body, '":\s*-?(NaN|Infinity)')
            THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM polls)
),
judged AS (
    SELECT seq, session_id,
        CASE WHEN http_status IS NULL THEN 'FAILED'
            WHEN http_status NOT BETWEEN 200 AND 299 THEN 'HTTP ' || http_status
            WHEN doc IS NULL THEN 'FAILED'
            WHEN isfinite(TRY_CAST(doc ->> '$.last' AS DOUBLE)) THEN 'LIVE'
            ELSE 'INVALID PAYLOAD' END AS health,
        CASE WHEN health = 'LIVE' THEN (doc ->> '$.last')::DOUBLE END AS last
    FROM documents
),
steps AS (
    SELECT seq, lag(last) OVER (PARTITION BY session_id ORDER BY seq) AS previous,
        last - previous AS change, coalesce(change >= 0, true) AS up
    FROM judged
    WHERE health = 'LIVE'
)
SELECT seq, session_id, health, count(last) OVER so_far AS updates,
    last_value(last IGNORE NULLS) OVER so_far AS shown_last,
    change, 100 * change / nullif(previous, 0) AS change_pct, up
FROM judged LEFT JOIN steps USING (seq)
WINDOW so_far AS (PARTITION BY session_id ORDER BY seq)
