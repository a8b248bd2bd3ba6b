-- The typed snapshot of every poll with a usable price.
WITH documents AS (
    SELECT *,
        CASE WHEN json_valid(body) AND NOT regexp_matches(body, '":\s*-?(NaN|Infinity)')
            THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM polls)
    WHERE http_status BETWEEN 200 AND 299
)
SELECT seq, session_id, symbol,
    timezone('UTC', try_strptime(doc ->> '$.timestamp', '%Y-%m-%d %H:%M:%S')) AS timestamp,
    CASE WHEN isfinite(TRY_CAST(doc ->> '$.last' AS DOUBLE))
        THEN (doc ->> '$.last')::DOUBLE END AS last,
    CASE WHEN isfinite(TRY_CAST(doc ->> '$.ma5' AS DOUBLE))
        THEN (doc ->> '$.ma5')::DOUBLE END AS ma5,
    CASE WHEN isfinite(TRY_CAST(doc ->> '$.ma10' AS DOUBLE))
        THEN (doc ->> '$.ma10')::DOUBLE END AS ma10,
    CASE WHEN isfinite(TRY_CAST(doc ->> '$.ma30' AS DOUBLE))
        THEN (doc ->> '$.ma30')::DOUBLE END AS ma30,
    CASE WHEN isfinite(TRY_CAST(doc ->> '$.ema5' AS DOUBLE))
        THEN (doc ->> '$.ema5')::DOUBLE END AS ema5,
    CASE WHEN isfinite(TRY_CAST(doc ->> '$.ema10' AS DOUBLE))
        THEN (doc ->> '$.ema10')::DOUBLE END AS ema10,
    CASE WHEN isfinite(TRY_CAST(doc ->> '$.ema30' AS DOUBLE))
        THEN (doc ->> '$.ema30')::DOUBLE END AS ema30,
    CASE WHEN isfinite(TRY_CAST(doc ->> '$.rsi' AS DOUBLE))
        THEN (doc ->> '$.rsi')::DOUBLE END AS rsi
FROM documents
WHERE last IS NOT NULL
