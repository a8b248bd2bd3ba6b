-- The record last posted for each symbol.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM record_posts)
),
accepted AS (
    SELECT
        CASE WHEN json_type(doc, '$.symbol') = 'VARCHAR' THEN doc ->> '$.symbol' END AS symbol,
        seq, body,
        CASE WHEN json_type(doc, '$.last') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.last')::DOUBLE END AS last,
        CASE WHEN json_type(doc, '$.rsi1m') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.rsi1m')::DOUBLE END AS rsi1m,
        CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR'
            THEN doc ->> '$.timestamp' END AS timestamp
    FROM documents
    WHERE json_type(doc) = 'OBJECT'
)
SELECT *, count(*) OVER (PARTITION BY symbol) AS posts
FROM accepted
QUALIFY seq = max(seq) OVER (PARTITION BY symbol)
