-- The stored ticks, and the first line of each tick that they lack.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS doc
    FROM tick_lines
),
parsed AS (
    SELECT seq,
        CASE WHEN json_type(doc, '$.symbol') = 'VARCHAR' THEN doc ->> '$.symbol' END AS symbol,
        CASE WHEN json_type(doc, '$.last') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.last')::DOUBLE END AS last,
        CASE WHEN regexp_full_match(doc ->> '$.timestamp', '[\d-]{10}T[\d:.]{8,}(Z|[+-][\d:]+)')
            THEN TRY_CAST(doc ->> '$.timestamp' AS TIMESTAMPTZ) END AS timestamp
    FROM documents
),
used AS (
    SELECT * FROM parsed
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(last)
)
SELECT 'stored' AS origin, seq, symbol, timestamp, last FROM ticks
UNION ALL
SELECT 'line', min(seq), symbol, timestamp, last
FROM used ANTI JOIN ticks USING (symbol, timestamp, last)
GROUP BY symbol, timestamp, last
