-- The typed tick of every ticker frame whose connection subscribed to its symbol.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS doc
    FROM (SELECT DISTINCT * FROM feed_frames)
),
payloads AS (
    SELECT seq, connection_id, received_at, doc -> '$.data[0]' AS doc
    FROM documents
    WHERE (doc ->> '$.channel') = 'ticker' AND json_type(doc, '$.data[0]') = 'OBJECT'
),
parsed AS (
    SELECT seq, connection_id,
        CASE WHEN json_type(doc, '$.symbol') = 'VARCHAR' THEN doc ->> '$.symbol' END AS symbol,
        CASE WHEN json_type(doc, '$.bid') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.bid')::DOUBLE END AS bid,
        CASE WHEN json_type(doc, '$.bid_qty') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.bid_qty')::DOUBLE END AS bid_qty,
        CASE WHEN json_type(doc, '$.ask') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.ask')::DOUBLE END AS ask,
        CASE WHEN json_type(doc, '$.ask_qty') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.ask_qty')::DOUBLE END AS ask_qty,
        CASE WHEN json_type(doc, '$.last') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.last')::DOUBLE END AS last,
        CASE WHEN json_type(doc, '$.volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.volume')::DOUBLE END AS volume,
        CASE WHEN json_type(doc, '$.vwap') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.vwap')::DOUBLE END AS vwap,
        CASE WHEN json_type(doc, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.low')::DOUBLE END AS low,
        CASE WHEN json_type(doc, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.high')::DOUBLE END AS high,
        CASE WHEN json_type(doc, '$.change') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.change')::DOUBLE END AS change,
        CASE WHEN json_type(doc, '$.change_pct') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.change_pct')::DOUBLE END AS change_pct,
        CASE WHEN regexp_full_match(doc ->> '$.timestamp', '[\d-]{10}T[\d:.]{8,}(Z|[+-][\d:]+)')
            THEN TRY_CAST(doc ->> '$.timestamp' AS TIMESTAMPTZ) END AS timestamp
    FROM payloads
),
requested AS (
    SELECT DISTINCT connection_id, unnest(list_distinct(params.symbol)) AS symbol
    FROM subscriptions
    WHERE method = 'subscribe' AND params.channel = 'ticker'
)
SELECT * FROM parsed SEMI JOIN requested USING (connection_id, symbol)
