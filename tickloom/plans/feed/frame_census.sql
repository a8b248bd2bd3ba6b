-- Each connection's frames by what becomes of them.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS doc
    FROM (SELECT DISTINCT * FROM feed_frames)
),
kinds AS (
    SELECT *,
        CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (doc ->> '$.channel') IS NULL THEN 'no_channel'
            WHEN (doc ->> '$.channel') <> 'ticker' THEN 'other_channel'
            WHEN json_type(doc, '$.data[0]') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
            ELSE 'relayed' END AS kind
    FROM documents
)
SELECT connection_id, kind, count(*) AS frames,
    sum(CASE WHEN kind = 'relayed' THEN json_array_length(doc, '$.data') - 1 ELSE 0 END)::BIGINT
        AS discarded_payloads,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM kinds
GROUP BY connection_id, kind
