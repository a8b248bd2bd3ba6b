-- Every member name and JSON type in the raw lines.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS doc
    FROM tick_lines
),
members AS (
    SELECT seq, unnest(json_keys(doc)) AS field, unnest(json_type(doc, '$.*')) AS kind,
        generate_subscripts(json_keys(doc), 1) AS place
    FROM documents
    WHERE json_type(doc) = 'OBJECT'
),
final_members AS (
    SELECT * FROM members QUALIFY place = max(place) OVER (PARTITION BY seq, field)
)
SELECT field,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS line_count, min(seq) AS first_seq, max(seq) AS last_seq,
    field IN ('symbol', 'bid', 'bid_qty', 'ask', 'ask_qty', 'last', 'volume', 'vwap', 'low',
        'high', 'change', 'change_pct', 'timestamp') AS declared
FROM final_members
GROUP BY ALL
