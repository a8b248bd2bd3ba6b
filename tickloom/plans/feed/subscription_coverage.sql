-- What each connection requested against what it delivered.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS doc
    FROM (SELECT DISTINCT * FROM feed_frames)
),
payloads AS (
    SELECT seq, connection_id, received_at, doc -> '$.data[0]' AS doc
    FROM documents
    WHERE (doc ->> '$.channel') = 'ticker' AND json_type(doc, '$.data[0]') = 'OBJECT'
),
requested AS (
    SELECT DISTINCT connection_id, unnest(list_distinct(params.symbol)) AS symbol
    FROM subscriptions
    WHERE method = 'subscribe' AND params.channel = 'ticker'
),
delivered AS (
    SELECT connection_id, doc ->> '$.symbol' AS symbol,
        count(*) AS frames, max(received_at) AS last_received
    FROM payloads
    WHERE json_type(doc, '$.symbol') = 'VARCHAR'
    GROUP BY ALL
)
SELECT connection_id, symbol,
    CASE WHEN delivered.symbol IS NULL THEN 'silent'
        WHEN requested.symbol IS NULL THEN 'unrequested'
        ELSE 'served' END AS status,
    coalesce(frames, 0) AS frames, last_received
FROM requested FULL JOIN delivered USING (connection_id, symbol)
