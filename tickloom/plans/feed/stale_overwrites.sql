-- The posts that are older than the post they replace.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM record_posts)
),
posts AS (
    SELECT seq,
        CASE WHEN json_type(doc, '$.symbol') = 'VARCHAR' THEN doc ->> '$.symbol' END AS symbol,
        timezone('UTC', try_strptime(doc ->> '$.timestamp', '%Y-%m-%d %H:%M:%S')) AS record_time
    FROM documents
    WHERE json_type(doc) = 'OBJECT'
)
SELECT seq, symbol, record_time,
    lag(seq) OVER arrivals AS replaced_seq, lag(record_time) OVER arrivals AS replaced_time,
    (epoch(replaced_time) - epoch(record_time))::BIGINT AS seconds_back
FROM posts
WINDOW arrivals AS (PARTITION BY symbol ORDER BY seq)
QUALIFY record_time < replaced_time
