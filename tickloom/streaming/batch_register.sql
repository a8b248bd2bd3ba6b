-- The number that each streaming query wrote last.
SELECT query_name,
    coalesce(first(batch_number ORDER BY seq DESC) FILTER (batch_number IS NOT NULL), 0)
        AS batch_number,
    max(seq) FILTER (batch_number IS NOT NULL) AS written_seq, count(batch_number) AS writes
FROM (SELECT DISTINCT * FROM batch_posts)
GROUP BY query_name
