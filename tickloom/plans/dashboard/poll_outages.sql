-- Runs of consecutive failing polls.
WITH judged AS (
    SELECT *, NOT coalesce(http_status BETWEEN 200 AND 299, false) AS failed,
        row_number() OVER arrivals AS step, lead(polled_at) OVER arrivals AS next_poll
    FROM (SELECT DISTINCT * FROM polls)
    WINDOW arrivals AS (PARTITION BY session_id ORDER BY seq)
),
failures AS (
    SELECT *, step - row_number() OVER (PARTITION BY session_id ORDER BY seq) AS spell
    FROM judged
    WHERE failed
)
SELECT session_id, min(seq) AS first_seq, first(polled_at ORDER BY seq) AS started_at,
    first(http_status ORDER BY seq) AS first_status, count(*) AS failed_polls,
    first(next_poll ORDER BY seq DESC) AS recovered_at
FROM failures
GROUP BY session_id, spell
