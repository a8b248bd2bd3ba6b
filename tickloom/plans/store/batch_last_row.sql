-- The newest tick of every five seconds of arrivals.
SELECT to_timestamp(floor(epoch(received_at) / 5) * 5) AS batch_start,
    count(*) OVER batch AS batch_rows, seq, symbol, last, timestamp
FROM ticks
WINDOW batch AS (PARTITION BY batch_start)
QUALIFY row_number() OVER (batch ORDER BY timestamp DESC NULLS LAST, seq DESC) = 1
