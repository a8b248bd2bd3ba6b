-- Neighbouring frames of a connection that arrived more than a minute apart.
SELECT connection_id, lag(received_at) OVER arrivals AS stalled_at, received_at AS resumed_at,
    (epoch_us(resumed_at) - epoch_us(stalled_at)) / 1e6 AS stall_seconds, seq AS resumed_seq
FROM feed_frames
WINDOW arrivals AS (PARTITION BY connection_id ORDER BY received_at, seq)
QUALIFY stall_seconds > 60
