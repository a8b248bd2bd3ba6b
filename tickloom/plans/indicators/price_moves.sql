-- Each tick's change, gain and loss, and their one-minute means.
WITH dated AS (
    SELECT * REPLACE (CASE WHEN isfinite(last) THEN last END AS last),
        floor(epoch(timestamp))::BIGINT AS epoch_second
    FROM ticks
    WHERE timestamp IS NOT NULL
),
moves AS (
    SELECT *, last - lag(last) OVER (PARTITION BY symbol ORDER BY timestamp, seq) AS delta
    FROM dated
)
SELECT seq, symbol, epoch_second AS timestamp_seconds,
    row_number() OVER (PARTITION BY symbol ORDER BY timestamp, seq) AS position,
    delta AS delta_last, greatest(delta, 0) AS gain, greatest(-delta, 0) AS loss,
    avg(gain) OVER one_minute AS avg_gain_1m, avg(loss) OVER one_minute AS avg_loss_1m
FROM moves
WINDOW one_minute AS (PARTITION BY symbol ORDER BY epoch_second RANGE 60 PRECEDING)
