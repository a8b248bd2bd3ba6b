-- The rows of a full recomputation that fall on the day of the newest arrival.
WITH dated AS (
    SELECT * REPLACE (CASE WHEN isfinite(last) THEN last END AS last),
        floor(epoch(timestamp))::BIGINT AS epoch_second
    FROM ticks
    WHERE timestamp IS NOT NULL
),
moves AS (
    SELECT *, last - lag(last) OVER (PARTITION BY symbol ORDER BY timestamp, seq) AS delta
    FROM dated
),
indicators AS (
    SELECT *,
        avg(last) OVER half_minute AS ma30s,
        avg(last) OVER one_minute AS ma1m,
        avg(last) OVER two_minutes AS ma3m,
        sum(greatest(delta, 0)) OVER one_minute AS gains,
        sum(greatest(-delta, 0)) OVER one_minute AS losses,
        CASE WHEN losses = 0 THEN 100 ELSE 100 - 100 / (1 + gains / losses) END AS rsi1m
    FROM moves
    WINDOW half_minute AS (PARTITION BY symbol ORDER BY epoch_second RANGE 30 PRECEDING),
        one_minute AS (PARTITION BY symbol ORDER BY epoch_second RANGE 60 PRECEDING),
        two_minutes AS (PARTITION BY symbol ORDER BY epoch_second RANGE 120 PRECEDING)
)
SELECT seq, symbol, timestamp, last, ma30s, ma1m, ma3m, rsi1m
FROM indicators
WHERE floor(epoch_second / 86400) = (SELECT floor(epoch(max(received_at)) / 86400) FROM ticks)
