-- Each symbol's RSI without its late ticks, against the RSI with them, second by second.
WITH flagged AS (
    SELECT seq, symbol, timestamp, CASE WHEN isfinite(last) THEN last END AS last,
        floor(epoch(timestamp))::BIGINT AS epoch_second,
        epoch_us(max(timestamp) OVER (PARTITION BY symbol ORDER BY seq)) - epoch_us(timestamp)
            > 120000000 AS late
    FROM ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
),
views AS (
    SELECT true AS live, * FROM flagged WHERE NOT late
    UNION ALL
    SELECT false, * FROM flagged
),
moves AS (
    SELECT *, last - lag(last) OVER (PARTITION BY live, symbol ORDER BY timestamp, seq) AS delta
    FROM views
),
strengths AS (
    SELECT *,
        sum(greatest(delta, 0)) OVER one_minute AS gains,
        sum(greatest(-delta, 0)) OVER one_minute AS losses,
        CASE WHEN losses = 0 THEN 100 ELSE 100 * gains / (gains + losses) END AS rsi,
        (rsi >= 70 * (1 - 1e-9))::INTEGER - (rsi <= 30 * (1 + 1e-9))::INTEGER AS rsi_zone
    FROM moves
    WINDOW one_minute AS (PARTITION BY live, symbol ORDER BY epoch_second RANGE 60 PRECEDING)
),
compared AS (
    SELECT symbol, min(rsi_zone) <> max(rsi_zone) AS wrong_zone,
        CASE WHEN max(rsi) - min(rsi) > 1e-9 * max(rsi) THEN max(rsi) - min(rsi) ELSE 0 END AS gap
    FROM strengths
    GROUP BY symbol, epoch_second
    HAVING bool_or(live)
)
SELECT symbol, count(*) AS seconds, count(*) FILTER (wrong_zone) AS wrong_zone_seconds,
    avg(gap) AS mean_rsi_error, max(gap) AS max_rsi_error
FROM compared
GROUP BY symbol
