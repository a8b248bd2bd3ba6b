-- Each symbol's newest price at every minute in which any symbol traded.
WITH bars AS (
    SELECT symbol, floor(epoch(timestamp) / 60)::BIGINT AS minute,
        first(last ORDER BY timestamp DESC, seq DESC) AS last,
        first(seq ORDER BY timestamp DESC, seq DESC) AS seq, count(*) AS tick_count
    FROM ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(last)
    GROUP BY ALL
),
cells AS (
    SELECT * FROM (SELECT DISTINCT symbol FROM bars), (SELECT DISTINCT minute FROM bars)
)
SELECT cells.symbol, to_timestamp(cells.minute * 60) AS minute_start, last, seq,
    CASE WHEN cells.minute = bars.minute THEN tick_count ELSE 0 END AS tick_count,
    cells.minute - bars.minute AS age_minutes
FROM cells
ASOF JOIN bars ON cells.symbol = bars.symbol AND cells.minute >= bars.minute
