-- Open, high, low and close at four bar widths.
WITH used AS (
    SELECT * FROM ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(last)
),
widened AS (
    SELECT *, unnest([60, 300, 3600, 86400]) AS width_seconds FROM used
),
bars AS (
    SELECT symbol, width_seconds,
        to_timestamp(floor(epoch(timestamp) / width_seconds) * width_seconds) AS bar_start,
        first(last ORDER BY timestamp, seq) AS open, max(last) AS high, min(last) AS low,
        first(last ORDER BY timestamp DESC, seq DESC) AS close, count(*) AS tick_count
    FROM widened
    GROUP BY symbol, width_seconds, bar_start
)
SELECT symbol, width_seconds, bar_start AS timestamp, open, high, low, close, tick_count
FROM bars
