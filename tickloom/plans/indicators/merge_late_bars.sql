-- The minute bars of all ticks, with the part that late ticks play in each.
WITH flagged AS (
    SELECT *,
        epoch_us(max(timestamp) OVER (PARTITION BY symbol ORDER BY seq)) - epoch_us(timestamp)
            > 120000000 AS late
    FROM ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
),
bars AS (
    SELECT symbol, to_timestamp(floor(epoch(timestamp) / 60) * 60) AS bar_start,
        first(last ORDER BY timestamp DESC, seq DESC) AS last,
        first(seq ORDER BY timestamp DESC, seq DESC) AS seq, count(*) AS tick_count,
        CASE WHEN bool_and(late) THEN 'inserted'
            WHEN first(late ORDER BY timestamp DESC, seq DESC) THEN 'replaced'
            WHEN bool_or(late) THEN 'recounted'
            ELSE 'unchanged' END AS action
    FROM flagged
    WHERE isfinite(last)
    GROUP BY symbol, bar_start
)
SELECT symbol, bar_start AS timestamp, last, seq, tick_count, action
FROM bars
