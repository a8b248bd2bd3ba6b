-- The simple and the recursively smoothed 14-bar RSI.
WITH RECURSIVE used AS (
    SELECT * FROM ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(last)
),
closes AS (
    SELECT symbol, to_timestamp(floor(epoch(timestamp) / 60) * 60) AS bar_start,
        first(last ORDER BY timestamp DESC, seq DESC) AS last
    FROM used
    GROUP BY symbol, bar_start
),
bars AS (
    SELECT *, row_number() OVER series AS bar, last - lag(last) OVER series AS change
    FROM closes
    WINDOW series AS (PARTITION BY symbol ORDER BY bar_start)
),
smoothed AS (
    SELECT symbol, 15::BIGINT AS bar,
        sum(greatest(change, 0)) / 14 AS gain, sum(greatest(-change, 0)) / 14 AS loss
    FROM bars
    WHERE bars.bar <= 15
    GROUP BY symbol
    UNION ALL
    SELECT later.symbol, later.bar,
        (13 * gain + greatest(change, 0)) / 14, (13 * loss + greatest(-change, 0)) / 14
    FROM smoothed
    JOIN bars AS later ON later.symbol = smoothed.symbol AND later.bar = smoothed.bar + 1
),
sums AS (
    SELECT *, sum(greatest(change, 0)) OVER recent AS gains,
        sum(greatest(-change, 0)) OVER recent AS losses
    FROM bars
    WINDOW recent AS (PARTITION BY symbol ORDER BY bar ROWS 13 PRECEDING)
)
SELECT symbol, bar_start AS timestamp, last,
    CASE WHEN losses = 0 THEN 100 ELSE 100 * gains / (gains + losses) END AS simple_rsi,
    CASE WHEN loss = 0 THEN 100 ELSE 100 * gain / (gain + loss) END AS smoothed_rsi
FROM sums LEFT JOIN smoothed USING (symbol, bar)
