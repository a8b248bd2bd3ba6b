-- How often each setting fires and is right. Values within 1e-9 count as equal.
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
emas AS (
    SELECT symbol, bar, last AS ema5, last AS ema10, last AS ema30 FROM bars WHERE bar = 1
    UNION ALL
    SELECT later.symbol, later.bar,
        ema5 + (last - ema5) * 2 / 6,
        ema10 + (last - ema10) * 2 / 11,
        ema30 + (last - ema30) * 2 / 31
    FROM emas JOIN bars AS later ON later.symbol = emas.symbol AND later.bar = emas.bar + 1
),
averages AS (
    SELECT *,
        avg(last) OVER (series ROWS 4 PRECEDING) AS ma5,
        avg(last) OVER (series ROWS 9 PRECEDING) AS ma10,
        avg(last) OVER (series ROWS 29 PRECEDING) AS ma30,
        sum(greatest(change, 0)) OVER (series ROWS 13 PRECEDING) AS gains,
        sum(greatest(-change, 0)) OVER (series ROWS 13 PRECEDING) AS losses,
        CASE WHEN losses = 0 THEN 100 ELSE 100 * gains / (gains + losses) END AS rsi
    FROM bars JOIN emas USING (symbol, bar)
    WINDOW series AS (PARTITION BY symbol ORDER BY bar)
),
outcomes AS (
    SELECT *, lead(last, 5) OVER (PARTITION BY symbol ORDER BY bar) AS outcome FROM averages
),
trials AS (
    SELECT last, rsi, outcome, unnest([5, 10, 30]) AS span,
        unnest([ma5, ma10, ma30]) AS ma, unnest([ema5, ema10, ema30]) AS ema
    FROM outcomes
),
settings AS (
    SELECT *, 100 - threshold AS ceiling, unnest(['buy', 'sell']) AS side
    FROM (SELECT *, unnest([30, 35, 40, 48]) AS threshold FROM (SELECT unnest([5, 10, 30]) AS span))
)
SELECT settings.span, threshold, side, count(last) AS signals,
    count(*) FILTER (CASE side WHEN 'buy' THEN outcome > last ELSE outcome < last END) AS hits
FROM settings
LEFT JOIN trials ON trials.span = settings.span
    AND CASE side
        WHEN 'buy' THEN last - ma > 1e-9 * greatest(abs(last), abs(ma))
            AND last - ema > 1e-9 * greatest(abs(last), abs(ema))
            AND threshold - rsi > 1e-9 * greatest(abs(threshold), abs(rsi))
        ELSE ma - last > 1e-9 * greatest(abs(ma), abs(last))
            AND ema - last > 1e-9 * greatest(abs(ema), abs(last))
            AND rsi - ceiling > 1e-9 * greatest(abs(rsi), abs(ceiling)) END
GROUP BY ALL
