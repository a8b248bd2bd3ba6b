-- The least-squares line from the EMA gap to the next minute's return.
WITH RECURSIVE used AS (
    SELECT * FROM ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(last) AND last > 0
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
observed AS (
    SELECT symbol, ln(last / ema5) AS x, ln(lead(last) OVER series / last) AS y
    FROM bars JOIN emas USING (symbol, bar)
    WINDOW series AS (PARTITION BY symbol ORDER BY bar)
    QUALIFY epoch(lead(bar_start) OVER series) = epoch(bar_start) + 60
),
fits AS (
    SELECT symbol, count(*) AS samples,
        CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_slope(y, x) END AS slope,
        CASE WHEN slope IS NOT NULL THEN regr_intercept(y, x) END AS intercept
    FROM observed
    GROUP BY symbol
    HAVING count(*) >= 10
)
SELECT symbol, samples, slope, intercept, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
FROM observed JOIN fits USING (symbol)
GROUP BY ALL
