-- Minute closes with their averages, RSI and labels. Values within 1e-9 count as equal.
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
)
SELECT symbol, bar_start AS timestamp, last, ma5, ma10, ma30, ema5, ema10, ema30, rsi, change,
    coalesce(change >= 0, true) AS up,
    CASE WHEN NOT 70 - rsi > 1e-9 * greatest(abs(70), abs(rsi)) THEN 'OVERBOUGHT'
        WHEN NOT rsi - 30 > 1e-9 * greatest(abs(rsi), abs(30)) THEN 'OVERSOLD'
        ELSE 'NEUTRAL' END AS rsi_state,
    CASE WHEN last - ma5 > 1e-9 * greatest(abs(last), abs(ma5))
            AND ma5 - ma10 > 1e-9 * greatest(abs(ma5), abs(ma10))
            AND ema5 - ema10 > 1e-9 * greatest(abs(ema5), abs(ema10)) THEN 'BULLISH STACK'
        WHEN ma5 - last > 1e-9 * greatest(abs(ma5), abs(last))
            AND ma10 - ma5 > 1e-9 * greatest(abs(ma10), abs(ma5))
            AND ema10 - ema5 > 1e-9 * greatest(abs(ema10), abs(ema5)) THEN 'BEARISH STACK'
        ELSE 'MIXED' END AS trend,
    CASE WHEN last - ma5 > 1e-9 * greatest(abs(last), abs(ma5))
            AND last - ema5 > 1e-9 * greatest(abs(last), abs(ema5))
            AND 35 - rsi > 1e-9 * greatest(abs(35), abs(rsi)) THEN 'BUY BIAS'
        WHEN ma5 - last > 1e-9 * greatest(abs(ma5), abs(last))
            AND ema5 - last > 1e-9 * greatest(abs(ema5), abs(last))
            AND rsi - 65 > 1e-9 * greatest(abs(rsi), abs(65)) THEN 'SELL BIAS'
        ELSE 'HOLD' END AS signal
FROM averages
