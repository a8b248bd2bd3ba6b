-- Each valid snapshot's labels.
WITH valid AS (
    SELECT seq, symbol, timestamp, last,
        CASE WHEN isfinite(ma5) THEN ma5 END AS ma5,
        CASE WHEN isfinite(ma10) THEN ma10 END AS ma10,
        CASE WHEN isfinite(ema5) THEN ema5 END AS ema5,
        CASE WHEN isfinite(ema10) THEN ema10 END AS ema10,
        CASE WHEN isfinite(rsi) THEN rsi END AS rsi
    FROM snapshots
    WHERE isfinite(last)
)
SELECT seq, symbol,
    CASE WHEN rsi IS NULL THEN 'NO DATA'
        WHEN rsi >= 70 THEN 'OVERBOUGHT'
        WHEN rsi <= 30 THEN 'OVERSOLD'
        ELSE 'NEUTRAL' END AS rsi_state,
    least(greatest(coalesce(rsi, 0), 0), 100) AS rsi_fill,
    CASE WHEN ma5 + ma10 + ema5 + ema10 IS NULL THEN '--'
        WHEN last > ma5 AND ma5 > ma10 AND ema5 > ema10 THEN 'BULLISH STACK'
        WHEN last < ma5 AND ma5 < ma10 AND ema5 < ema10 THEN 'BEARISH STACK'
        ELSE 'MIXED' END AS trend,
    CASE trend WHEN 'BULLISH STACK' THEN true WHEN 'BEARISH STACK' THEN false END AS trend_up,
    CASE WHEN ma5 + ema5 + rsi IS NULL THEN '--'
        WHEN last > ma5 AND last > ema5 AND rsi < 35 THEN 'BUY BIAS'
        WHEN last < ma5 AND last < ema5 AND rsi > 65 THEN 'SELL BIAS'
        ELSE 'HOLD' END AS signal
FROM valid
