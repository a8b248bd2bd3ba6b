-- Each valid snapshot's trend and signal with their explanations.
SELECT seq, symbol,
    CASE WHEN (isfinite(ma5) AND isfinite(ma10) AND isfinite(ema5) AND isfinite(ema10)) IS NOT TRUE
            THEN '--'
        WHEN last > ma5 AND ma5 > ma10 AND ema5 > ema10 THEN 'BULLISH STACK'
        WHEN last < ma5 AND ma5 < ma10 AND ema5 < ema10 THEN 'BEARISH STACK'
        ELSE 'MIXED' END AS trend,
    CASE trend WHEN '--' THEN 'Waiting for valid MA/EMA values'
        WHEN 'BULLISH STACK' THEN 'Last > MA5 > MA10 and EMA5 > EMA10'
        WHEN 'BEARISH STACK' THEN 'Last < MA5 < MA10 and EMA5 < EMA10'
        ELSE 'Indicators are crossing or diverging' END AS trend_reason,
    CASE WHEN (isfinite(ma5) AND isfinite(ema5) AND isfinite(rsi)) IS NOT TRUE THEN '--'
        WHEN last > ma5 AND last > ema5 AND rsi < 35 THEN 'BUY BIAS'
        WHEN last < ma5 AND last < ema5 AND rsi > 65 THEN 'SELL BIAS'
        ELSE 'HOLD' END AS signal,
    CASE signal WHEN '--' THEN 'Signal unavailable (insufficient data)'
        WHEN 'BUY BIAS' THEN 'Price above trend while RSI is low'
        WHEN 'SELL BIAS' THEN 'Price below trend while RSI is high'
        ELSE 'No strong directional confluence' END AS signal_reason
FROM snapshots
WHERE isfinite(last)
