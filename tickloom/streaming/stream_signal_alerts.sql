-- Every change of a symbol's signal.
WITH signals AS (
    SELECT *,
        CASE WHEN last > ma5 AND last > ema5 AND rsi < 35 THEN 'BUY BIAS'
            WHEN last < ma5 AND last < ema5 AND rsi > 65 THEN 'SELL BIAS'
            ELSE 'HOLD' END AS signal
    FROM snapshots
    WHERE isfinite(last) AND isfinite(ma5) AND isfinite(ema5) AND isfinite(rsi)
        AND symbol IS NOT NULL
)
SELECT seq, symbol, timestamp, last, rsi,
    lag(signal, 1, 'HOLD') OVER (PARTITION BY symbol ORDER BY seq) AS previous_signal, signal
FROM signals
QUALIFY signal <> previous_signal
