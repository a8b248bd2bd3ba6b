-- What the price did within three horizons of each signal.
WITH signals AS (
    SELECT *,
        CASE WHEN last > ma5 AND last > ema5 AND rsi < 35 THEN 'BUY BIAS'
            WHEN last < ma5 AND last < ema5 AND rsi > 65 THEN 'SELL BIAS'
            ELSE 'HOLD' END AS signal
    FROM snapshots
    WHERE isfinite(last) AND isfinite(ma5) AND isfinite(ema5) AND isfinite(rsi)
        AND last > 0 AND symbol IS NOT NULL AND timestamp IS NOT NULL
),
prices AS (
    SELECT * FROM ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(last) AND last > 0
    QUALIFY seq = max(seq) OVER (PARTITION BY symbol, timestamp)
),
horizons AS (
    SELECT *, unnest([5, 10, 30]) AS horizon_minutes FROM signals
)
SELECT horizons.symbol, signal, horizon_minutes, count(*) AS samples,
    count(*) FILTER (prices.last > horizons.last) AS rises,
    count(*) FILTER (prices.last < horizons.last) AS falls,
    avg(prices.last / horizons.last) AS mean_ratio
FROM horizons
ASOF JOIN prices ON horizons.symbol = prices.symbol
    AND horizons.timestamp + to_minutes(horizon_minutes) >= prices.timestamp
WHERE prices.timestamp > horizons.timestamp
GROUP BY ALL
