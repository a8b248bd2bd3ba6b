-- How many symbols end each minute under each label.
WITH valid AS (
    SELECT seq, symbol, timestamp, last,
        CASE WHEN isfinite(ma5) THEN ma5 END AS ma5,
        CASE WHEN isfinite(ma10) THEN ma10 END AS ma10,
        CASE WHEN isfinite(ema5) THEN ema5 END AS ema5,
        CASE WHEN isfinite(ema10) THEN ema10 END AS ema10,
        CASE WHEN isfinite(rsi) THEN rsi END AS rsi
    FROM snapshots
    WHERE isfinite(last) AND symbol IS NOT NULL AND timestamp IS NOT NULL
),
finals AS (
    SELECT to_timestamp(floor(epoch(timestamp) / 60) * 60) AS minute_start, rsi,
        CASE WHEN ma5 + ma10 + ema5 + ema10 IS NULL THEN '--'
            WHEN last > ma5 AND ma5 > ma10 AND ema5 > ema10 THEN 'BULLISH STACK'
            WHEN last < ma5 AND ma5 < ma10 AND ema5 < ema10 THEN 'BEARISH STACK'
            ELSE 'MIXED' END AS trend
    FROM valid
    WINDOW newest_first AS (PARTITION BY symbol, minute_start ORDER BY timestamp DESC, seq DESC)
    QUALIFY row_number() OVER newest_first = 1
)
SELECT minute_start, count(*) AS symbols,
    count(*) FILTER (trend = 'BULLISH STACK') AS bullish,
    count(*) FILTER (trend = 'BEARISH STACK') AS bearish,
    count(*) FILTER (trend = 'MIXED') AS mixed, count(*) FILTER (trend = '--') AS no_trend,
    count(*) FILTER (rsi >= 70) AS overbought, count(*) FILTER (rsi <= 30) AS oversold
FROM finals
GROUP BY minute_start
