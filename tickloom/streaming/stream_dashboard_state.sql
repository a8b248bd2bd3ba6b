-- What each session shows after its newest live poll.
WITH documents AS (
    SELECT *,
        CASE WHEN json_valid(body) AND NOT regexp_matches(body, '":\s*-?(NaN|Infinity)')
            THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM polls)
    WHERE http_status BETWEEN 200 AND 299
),
live AS (
    SELECT seq, session_id,
        CASE WHEN isfinite(TRY_CAST(doc ->> '$.last' AS DOUBLE))
            THEN (doc ->> '$.last')::DOUBLE END AS last,
        CASE WHEN isfinite(TRY_CAST(doc ->> '$.ma5' AS DOUBLE))
            THEN (doc ->> '$.ma5')::DOUBLE END AS ma5,
        CASE WHEN isfinite(TRY_CAST(doc ->> '$.ma10' AS DOUBLE))
            THEN (doc ->> '$.ma10')::DOUBLE END AS ma10,
        CASE WHEN isfinite(TRY_CAST(doc ->> '$.ema5' AS DOUBLE))
            THEN (doc ->> '$.ema5')::DOUBLE END AS ema5,
        CASE WHEN isfinite(TRY_CAST(doc ->> '$.ema10' AS DOUBLE))
            THEN (doc ->> '$.ema10')::DOUBLE END AS ema10,
        CASE WHEN isfinite(TRY_CAST(doc ->> '$.rsi' AS DOUBLE))
            THEN (doc ->> '$.rsi')::DOUBLE END AS rsi
    FROM documents
    WHERE last IS NOT NULL
),
shown AS (
    SELECT session_id, count(*) OVER (PARTITION BY session_id) AS updates, seq, last,
        CASE WHEN rsi IS NULL THEN 'NO DATA'
            WHEN rsi >= 70 THEN 'OVERBOUGHT'
            WHEN rsi <= 30 THEN 'OVERSOLD'
            ELSE 'NEUTRAL' END AS rsi_state,
        CASE WHEN ma5 + ma10 + ema5 + ema10 IS NULL THEN '--'
            WHEN last > ma5 AND ma5 > ma10 AND ema5 > ema10 THEN 'BULLISH STACK'
            WHEN last < ma5 AND ma5 < ma10 AND ema5 < ema10 THEN 'BEARISH STACK'
            ELSE 'MIXED' END AS trend,
        CASE WHEN ma5 + ema5 + rsi IS NULL THEN '--'
            WHEN last > ma5 AND last > ema5 AND rsi < 35 THEN 'BUY BIAS'
            WHEN last < ma5 AND last < ema5 AND rsi > 65 THEN 'SELL BIAS'
            ELSE 'HOLD' END AS signal
    FROM live
    QUALIFY seq = max(seq) OVER (PARTITION BY session_id)
)
SELECT session_id, coalesce(updates, 0) AS updates, seq, last, rsi_state, trend, signal
FROM (SELECT DISTINCT session_id FROM polls) LEFT JOIN shown USING (session_id)
