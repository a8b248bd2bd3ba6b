-- Each symbol's newest tick in time, with its indicators.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS doc
    FROM (SELECT DISTINCT * FROM feed_frames)
),
payloads AS (
    SELECT seq, connection_id, received_at, doc -> '$.data[0]' AS doc
    FROM documents
    WHERE (doc ->> '$.channel') = 'ticker' AND json_type(doc, '$.data[0]') = 'OBJECT'
),
parsed AS (
    SELECT seq,
        CASE WHEN json_type(doc, '$.symbol') = 'VARCHAR' THEN doc ->> '$.symbol' END AS symbol,
        CASE WHEN json_type(doc, '$.last') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.last')::DOUBLE END AS last,
        CASE WHEN regexp_full_match(doc ->> '$.timestamp', '[\d-]{10}T[\d:.]{8,}(Z|[+-][\d:]+)')
            THEN TRY_CAST(doc ->> '$.timestamp' AS TIMESTAMPTZ) END AS timestamp
    FROM payloads
),
flagged AS (
    SELECT *,
        epoch_us(max(timestamp) OVER (PARTITION BY symbol ORDER BY seq)) - epoch_us(timestamp)
            > 120000000 AS late
    FROM parsed
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
),
dated AS (
    SELECT * REPLACE (CASE WHEN isfinite(last) THEN last END AS last),
        floor(epoch(timestamp))::BIGINT AS epoch_second
    FROM flagged
    WHERE NOT late
),
moves AS (
    SELECT *, last - lag(last) OVER (PARTITION BY symbol ORDER BY timestamp, seq) AS delta
    FROM dated
),
indicators AS (
    SELECT *,
        avg(last) OVER half_minute AS ma30s,
        avg(last) OVER one_minute AS ma1m,
        avg(last) OVER two_minutes AS ma3m,
        sum(greatest(delta, 0)) OVER one_minute AS gains,
        sum(greatest(-delta, 0)) OVER one_minute AS losses,
        CASE WHEN losses = 0 THEN 100 ELSE 100 - 100 / (1 + gains / losses) END AS rsi1m
    FROM moves
    WINDOW half_minute AS (PARTITION BY symbol ORDER BY epoch_second RANGE 30 PRECEDING),
        one_minute AS (PARTITION BY symbol ORDER BY epoch_second RANGE 60 PRECEDING),
        two_minutes AS (PARTITION BY symbol ORDER BY epoch_second RANGE 120 PRECEDING)
),
newest AS (
    SELECT * FROM indicators
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, seq DESC) = 1
)
SELECT symbol, seq, strftime(timezone('UTC', timestamp), '%Y-%m-%d %H:%M:%S') AS timestamp,
    last, ma30s, ma1m, ma3m, rsi1m
FROM newest
