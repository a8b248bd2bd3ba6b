-- Every readable, dated line as a tick with its indicators.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS doc
    FROM tick_lines
),
parsed AS (
    SELECT seq,
        CASE WHEN json_type(doc, '$.symbol') = 'VARCHAR' THEN doc ->> '$.symbol' END AS symbol,
        CASE WHEN json_type(doc, '$.bid') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.bid')::DOUBLE END AS bid,
        CASE WHEN json_type(doc, '$.bid_qty') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.bid_qty')::DOUBLE END AS bid_qty,
        CASE WHEN json_type(doc, '$.ask') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.ask')::DOUBLE END AS ask,
        CASE WHEN json_type(doc, '$.ask_qty') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.ask_qty')::DOUBLE END AS ask_qty,
        CASE WHEN json_type(doc, '$.last') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.last')::DOUBLE END AS last,
        CASE WHEN json_type(doc, '$.volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.volume')::DOUBLE END AS volume,
        CASE WHEN json_type(doc, '$.vwap') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.vwap')::DOUBLE END AS vwap,
        CASE WHEN json_type(doc, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.low')::DOUBLE END AS low,
        CASE WHEN json_type(doc, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.high')::DOUBLE END AS high,
        CASE WHEN json_type(doc, '$.change') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.change')::DOUBLE END AS change,
        CASE WHEN json_type(doc, '$.change_pct') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.change_pct')::DOUBLE END AS change_pct,
        CASE WHEN regexp_full_match(doc ->> '$.timestamp', '[\d-]{10}T[\d:.]{8,}(Z|[+-][\d:]+)')
            THEN TRY_CAST(doc ->> '$.timestamp' AS TIMESTAMPTZ) END AS timestamp
    FROM documents
),
dated AS (
    SELECT * REPLACE (CASE WHEN isfinite(last) THEN last END AS last),
        floor(epoch(timestamp))::BIGINT AS epoch_second
    FROM parsed
    WHERE timestamp IS NOT NULL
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
)
SELECT seq, symbol, bid, bid_qty, ask, ask_qty, last, volume, vwap, low, high, change, change_pct,
    timestamp, ma30s, ma1m, ma3m, rsi1m
FROM indicators
