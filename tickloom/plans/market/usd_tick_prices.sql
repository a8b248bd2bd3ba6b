-- Every tick's price in dollars, by a direct rate or through a bridge.
WITH used AS (
    SELECT seq, symbol, timestamp, last,
        split_part(symbol, '/', 1) AS base, split_part(symbol, '/', 2) AS quote
    FROM ticks
    WHERE timestamp IS NOT NULL AND isfinite(last) AND last > 0
        AND regexp_full_match(symbol, '[^/]+/[^/]+')
),
prices AS (
    SELECT symbol, timestamp, arg_max(last, seq) AS last FROM used GROUP BY ALL
),
bridges AS (
    SELECT quote, base AS bridge
    FROM used
    WHERE base IN (SELECT base FROM used WHERE quote = 'USD')
    GROUP BY quote, base
    QUALIFY row_number() OVER (PARTITION BY quote ORDER BY count(*) DESC, base) = 1
),
legs AS (
    SELECT t.seq, t.base, t.quote, t.last,
        CASE WHEN t.timestamp <= d.timestamp + INTERVAL 120 SECOND THEN d.last END AS direct,
        CASE WHEN t.timestamp <= o.timestamp + INTERVAL 120 SECOND
            AND t.timestamp <= i.timestamp + INTERVAL 120 SECOND THEN o.last / i.last END AS crossed
    FROM (SELECT * FROM used LEFT JOIN bridges USING (quote)) t
    ASOF LEFT JOIN prices d ON d.symbol = t.quote || '/USD' AND t.timestamp >= d.timestamp
    ASOF LEFT JOIN prices o ON o.symbol = t.bridge || '/USD' AND t.timestamp >= o.timestamp
    ASOF LEFT JOIN prices i
        ON i.symbol = t.bridge || '/' || t.quote AND t.timestamp >= i.timestamp
)
SELECT seq, base, quote,
    CASE WHEN quote = 'USD' THEN 'usd' WHEN direct IS NOT NULL THEN 'direct'
        WHEN crossed IS NOT NULL THEN 'cross' ELSE 'none' END AS route,
    CASE WHEN quote = 'USD' THEN 1 ELSE coalesce(direct, crossed) END AS rate,
    last * rate AS usd_last
FROM legs
