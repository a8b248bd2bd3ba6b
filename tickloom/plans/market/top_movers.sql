-- Each hour's ten biggest gainers and losers.
WITH used AS (
    SELECT * FROM ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(last) AND last > 0
),
hourly AS (
    SELECT to_timestamp(floor(epoch(timestamp) / 3600) * 3600) AS hour_start, symbol,
        first(last ORDER BY timestamp, seq) AS open,
        first(last ORDER BY timestamp DESC, seq DESC) AS close, close / open AS ratio
    FROM used
    GROUP BY hour_start, symbol
),
ranked AS (
    SELECT *, 'gainer' AS side,
        row_number() OVER (PARTITION BY hour_start ORDER BY ratio DESC, symbol) AS place
    FROM hourly WHERE ratio > 1
    UNION ALL
    SELECT *, 'loser', row_number() OVER (PARTITION BY hour_start ORDER BY ratio, symbol)
    FROM hourly WHERE ratio < 1
)
SELECT hour_start, side, place::INTEGER AS place, symbol, open, close, ratio
FROM ranked
WHERE place <= 10
