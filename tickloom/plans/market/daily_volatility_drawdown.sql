-- Daily realised volatility and deepest drawdown.
WITH used AS (
    SELECT * FROM ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(last) AND last > 0
),
steps AS (
    SELECT *, timezone('UTC', timestamp)::DATE AS tick_date,
        ln(last / lag(last) OVER one_day) AS step, max(last) OVER one_day AS peak
    FROM used
    WINDOW one_day AS (PARTITION BY symbol, tick_date ORDER BY timestamp, seq)
)
SELECT symbol, tick_date, count(*) AS tick_count, first(last ORDER BY timestamp, seq) AS open,
    first(last ORDER BY timestamp DESC, seq DESC) AS close,
    sqrt(coalesce(sum(step * step), 0)) AS volatility, max(1 - last / peak) AS max_drawdown
FROM steps
GROUP BY symbol, tick_date
