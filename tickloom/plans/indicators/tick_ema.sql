-- Exponential averages, stepped tick by tick.
WITH RECURSIVE numbered AS (
    SELECT seq, symbol, last,
        row_number() OVER (PARTITION BY symbol ORDER BY timestamp, seq) AS step
    FROM ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(last)
),
emas AS (
    SELECT symbol, step, last AS ema5, last AS ema10, last AS ema30 FROM numbered WHERE step = 1
    UNION ALL
    SELECT later.symbol, later.step,
        ema5 + (last - ema5) * 2 / 6,
        ema10 + (last - ema10) * 2 / 11,
        ema30 + (last - ema30) * 2 / 31
    FROM emas JOIN numbered AS later ON later.symbol = emas.symbol AND later.step = emas.step + 1
)
SELECT seq, symbol, ema5, ema10, ema30
FROM numbered JOIN emas USING (symbol, step)
