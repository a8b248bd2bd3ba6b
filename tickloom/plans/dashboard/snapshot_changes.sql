-- Each valid snapshot's move and its gaps to the EMAs.
WITH valid AS (
    SELECT seq, symbol, timestamp, last,
        CASE WHEN isfinite(ema5) THEN ema5 END AS ema5,
        CASE WHEN isfinite(ema10) THEN ema10 END AS ema10,
        CASE WHEN isfinite(ema30) THEN ema30 END AS ema30
    FROM snapshots
    WHERE isfinite(last)
),
steps AS (
    SELECT *, row_number() OVER arrivals AS updates, lag(last) OVER arrivals AS previous,
        last - previous AS change
    FROM valid
    WINDOW arrivals AS (PARTITION BY symbol ORDER BY seq)
)
SELECT seq, symbol, last, updates, change, 100 * change / nullif(previous, 0) AS change_pct,
    coalesce(change >= 0, true) AS up,
    last - ema5 AS ema5_gap, last - ema10 AS ema10_gap, last - ema30 AS ema30_gap,
    ema5_gap >= 0 AS ema5_up, ema10_gap >= 0 AS ema10_up, ema30_gap >= 0 AS ema30_up
FROM steps
