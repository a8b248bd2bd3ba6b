-- Minute returns against those of the busiest symbol.
WITH used AS (
    SELECT * FROM ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(last) AND last > 0
),
closes AS (
    SELECT symbol, to_timestamp(floor(epoch(timestamp) / 60) * 60) AS bar_start,
        first(last ORDER BY timestamp DESC, seq DESC) AS last
    FROM used
    GROUP BY symbol, bar_start
),
log_returns AS (
    SELECT later.symbol, later.bar_start, ln(later.last / earlier.last) AS step
    FROM closes AS later
    JOIN closes AS earlier
        ON later.symbol = earlier.symbol AND epoch(later.bar_start) = epoch(earlier.bar_start) + 60
),
leader_returns AS (
    SELECT symbol AS leader, bar_start, step AS leader_step
    FROM log_returns
    WHERE symbol = (SELECT symbol FROM used GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1)
)
SELECT symbol, leader, count(*) AS shared_minutes,
    CASE WHEN count(DISTINCT step) > 1 AND count(DISTINCT leader_step) > 1
        THEN corr(step, leader_step) END AS correlation,
    CASE WHEN correlation IS NOT NULL THEN regr_slope(step, leader_step) END AS beta
FROM log_returns JOIN leader_returns USING (bar_start)
GROUP BY symbol, leader
HAVING count(*) >= 10
