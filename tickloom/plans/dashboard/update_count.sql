-- Each symbol's accepted and rejected snapshots.
WITH judged AS (
    SELECT *, coalesce(isfinite(last), false) AS usable FROM snapshots
)
SELECT symbol, count(*) FILTER (usable) AS updates, count(*) FILTER (NOT usable) AS rejected,
    max(timestamp) FILTER (usable) AS last_update,
    CASE WHEN first(usable ORDER BY seq DESC) THEN 'LIVE' ELSE 'INVALID PAYLOAD' END AS health
FROM judged
GROUP BY symbol
