-- Hourly spreads, per quote and weighted by how long each quote stood.
WITH quoted AS (
    SELECT *, to_timestamp(floor(epoch(timestamp) / 3600) * 3600) AS hour_start,
        10000 * (ask - bid) / ((bid + ask) / 2) AS spread
    FROM ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND bid <= ask
        AND isfinite(bid) AND isfinite(ask) AND isfinite(bid_qty) AND isfinite(ask_qty)
        AND least(bid, ask, bid_qty, ask_qty) > 0
),
lived AS (
    SELECT *,
        least(epoch_us(lead(timestamp) OVER series), epoch_us(hour_start) + 3600000000)
            - epoch_us(timestamp) AS life
    FROM quoted
    WINDOW series AS (PARTITION BY symbol ORDER BY timestamp, seq)
)
SELECT symbol, hour_start, count(*) AS quotes, avg(spread) AS mean_spread_bps,
    max(spread) AS max_spread_bps, sum(spread * life) / sum(life) AS timed_spread_bps,
    avg(bid_qty / (bid_qty + ask_qty)) AS bid_share
FROM lived
GROUP BY symbol, hour_start
