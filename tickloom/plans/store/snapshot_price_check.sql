-- Each snapshot against the newest tick of the 120 seconds up to it.
WITH used AS (
    SELECT * FROM snapshots
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(last)
),
prices AS (
    SELECT * FROM ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(last)
    QUALIFY seq = max(seq) OVER (PARTITION BY symbol, timestamp)
),
matches AS (
    SELECT used.seq, prices.seq AS tick_seq, prices.last AS tick_last,
        (epoch_us(used.timestamp) - epoch_us(prices.timestamp)) / 1e6 AS age_seconds
    FROM used
    ASOF JOIN prices ON used.symbol = prices.symbol AND used.timestamp >= prices.timestamp
    WHERE age_seconds <= 120
)
SELECT seq, symbol, tick_seq, tick_last, age_seconds, last - tick_last AS difference
FROM used LEFT JOIN matches USING (seq)
