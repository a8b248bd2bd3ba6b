-- Runs of consecutive snapshots in one RSI zone.
WITH used AS (
    SELECT * FROM snapshots
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(last) AND isfinite(rsi)
),
states AS (
    SELECT *,
        CASE WHEN rsi IS NULL THEN 'NO DATA'
            WHEN rsi >= 70 THEN 'OVERBOUGHT'
            WHEN rsi <= 30 THEN 'OVERSOLD'
            ELSE 'NEUTRAL' END AS rsi_state,
        rsi_state IS DISTINCT FROM lag(rsi_state) OVER series AS starts,
        lead(seq) OVER series IS NULL AS is_final
    FROM used
    WINDOW series AS (PARTITION BY symbol ORDER BY timestamp, seq)
),
spells AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY symbol ORDER BY timestamp, seq) AS spell
    FROM states
)
SELECT symbol, first(seq ORDER BY timestamp, seq) AS first_seq, rsi_state,
    min(timestamp) AS start_time, max(timestamp) AS end_time,
    first(last ORDER BY timestamp, seq) AS start_last,
    first(last ORDER BY timestamp DESC, seq DESC) AS end_last, count(*) AS snapshot_count,
    CASE rsi_state WHEN 'OVERBOUGHT' THEN max(rsi) ELSE min(rsi) END AS extreme_rsi,
    bool_or(is_final) AS ongoing
FROM spells
WHERE rsi_state <> 'NEUTRAL'
GROUP BY symbol, spell, rsi_state
