-- What the store holds for each date and symbol.
SELECT timezone('UTC', timestamp)::DATE AS tick_date, symbol, count(*) AS tick_count,
    min(timestamp) AS first_time, max(timestamp) AS last_time,
    min(seq) AS min_seq, max(seq) AS max_seq
FROM ticks
GROUP BY tick_date, symbol
