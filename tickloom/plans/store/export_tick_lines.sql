-- An export loses nothing, so it reads back as the ticks themselves.
SELECT seq, symbol, bid, bid_qty, ask, ask_qty, last, volume, vwap, low, high, change, change_pct,
    timestamp, strftime(timezone('UTC', timestamp), '%Y-%m-%dT%H:%M:%S.%fZ') AS timestamp_text
FROM ticks
