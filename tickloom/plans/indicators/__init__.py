"""Moving averages and RSI, per tick and per bar, and the jobs that persist them."""
