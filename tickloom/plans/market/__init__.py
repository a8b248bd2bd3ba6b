"""Market-wide analytics."""
