"""Market-tick analytics on Spark: feed ingestion, indicators, signals and dashboard tables."""

__version__ = "0.1.0"
