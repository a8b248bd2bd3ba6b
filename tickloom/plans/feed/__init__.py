"""Raw feed ingestion, and audits of the feed and its supporting services."""
