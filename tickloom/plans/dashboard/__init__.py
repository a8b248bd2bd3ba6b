"""Dashboard views, computed in batch for all symbols and sessions."""
