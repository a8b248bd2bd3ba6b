"""Backtests of the indicators and the trading signal."""
