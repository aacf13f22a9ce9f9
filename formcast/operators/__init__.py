"""Generic DataFrame operators for per-entity time series (panel data)."""
