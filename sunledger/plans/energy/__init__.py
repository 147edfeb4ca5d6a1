"""Energy reports over the full history: counters, billing, fleet totals and fixed-interval time series."""
