"""Models trained on the fleet's historical data. All are deterministic, so results are reproducible."""
