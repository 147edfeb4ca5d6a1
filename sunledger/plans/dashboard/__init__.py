"""Dashboard datasets, computed for all sites at once."""
