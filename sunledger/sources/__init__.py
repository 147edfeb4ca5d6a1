"""Data access layer: declared schemas, input folders, stored tables and databases."""
