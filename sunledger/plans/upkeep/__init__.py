"""Maintenance jobs for the readings store: backfill, audit, cleaning, compaction and rollups."""
