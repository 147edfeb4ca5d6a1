"""Solar fleet telemetry on Spark: ingestion, registry maintenance, reports, alerts and models."""

__version__ = "0.1.0"
