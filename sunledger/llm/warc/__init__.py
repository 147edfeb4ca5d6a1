"""Web archives (WARC, ISO 28500) as a Spark source and sink."""
