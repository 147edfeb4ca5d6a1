"""Ingestion of raw register words and JSON responses into the readings and weather tables.

Each feed is decoded and then validated. A validated row has the target table's columns, its record ID,
`bad_columns`, and a rejection `reason` that is null if the row can be stored. The loader either stores or
quarantines every record. Batch runs and the streaming collector share all of these steps.
"""
