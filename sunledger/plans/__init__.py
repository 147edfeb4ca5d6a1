"""Batch jobs, grouped by domain.

Each package contains DataFrame transformations or jobs over stored tables.
Its `queries` module binds them to a folder of tables, as functions of `(spark, folder, settings)`.
"""
