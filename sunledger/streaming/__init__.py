"""Structured Streaming jobs.

Each job stores its tables and checkpoint in one folder. `start` runs the job on a stream and `read` returns
its current result. After a restart, a job resumes without losing or duplicating rows.
"""
