"""Structured Streaming versions of the ingest and dashboard jobs.

Every stream keeps its progress in a checkpoint folder under the shared
folder, so a stop and restart neither loses nor repeats input. Where a
result depends on all rows regardless of arrival order (the ingest fold, the
sales summary), each micro-batch appends its rows to a log written per batch
id (a re-run batch overwrites only its own part) and recomputes only the keys
the batch touched.
"""
