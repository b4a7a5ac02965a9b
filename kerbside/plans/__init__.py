"""Pipelines that ingest the feeds and build the warehouse.

Like all jobs, each takes ``(spark, raw_dir, warehouse_dir=None)`` and returns a DataFrame.
"""
