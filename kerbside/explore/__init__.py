"""Diagnostic views for inspecting the data at each stage from raw feed to report.

Use them to debug an unexpected metric: check the source data, how it was transformed and which rows contributed
to the result. Each view takes ``(spark, raw_dir, warehouse_dir=None)``.
"""
