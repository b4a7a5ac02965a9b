"""Reports built on the silver tables.

Each job takes ``(spark, raw_dir, warehouse_dir=None)`` and returns a DataFrame. Shared terminology:

* A *position* is a taxi row with a timestamp and coordinates, including duplicates. Each distinct timestamp is a *snapshot*.
* The *current taxis* are the positions at the latest timestamp in the taxi table.
* A *site* is a deduplicated location: one valid row per location ID.
* Distances are great-circle distances in metres, and thresholds are inclusive.
"""
