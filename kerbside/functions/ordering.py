"""Helpers for selecting one row per group in an aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def nulls_last_sort_key(*columns: str) -> Column:
    """Build a struct sort key that orders by the given columns, ascending with nulls last.

    Taking its ``min`` selects a group's first row. Unlike a window function, this is partially aggregated
    before the shuffle, so hot keys do not cause skew.
    """
    fields = ", ".join(
        f"{column} IS NULL AS no_{column}, {column}" for column in columns
    )
    return expr(f"struct({fields})")


def unpack_struct(struct: str, *fields: str) -> list[Column]:
    """Return the given struct fields as top-level columns."""
    return [expr(f"{struct}.{field} AS {field}") for field in fields]
