"""Integer parsing and percentages that handle division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def parse_integer(text: str) -> Column:
    """Parse text such as ``12`` or ``12.0`` as a bigint. Return null for fractional or invalid values."""
    decimal_sql = f"try_cast({text} AS decimal(38, 18))"
    return expr(f"if({decimal_sql} % 1 = 0, try_cast({decimal_sql} AS bigint), NULL)")


def percentage(part: str, total: str, decimals: int | None = None) -> Column:
    """Return ``part`` as a percentage of ``total``, optionally rounded half up, or null if the total is 0.

    Dividing last limits floating-point error to one operation, so an exact tie such as 14.375 still rounds up.
    """
    percent_sql = f"try_divide(100D * {part}, {total})"
    return expr(
        percent_sql if decimals is None else f"round({percent_sql}, {decimals})"
    )
