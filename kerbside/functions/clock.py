"""Helpers for wall-clock (timezone-naive) timestamps.

All timestamps are ``timestamp_ntz``. Spark's ``date_trunc`` and ``unix_timestamp`` convert these through the
session time zone, which shifts them around daylight-saving transitions. These functions avoid that conversion.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Matches a date, optionally followed by a time of day and a UTC offset.
_ISO_8601 = r"^(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?(?=(Z|[+-]\d\d(:?\d\d)?)?$)"


def parse_wall_clock(text: str) -> Column:
    """Parse an ISO 8601 string as ``timestamp_ntz``, ignoring any UTC offset. Return null if it is malformed."""
    return expr(f"try_cast(regexp_substr({text}, r'{_ISO_8601}') AS timestamp_ntz)")


def wall_clock_literal(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, or a typed null for ``None``."""
    return expr(
        f"TIMESTAMP_NTZ '{value.isoformat()}'"
        if value
        else "cast(NULL AS timestamp_ntz)"
    )


def add_days(day: date, days: int) -> date:
    """Add days to a date, clamping to the valid range because feeds send sentinel dates such as 0001-01-01."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def is_on_days(timestamp: str, days: Iterable[date]) -> Column:
    """Return whether a timestamp falls on one of the given dates."""
    return expr(f"date({timestamp})").isin(
        [expr(f"DATE '{day.isoformat()}'") for day in days]
    )


def hour_start(timestamp: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(
        f"cast(date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"
    )


def micros_between(start: str, end: str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return expr(f"({end} - {start}) div INTERVAL '0.000001' SECOND")


def epoch_micros(timestamp: str) -> Column:
    """Convert a timestamp to microseconds since the epoch, for range-based window frames."""
    return micros_between("TIMESTAMP_NTZ '1970-01-01'", timestamp)


def epoch_hours(timestamp: str) -> Column:
    """Convert a timestamp to whole hours since the epoch."""
    return expr(f"24L * unix_date(date({timestamp})) + hour({timestamp})")
