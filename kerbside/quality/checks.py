"""Generic data quality checks for any table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    format_string,
    isnull,
    lit,
    struct,
    when,
)

from kerbside.functions.geo import POINT, SINGAPORE, BoundingBox, Point

WARN = "warn"
ERROR = "error"
STATUSES = ("PASS", "WARN", "ERROR")


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on one column."""

    name: ClassVar[str]

    column: str
    _: KW_ONLY
    severity: str = ERROR

    def __post_init__(self) -> None:
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"severity must be {WARN!r} or {ERROR!r}, got {self.severity!r}"
            )

    @property
    def other_tables(self) -> set[str]:
        """The names of any additional tables the check reads."""
        return set()


@dataclass(frozen=True)
class RowCheck(Check):
    """A check evaluated independently for each row."""

    @abstractmethod
    def broken(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""

    def failures(self) -> Column:
        """Return the aggregate expression for the reported failure count."""
        return count_if(self.broken())

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail the check."""
        return df.filter(self.broken())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column is not null. Empty strings pass."""

    name: ClassVar[str] = "not_null"

    def broken(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class HasPoint(NotNull):
    """Check that the row has coordinates. ``column`` is the point's label in reports."""

    point: Point = POINT

    def broken(self) -> Column:
        return ~self.point.exists()


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that the column is null or in ``values``. Each distinct invalid value counts as one failure."""

    name: ClassVar[str] = "accepted_values"

    values: Sequence[object]

    def broken(self) -> Column:
        return ~col(self.column).isin(*self.values)

    def failures(self) -> Column:
        return count_distinct(when(self.broken(), col(self.column)))


@dataclass(frozen=True)
class GeoBounds(RowCheck):
    """Check that the point, if present, is within the bounding box. ``column`` is the point's label in reports."""

    name: ClassVar[str] = "geo_bounds"

    point: Point = POINT
    box: BoundingBox = SINGAPORE

    def broken(self) -> Column:
        return ~self.box.contains(self.point)

    def explained(self, df: DataFrame) -> DataFrame:
        """Return the ``longitude``, ``latitude`` and an ``error_message`` for each out-of-bounds point."""
        rounded_coords = [F.round(coordinate, 6) for coordinate in self.point]
        message = format_string(
            "Point (%.6f, %.6f) is outside %s bounds",
            *rounded_coords,
            lit(self.box.name),
        )
        return (
            self.violations(df)
            .select(*self.point, message)
            .toDF("longitude", "latitude", "error_message")
        )


@dataclass(frozen=True)
class TableCheck(Check):
    """A check evaluated across multiple rows or tables."""

    @abstractmethod
    def failures_in(
        self, df: DataFrame, load_table: Callable[[str], DataFrame]
    ) -> DataFrame:
        """Return a single-row DataFrame with the failure count."""


@dataclass(frozen=True)
class Unique(TableCheck):
    """Check that values are unique. Each duplicated value counts as one failure, and nulls pass."""

    name: ClassVar[str] = "unique"

    def failures_in(
        self, df: DataFrame, load_table: Callable[[str], DataFrame]
    ) -> DataFrame:
        return find_duplicate_values(df, self.column).selectExpr("count(*)")


@dataclass(frozen=True)
class Relationships(TableCheck):
    """Check referential integrity against the ``parent`` table. Each orphan row counts as one failure, and nulls pass."""

    name: ClassVar[str] = "relationships"

    parent: str
    parent_column: str

    @property
    def other_tables(self) -> set[str]:
        return {self.parent}

    def failures_in(
        self, df: DataFrame, load_table: Callable[[str], DataFrame]
    ) -> DataFrame:
        orphans_df = find_orphan_keys(
            df, self.column, load_table(self.parent), self.parent_column
        )
        return orphans_df.selectExpr("coalesce(sum(child_rows), 0)")


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value as ``repeated_value``, with its ``row_count``."""
    counts_df = df.groupBy(col(column).alias("repeated_value")).agg(
        expr("count(*) AS row_count")
    )
    return counts_df.filter("repeated_value IS NOT NULL AND row_count > 1")


def find_orphan_keys(
    child_df: DataFrame, child_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null key missing from the parent table as ``orphan_key``, with its ``child_rows`` count."""
    child_keys_df = child_df.groupBy(col(child_key).alias("orphan_key")).agg(
        expr("count(*) AS child_rows")
    )
    parent_keys_df = parent_df.select(col(parent_key).alias("orphan_key")).distinct()
    return child_keys_df.filter("orphan_key IS NOT NULL").join(
        parent_keys_df, "orphan_key", "left_anti"
    )


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    load_table: Callable[[str], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per check with its ``failures`` and ``status``. All row checks share a single table scan.

    ``row_count`` is the number of input rows. Parent tables are read with ``load_table``, or from Spark's catalog by default.
    """
    agg_exprs, result_structs = [], []
    for index, check in enumerate(checks):
        if isinstance(check, RowCheck):
            agg_exprs.append(check.failures().alias(f"failures_{index}"))
            failures = col(f"failures_{index}")
        else:
            failures = check.failures_in(
                df, load_table or df.sparkSession.table
            ).scalar()
        check_metadata = lit([check.column, check.name, check.severity])
        result_structs.append(
            struct(check_metadata.alias("rule"), failures.alias("failures"))
        )
    return (
        df.agg(expr("count(*) AS row_count"), *agg_exprs)
        .select(array(*result_structs).alias("outcomes"), "row_count")
        .selectExpr("inline(outcomes)", "row_count")
        .selectExpr(
            "rule[0] AS column_name",
            "rule[1] AS check_name",
            "rule[2] AS severity",
            "failures",
            "if(failures = 0, 'PASS', upper(rule[2])) AS status",
            "row_count",
        )
    )


def fails_any_check(checks: Sequence[RowCheck]) -> Column:
    """Return a predicate that is true if a row fails at least one check. It is never null."""
    return coalesce(
        reduce(or_, (check.broken() for check in checks), lit(False)), lit(False)
    )


def broken_checks(checks: Sequence[RowCheck]) -> Column:
    """Return an array of labels for the checks a row fails, such as ``not_null(name)``."""
    labels = (when(check.broken(), f"{check.name}({check.column})") for check in checks)
    return array_compact(array(*labels).cast("array<string>"))


def count_by_status(report_df: DataFrame) -> dict[str, int]:
    """Count the checks in a report by status."""
    return (
        report_df.agg(
            *(expr(f"count_if(status = '{status}') AS {status}") for status in STATUSES)
        )
        .first()
        .asDict()
    )
