"""Build a release in an isolated environment and diff it against the published tables.

Each environment is a separate warehouse under ``<warehouse>/environments/<name>``. The root warehouse is the
unnamed environment.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from kerbside.datasets import Datasets
from kerbside.models.catalog import GOLD_TABLES, SILVER_TABLES
from kerbside.operators.balance import union_all
from kerbside.plans.layers import build_all
from kerbside.sources.warehouse import Warehouse

_TABLES = SILVER_TABLES + GOLD_TABLES

# Columns that can differ between correct builds, due to floating-point error or which point represents a location.
_DIFF_EXCLUDED_COLUMNS = {
    "taxi_counts_by_location": ("distance_to_nearest_taxi_m", "lon", "lat"),
    "tourist_attractions_proximity": (
        "distance_to_nearest_mrt_m",
        "distance_to_nearest_hawker_m",
    ),
}


def build_environment(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    environment: str | None = "candidate",
) -> DataFrame:
    """Build the silver and gold tables in the given environment only, and return their row counts."""
    datasets = _get_environment(Warehouse(spark, warehouse_dir), raw_dir, environment)
    build_all(datasets, _TABLES)
    return union_all(
        datasets.stored(name).selectExpr(f"'{name}' AS model", "count(*) AS row_count")
        for name in _TABLES
    )


def compare_environments(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    published: str | None = None,
    candidate: str | None = "candidate",
) -> DataFrame:
    """Count the unchanged, added and removed rows of each stored table in ``candidate`` relative to ``published``.

    Each differing row is written to ``differences/<table>`` with its ``rows_added`` and ``rows_removed``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    environments = [
        _get_environment(warehouse, raw_dir, name) for name in (published, candidate)
    ]

    def compare_table(name: str) -> DataFrame:
        old, new = (
            env.stored(name).drop(*_DIFF_EXCLUDED_COLUMNS.get(name, ()))
            for env in environments
        )
        changes = warehouse.write("differences", name, diff_rows(old, new))
        totals = changes.selectExpr(
            *(
                f"coalesce(sum({column}), 0) AS {column}"
                for column in ("rows_added", "rows_removed")
            )
        )
        return totals.withColumn(
            "published_rows", old.agg(count("*")).scalar()
        ).selectExpr(
            f"'{name}' AS model",
            "published_rows",
            "published_rows - rows_removed + rows_added AS candidate_rows",
            "published_rows - rows_removed AS rows_kept",
            "rows_added",
            "rows_removed",
        )

    return union_all(
        environments[0].together(*(partial(compare_table, name) for name in _TABLES))
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between the two tables.

    Additions and removals are computed in a single shuffle, with map-side partial aggregation.
    """
    deltas = old.withColumn("gain", lit(-1)).unionByName(new.withColumn("gain", lit(1)))
    changed = (
        deltas.groupBy(*old.columns).agg(expr("sum(gain) AS gain")).filter("gain != 0")
    )
    return changed.selectExpr(
        *old.columns,
        "greatest(gain, 0) AS rows_added",
        "greatest(-gain, 0) AS rows_removed",
    )


def _get_environment(warehouse: Warehouse, raw_dir: str, name: str | None) -> Datasets:
    return Datasets(
        warehouse.spark,
        raw_dir,
        warehouse.path("environments", name) if name else warehouse.root,
    )
