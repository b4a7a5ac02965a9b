"""Full-layer builds without quality gates. See :mod:`kerbside.plans.gated` for gated builds."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbside.datasets import Datasets
from kerbside.models.catalog import GOLD_TABLES, MODELS, SILVER_TABLES, select_tables
from kerbside.operators.balance import union_all
from kerbside.session import run_concurrently

T = TypeVar("T")

# The column summed as each gold table's control total, for quick reconciliation between builds.
_CONTROL_COLUMNS = {
    "taxi_counts": "taxi_count",
    "taxi_counts_by_location": "taxis_within_1km",
    "tourist_attractions_proximity": "distance_to_nearest_mrt_m_rounded",
}


def run_in_dependency_order(
    spark: SparkSession, models: Sequence[str], step: Callable[[str], T]
) -> Iterator[T]:
    """Run ``step`` for each model after its upstream models finish. Independent models run concurrently."""
    pending_models = list(models)
    while pending_models:
        ready_models = [
            name
            for name in pending_models
            if MODELS[name].upstream.isdisjoint(pending_models)
        ]
        yield from run_concurrently(
            spark, [partial(step, name) for name in ready_models]
        )
        pending_models = [name for name in pending_models if name not in ready_models]


def build_all(data: Datasets, models: Sequence[str]) -> list[DataFrame]:
    """Rebuild the models in dependency order, so each reads the newly written upstream tables."""
    return list(run_in_dependency_order(data.spark, models, data.build))


def build_missing(data: Datasets, models: Sequence[str]) -> None:
    """Build any of the given models that do not yet exist in the warehouse."""
    build_all(data, [name for name in models if not data.is_stored(name)])


def build_silver_layer(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Rebuild all six silver tables, or only ``model``, and return row counts per table."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    models = select_tables(SILVER_TABLES, model)
    build_all(data, models)
    return union_all(
        _summarize_silver_table(name, data.stored(name)) for name in models
    )


def _summarize_silver_table(name: str, df: DataFrame) -> DataFrame:
    has_point_sql = "lon IS NOT NULL" if "lon" in df.columns else "false"
    return (
        df.groupBy(*df.columns)
        .agg(expr("count(*) AS copies"))
        .selectExpr(
            f"'{name}' AS model",
            "coalesce(sum(copies), 0) AS row_count",
            "count(*) AS distinct_rows",
            f"coalesce(sum(copies) FILTER (WHERE {has_point_sql}), 0) AS rows_with_point",
        )
    )


def build_gold_layer(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Rebuild the three gold reports from stored silver tables, and return row counts and control totals.

    Missing silver tables are built first; existing ones are not refreshed. The reports are written to the same
    warehouse unless ``target_dir`` specifies another.
    """
    silver = Datasets(spark, raw_dir, warehouse_dir)
    gold = Datasets(spark, raw_dir, target_dir) if target_dir else silver
    build_missing(silver, SILVER_TABLES)

    def build_model(name: str) -> DataFrame:
        return gold.store(name, silver.derive(name)).selectExpr(
            f"'{name}' AS model",
            "count(*) AS row_count",
            f"coalesce(sum(bigint({_CONTROL_COLUMNS[name]})), 0) AS control_total",
        )

    return union_all(run_in_dependency_order(spark, GOLD_TABLES, build_model))
