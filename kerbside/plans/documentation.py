"""Data catalogue and column profiles for the warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit

from kerbside.datasets import Datasets
from kerbside.models import descriptions
from kerbside.models.catalog import GOLD_TABLES, MODELS, SILVER_TABLES
from kerbside.operators.balance import union_all
from kerbside.operators.staging import create_small_dataframe
from kerbside.plans.layers import build_missing
from kerbside.quality.suite import CHECKS

_TABLES = SILVER_TABLES + GOLD_TABLES
_DECLARED_COLUMNS_SCHEMA = """
    layer string, model string, column_name string, column_position int, data_type string, description string,
    checks bigint"""


def data_catalog(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish and return the description, type, check count and profile of every silver and gold column.

    Missing tables are built first. Table-level descriptions are written to ``data_catalog_tables``.
    """
    datasets = Datasets(spark, raw_dir, warehouse_dir)
    build_missing(datasets, _TABLES)
    table_descriptions = [
        (MODELS[name].layer, name, descriptions.TABLES[name]) for name in _TABLES
    ]
    datasets.publish(
        "data_catalog_tables",
        create_small_dataframe(
            spark, table_descriptions, "layer string, model string, description string"
        ),
    )

    metadata = create_small_dataframe(
        spark,
        [column for name in _TABLES for column in _declared_columns(name)],
        _DECLARED_COLUMNS_SCHEMA,
    )
    profiles = union_all(
        profile_columns(datasets.stored(name)).withColumn("model", lit(name))
        for name in _TABLES
    )
    catalog = metadata.join(profiles, ["model", "column_name"])
    return datasets.publish(
        "data_catalog",
        catalog.select(*metadata.columns, *profiles.drop(*metadata.columns).columns),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's ``row_count``, ``null_rows`` and exact ``distinct_values`` in a single scan.

    Distinct counts are skipped for doubles: nearly all are unique, and counting them would shuffle the whole table.
    """

    def build_stats(name: str, data_type: str) -> Column:
        distinct_sql = (
            "bigint(NULL)" if data_type == "double" else f"count(DISTINCT {name})"
        )
        counts_sql = f"count(*) AS row_count, count(*) - count({name}) AS null_rows, {distinct_sql} AS distinct_values"
        return expr(f"struct('{name}' AS column_name, {counts_sql})")

    return df.agg(
        array(*(build_stats(*column) for column in df.dtypes)).alias("all")
    ).select(inline("all"))


def _declared_columns(name: str) -> list[tuple]:
    model = MODELS[name]
    checked_columns = [
        column
        for check in CHECKS[name]
        for column in getattr(check, "point", [check.column])
    ]
    return [
        (
            model.layer,
            name,
            column,
            position,
            data_type,
            descriptions.COLUMNS[name][column],
            checked_columns.count(column),
        )
        for position, (column, data_type) in enumerate(model.columns.items(), start=1)
    ]
