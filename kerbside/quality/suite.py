"""The 46 declared data quality checks, and the jobs that run them against stored tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbside.datasets import Datasets
from kerbside.models.catalog import GOLD_TABLES, SILVER_TABLES, select_tables
from kerbside.models.places import LOCATION_TYPES, TOURIST_ATTRACTION
from kerbside.models.proximity import HAWKER_BANDS, MRT_BANDS, TAXI_BANDS, TAXI_RADII_M
from kerbside.operators.balance import union_all
from kerbside.operators.staging import stage
from kerbside.plans.layers import build_missing
from kerbside.quality.checks import (
    WARN,
    AcceptedValues,
    Check,
    GeoBounds,
    HasPoint,
    NotNull,
    Relationships,
    RowCheck,
    Unique,
    run_checks,
    count_by_status,
)

log = logging.getLogger(__name__)

# Checks keyed by table name.
ChecksByTable = Mapping[str, Sequence[Check]]

_LOCATION_COMPLETENESS_CHECKS = (
    NotNull("location_id"),
    NotNull("location_name"),
    NotNull("location_type"),
    HasPoint("location_coords"),
)

CHECKS: dict[str, tuple[RowCheck, ...]] = {
    "taxi_availability": (
        NotNull("timestamp_sgt"),
        HasPoint("taxi_coords"),
        GeoBounds("taxi_coords", severity=WARN),
    ),
    "taxi_availability_metadata": (NotNull("timestamp_sgt"), NotNull("taxi_count")),
    "hawker_centres": (
        NotNull("objectid"),
        NotNull("name"),
        NotNull("num_cooked_food_stalls"),
        HasPoint("coords"),
        GeoBounds("coords", severity=WARN),
    ),
    "mrt_station_exits": (
        NotNull("station_name"),
        NotNull("exit_code"),
        HasPoint("coords"),
        GeoBounds("coords", severity=WARN),
    ),
    "tourist_attractions": (
        NotNull("page_title"),
        HasPoint("coords"),
        GeoBounds("coords"),
    ),
    "all_locations": (
        *_LOCATION_COMPLETENESS_CHECKS,
        AcceptedValues("location_type", LOCATION_TYPES),
        GeoBounds("location_coords", severity=WARN),
    ),
    "taxi_counts": (NotNull("timestamp_sgt"), NotNull("taxi_count")),
    "taxi_counts_by_location": (
        NotNull("timestamp_sgt"),
        *_LOCATION_COMPLETENESS_CHECKS,
        *map(NotNull, TAXI_RADII_M),
        NotNull("total_taxis_in_dataset"),
        NotNull("nearest_taxi_distance_category"),
        AcceptedValues("location_type", LOCATION_TYPES),
        AcceptedValues("nearest_taxi_distance_category", TAXI_BANDS.categories),
    ),
    "tourist_attractions_proximity": (
        *_LOCATION_COMPLETENESS_CHECKS,
        NotNull("mrt_proximity_category"),
        NotNull("hawker_proximity_category"),
        AcceptedValues("location_type", (TOURIST_ATTRACTION,)),
        AcceptedValues("mrt_proximity_category", MRT_BANDS.categories),
        AcceptedValues("hawker_proximity_category", HAWKER_BANDS.categories),
    ),
}

# Opt-in checks for key uniqueness and referential integrity.
KEY_CHECKS: ChecksByTable = {
    "all_locations": (Unique("location_id", severity=WARN),),
    "taxi_availability_metadata": (
        Unique("timestamp_sgt"),
        Relationships(
            "timestamp_sgt", "taxi_availability", "timestamp_sgt", severity=WARN
        ),
    ),
    "taxi_counts": (
        Relationships("timestamp_sgt", "taxi_availability", "timestamp_sgt"),
    ),
    "taxi_counts_by_location": (
        Unique("location_id"),
        Relationships("location_id", "all_locations", "location_id"),
    ),
    "tourist_attractions_proximity": (
        Relationships("nearest_mrt_location_id", "all_locations", "location_id"),
    ),
}


def merge_checks(*suites: ChecksByTable | None) -> dict[str, list[Check]]:
    """Merge the suites into a list of checks for each of the nine tables. Raise if a check references any other table."""
    checks: dict[str, list[Check]] = {
        model: [] for model in SILVER_TABLES + GOLD_TABLES
    }
    for model, model_checks in (
        item for suite in suites for item in (suite or {}).items()
    ):
        for table in {model}.union(*(check.other_tables for check in model_checks)):
            select_tables(list(checks), table)
        checks[model] += model_checks
    return checks


def check_stored_tables(data: Datasets, checks: ChecksByTable) -> DataFrame:
    """Run the checks on the stored models without stopping on failures, and log counts by status. No tables are built."""
    report_df = stage(
        union_all(
            run_checks(data.stored(model), model_checks, data.stored).selectExpr(
                f"'{model}' AS model", "* EXCEPT (row_count)"
            )
            for model, model_checks in checks.items()
        )
    )
    status_counts = count_by_status(report_df)
    summary = " ".join(f"{status}={count}" for status, count in status_counts.items())
    log.log(
        logging.WARNING if status_counts["ERROR"] else logging.INFO,
        "Data tests: %s",
        summary,
    )
    return report_df


def silver_quality_report(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Validate the stored silver tables, or only ``model``. Missing tables are built first."""
    return _build_check_report(
        Datasets(spark, raw_dir, warehouse_dir), select_tables(SILVER_TABLES, model)
    )


def gold_quality_report(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Validate the stored gold reports, or only ``model``. Missing reports are built first."""
    return _build_check_report(
        Datasets(spark, raw_dir, warehouse_dir), select_tables(GOLD_TABLES, model)
    )


def quality_report(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    model: str | None = None,
    more_checks: ChecksByTable | None = None,
) -> DataFrame:
    """Validate all nine stored tables, or only ``model``. Missing tables are built first."""
    return _build_check_report(
        Datasets(spark, raw_dir, warehouse_dir),
        select_tables(SILVER_TABLES + GOLD_TABLES, model),
        more_checks,
    )


def _build_check_report(
    data: Datasets, models: Sequence[str], more_checks: ChecksByTable | None = None
) -> DataFrame:
    checks = {
        model: model_checks
        for model, model_checks in merge_checks(CHECKS, more_checks).items()
        if model in models
    }
    parent_tables = {
        table
        for model_checks in checks.values()
        for check in model_checks
        for table in check.other_tables
    }
    build_missing(data, [*models, *parent_tables.difference(models)])
    return check_stored_tables(data, checks)
