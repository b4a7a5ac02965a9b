"""Gold proximity reports: taxi counts around each location and the nearest neighbours of each attraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    desc,
    explode,
    expr,
    lit,
    struct,
)

from kerbside.functions.bands import DistanceBands
from kerbside.functions.clock import wall_clock_literal
from kerbside.functions.geo import POINT
from kerbside.functions.numbers import percentage
from kerbside.functions.ordering import nulls_last_sort_key
from kerbside.models.places import (
    HAWKER_CENTRE,
    LOCATION_COLUMNS,
    MRT_STATION_EXIT,
    TOURIST_ATTRACTION,
    filter_by_type,
    select_distinct_points,
)
from kerbside.models.taxis import TIME_COLUMN
from kerbside.operators.balance import lookup_join, repeat_rows
from kerbside.operators.spatial import counts_and_nearest, nearest_points
from kerbside.session import run_concurrently

# Search radii for taxi counts and distance bands for the two reports, in metres.
TAXI_RADII_M = {
    "taxis_within_100m": 100,
    "taxis_within_500m": 500,
    "taxis_within_1km": 1000,
}
TAXI_BANDS = DistanceBands((50, 150, 300, 500))
MRT_BANDS = DistanceBands((500, 1000, 2000))
HAWKER_BANDS = DistanceBands((300, 800, 1500))

PLACE_KEY = (
    "location_id",
    "location_name",
    "location_type",
    "address",
    "location_description",
)

# Tie-break order for equidistant neighbours.
_NEIGHBOUR_ORDER = ("location_id", "location_name", "location_description", "address")


def taxi_counts_by_location(locations: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Build the gold table of taxi counts (100 m, 500 m, 1 km) and nearest-taxi distance per location for a snapshot.

    Location rows are grouped by ``PLACE_KEY``, summing both their counts and the fleet size used as the
    percentage denominator. An empty snapshot produces an empty report. Both inputs should be stored or staged.
    """
    point_metrics, (snapshot_time, fleet_size), location_count = run_concurrently(
        locations.sparkSession,
        [
            lambda: counts_and_nearest(
                select_distinct_points(locations), snapshot, TAXI_RADII_M
            ),
            snapshot.agg(F.max(TIME_COLUMN), count("lon")).first,
            locations.count,
        ],
    )
    location_metrics = (
        lookup_join(
            locations.filter(lit(snapshot_time is not None)),
            location_count,
            point_metrics,
            POINT,
        )
        .groupBy(*PLACE_KEY)
        .agg(
            POINT.any_value().alias("point"),
            *(
                expr(f"coalesce(sum({count_col}), 0) AS {count_col}")
                for count_col in TAXI_RADII_M
            ),
            expr("min(distance_m) AS distance_to_nearest_taxi_m"),
            expr(f"count(*) * {fleet_size} AS total_taxis_in_dataset"),
        )
    )
    return location_metrics.select(
        wall_clock_literal(snapshot_time).alias(TIME_COLUMN),
        *PLACE_KEY,
        "point.*",
        wall_clock_literal(snapshot_time).alias("taxi_data_timestamp"),
        *TAXI_RADII_M,
        "distance_to_nearest_taxi_m",
        *(
            percentage(count_col, "total_taxis_in_dataset", 2).alias(f"pct_{count_col}")
            for count_col in TAXI_RADII_M
        ),
        "total_taxis_in_dataset",
        TAXI_BANDS.category("distance_to_nearest_taxi_m").alias(
            "nearest_taxi_distance_category"
        ),
    ).transform(in_report_order)


def in_report_order(report: DataFrame) -> DataFrame:
    """Order :func:`taxi_counts_by_location` by type, then from the best served place down."""
    return report.orderBy(
        "location_type", desc("taxis_within_100m"), asc_nulls_last("location_name")
    )


def tourist_attractions_proximity(locations: DataFrame) -> DataFrame:
    """Build the gold table of attractions with their nearest MRT exit and hawker centre, at any distance.

    Rows with the same id all get the closest match found for any of them. If no distance can be computed, fall back
    to the first neighbour in ``_NEIGHBOUR_ORDER`` with a null distance. The input should be stored or staged.
    """
    attractions = filter_by_type(locations, TOURIST_ATTRACTION)
    neighbours = filter_by_type(locations, MRT_STATION_EXIT, HAWKER_CENTRE).select(
        "location_type",
        *POINT,
        nulls_last_sort_key(*_NEIGHBOUR_ORDER).alias("neighbour"),
    )
    neighbour_types = {"mrt": MRT_STATION_EXIT, "hawker": HAWKER_CENTRE}

    def min_per_type(value_sql: str) -> list[Column]:
        return [
            expr(
                f"min(if(location_type = '{location_type}', {value_sql}, NULL)) AS {alias}"
            )
            for alias, location_type in neighbour_types.items()
        ]

    candidates, location_count = run_concurrently(
        locations.sparkSession,
        [
            lambda: _find_nearest_candidates(
                attractions, neighbours, list(neighbour_types.values())
            ),
            locations.count,
        ],
    )
    best_matches = (
        lookup_join(
            attractions.select("location_id", *POINT).distinct(),
            location_count,
            candidates,
            POINT,
        )
        .groupBy("location_id")
        .agg(*min_per_type("struct(distance_m, neighbour)"))
    )
    fallback = neighbours.agg(
        struct(*min_per_type("struct(double(NULL) AS distance_m, neighbour)"))
    ).scalar()
    enriched = (
        lookup_join(attractions, location_count, best_matches, ["location_id"])
        .withColumn("unmeasured", fallback)
        .withColumns(
            {
                alias: expr(f"coalesce({alias}, unmeasured.{alias})")
                for alias in neighbour_types
            }
        )
    )
    return enriched.selectExpr(
        *LOCATION_COLUMNS,
        *_neighbour_columns("mrt"),
        *_neighbour_columns("hawker", "address"),
        f"{MRT_BANDS.category_sql('mrt.distance_m')} AS mrt_proximity_category",
        f"{HAWKER_BANDS.category_sql('hawker.distance_m')} AS hawker_proximity_category",
    )


def _find_nearest_candidates(
    attractions: DataFrame, neighbours: DataFrame, location_types: list[str]
) -> DataFrame:
    """Find each attraction point's nearest ``neighbour`` candidates per type, including ties, in a single search."""
    group_keys = ["location_type", *POINT]
    deduplicated = neighbours.groupBy(*group_keys).agg(
        F.min("neighbour").alias("neighbour")
    )
    probes = select_distinct_points(attractions).withColumn(
        "location_type", explode(lit(location_types))
    )
    nearest = nearest_points(
        probes,
        neighbours.select(*group_keys).distinct(),
        on=["location_type"],
        with_ties=True,
    )
    targets = deduplicated.withColumnsRenamed(
        {"lon": "target_lon", "lat": "target_lat"}
    )
    return nearest.join(targets, ["location_type", "target_lon", "target_lat"])


def _neighbour_columns(alias: str, *extra_fields: str) -> list[str]:
    field_suffixes = {
        "location_id": "location_id",
        "location_name": "name",
        "location_description": "description",
    }
    field_suffixes.update({field: field for field in extra_fields})
    return [
        *(
            f"{alias}.neighbour.{field} AS nearest_{alias}_{suffix}"
            for field, suffix in field_suffixes.items()
        ),
        f"{alias}.distance_m AS distance_to_nearest_{alias}_m",
        f"round({alias}.distance_m) AS distance_to_nearest_{alias}_m_rounded",
    ]


def hawker_taxi_ranking(locations: DataFrame, report: DataFrame) -> DataFrame:
    """Rank hawker centres by taxis within 500 m, with one row per location and report row pair that shares an id.

    A generic name makes its id a hot key on both sides. To avoid skew, duplicate rows are aggregated into counts
    before the join and expanded across many tasks afterwards.
    """
    location_cols = ["location_name", "location_type"]
    metric_cols = ["taxis_within_500m", "nearest_taxi_distance_category"]
    centre_counts = (
        filter_by_type(locations, HAWKER_CENTRE)
        .groupBy("location_id", *location_cols)
        .agg(expr("count(*) AS centres"))
    )
    report_counts = report.groupBy("location_id", *metric_cols).agg(
        expr("count(*) AS reports")
    )
    pair_counts = centre_counts.join(report_counts, "location_id").selectExpr(
        *location_cols, *metric_cols, "centres * reports AS pairs"
    )
    return (
        repeat_rows(pair_counts, "pairs")
        .orderBy(desc("taxis_within_500m"), "location_name", "copy")
        .drop("copy")
    )
