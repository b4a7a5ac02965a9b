"""Site proximity reports: district distances, nearby amenities and near-duplicates."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, levenshtein, row_number, translate

from kerbside.datasets import Datasets
from kerbside.functions.geo import POINT, Point, distance_m
from kerbside.functions.text import fingerprint
from kerbside.models.places import (
    HAWKER_CENTRE,
    MRT_STATION_EXIT,
    TOURIST_ATTRACTION,
    filter_by_type,
    select_distinct_points,
)
from kerbside.operators.balance import (
    cross_join_lookup,
    choose_num_partitions,
    with_group_aggregates,
)
from kerbside.operators.spatial import count_groups_within, pairs_within, radius_counts
from kerbside.operators.staging import stage

_NGRAM_LENGTH = 3


def distance_matrix(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the distance from every site to every district centre, ranked nearest first."""
    datasets = Datasets(spark, raw_dir, warehouse_dir)
    sites = (
        datasets.sites()
        .select("location_id", *POINT)
        .repartition(choose_num_partitions(spark), "location_id")
    )
    distance_window = Window.partitionBy("location_id").orderBy(
        "distance_m", "district_id"
    )
    return (
        cross_join_lookup(
            sites, datasets.districts.select("district_id", "centre_lon", "centre_lat")
        )
        .select(
            "location_id",
            "district_id",
            distance_m(POINT, Point("centre_lon", "centre_lat")).alias("distance_m"),
        )
        .withColumn("closeness_rank", row_number().over(distance_window))
    )


def attraction_amenities(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count hawker centres, MRT exits and stations, and other attractions within walking distance of each attraction."""
    datasets = Datasets(spark, raw_dir, warehouse_dir)
    sites = datasets.sites()
    attractions = filter_by_type(sites, TOURIST_ATTRACTION)
    points = select_distinct_points(attractions)
    exits = filter_by_type(sites, MRT_STATION_EXIT).withColumn(
        "station", fingerprint("location_name")
    )
    counts_by_type, station_counts = datasets.together(
        lambda: radius_counts(
            points, sites, {"short_walk": 800, "long_walk": 1000}, by=["location_type"]
        ),
        lambda: count_groups_within(points, exits, 1000, "station").withColumnRenamed(
            "groups", "stations_1km"
        ),
    )
    amenity_counts = counts_by_type.groupBy(*POINT).agg(
        expr(
            f"sum(short_walk) FILTER (WHERE location_type = '{HAWKER_CENTRE}') AS hawker_centres_800m"
        ),
        expr(
            f"sum(long_walk) FILTER (WHERE location_type = '{TOURIST_ATTRACTION}') - 1 AS attractions_1km"
        ),
        expr(
            f"sum(long_walk) FILTER (WHERE location_type = '{MRT_STATION_EXIT}') AS exits_1km"
        ),
    )
    return (
        attractions.join(
            amenity_counts.join(station_counts, list(POINT), "left"), list(POINT)
        )
        .select(
            "location_id",
            "location_name",
            "hawker_centres_800m",
            "exits_1km",
            "stations_1km",
            "attractions_1km",
        )
        .fillna(0)
    )


def location_near_duplicates(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    radius_m: float = 100,
    max_edits: int = 2,
) -> DataFrame:
    """Find near-duplicate hawker centres and attractions by proximity and the edit distance between their names.

    Name comparison ignores ASCII case, spaces, underscores and apostrophes.
    """
    sites = Datasets(spark, raw_dir, warehouse_dir).sites(
        HAWKER_CENTRE, TOURIST_ATTRACTION
    )
    normalised_sites = sites.withColumn(
        "plain_name",
        translate(
            "location_name", string.ascii_uppercase + " _'", string.ascii_lowercase
        ),
    )
    site_ngrams = stage(_explode_rarest_ngrams(normalised_sites, max_edits))
    sides = {
        side: site_ngrams.withColumnRenamed("location_id", f"location_id_{side}")
        for side in "ab"
    }
    candidate_pairs = (
        pairs_within(sides["a"], sides["b"], radius_m, on=["location_type", "gram"])
        .filter("location_id_a < location_id_b")
        .select("location_id_a", "location_id_b", "location_type", "distance_m")
        .distinct()
    )
    for side in sides:
        names = normalised_sites.selectExpr(
            f"location_id AS location_id_{side}",
            f"location_name AS name_{side}",
            f"plain_name AS plain_{side}",
        )
        candidate_pairs = candidate_pairs.join(names, f"location_id_{side}")
    return (
        candidate_pairs.withColumn(
            "name_edits", levenshtein("plain_a", "plain_b", max_edits)
        )
        .filter("name_edits >= 0")
        .select(
            "location_id_a",
            "location_id_b",
            "location_type",
            "name_a",
            "name_b",
            "name_edits",
            "distance_m",
        )
    )


def _explode_rarest_ngrams(sites: DataFrame, max_edits: int) -> DataFrame:
    """Explode each site into one row per blocking key (``gram``), using the rarest trigrams of its name.

    An edit changes at most three trigrams, so names within ``max_edits`` share one of their ``3 * max_edits + 1``
    rarest (prefix filtering; Xiao, Wang and Lin, 2008). This avoids comparing all pairs of sites at one address.
    The empty n-gram, ranked last, is a fallback for names too short to have that many trigrams.
    """
    offsets_sql = f"sequence(1, greatest(length(plain_name) - {_NGRAM_LENGTH - 1}, 1))"
    trigrams_sql = f"transform({offsets_sql}, start -> substring(plain_name, start, {_NGRAM_LENGTH}))"
    explode_sql = f"explode(array_union({trigrams_sql}, array(''))) AS gram"
    ngrams = sites.selectExpr("location_id", "location_type", *POINT, explode_sql)
    frequency_window = Window.partitionBy("location_id").orderBy(
        expr("gram = ''"), "uses", "gram"
    )
    return (
        with_group_aggregates(
            ngrams, ["gram"], "count(*) AS uses", spread_by=["location_id"]
        )
        .withColumn("rarity", row_number().over(frequency_window))
        .filter(f"rarity <= {_NGRAM_LENGTH * max_edits + 1}")
        .select(*ngrams.columns)
    )
