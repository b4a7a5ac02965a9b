"""Infer the movement of anonymous taxis between consecutive polls.

The feeds list only available taxis and have no taxi IDs. Positions with identical coordinates in consecutive polls of
a feed are treated as the same taxi. The remaining taxis are greedily matched to new positions within a minute's drive,
closest first, until no candidate pairs remain. An unmatched position in the earlier poll is a likely pickup, and one
in the later poll is a likely drop-off.

Positions are never compared across missed polls, so a feed outage is not mistaken for a spike in pickups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    collect_list,
    expr,
    inline,
    lead,
    lit,
    pmod,
    struct,
    xxhash64,
)

from kerbside.datasets import Datasets
from kerbside.functions.clock import micros_between
from kerbside.functions.geo import POINT, map_cell
from kerbside.functions.text import fingerprint
from kerbside.models import taxis
from kerbside.models.taxis import POLL_INTERVAL, TIME_COLUMN
from kerbside.operators.balance import skew_join, choose_num_partitions, union_all
from kerbside.operators.blocks import JoinSide
from kerbside.operators.matching import match_surpluses
from kerbside.operators.spatial import TARGET
from kerbside.operators.staging import stage, stage_columnar
from kerbside.sources.feeds import TAXIS

# Maximum distance an available taxi is assumed to move between polls: one minute at 60 km/h.
MAX_MOVE_M = 1000

_STEP_KEYS = ["feed", "step_start", "step_end"]


def extract_feed_positions(raw: DataFrame) -> DataFrame:
    """Extract and stage positions with a hashed ``feed`` ID. Rows with a null ``dataset_id`` form their own feed.

    Refetched or redelivered documents are deduplicated to avoid counting the same taxis twice.
    """
    documents = taxis.with_metadata_and_coordinates(raw).select(
        fingerprint("dataset_id", "data").alias("document"),
        xxhash64("dataset_id").alias("feed"),
        TIME_COLUMN,
        "coordinates",
    )
    return stage_columnar(
        taxis.positions(
            taxis.explode_taxi_positions(documents.dropDuplicates(["document"]), "feed")
        )
    )


def count_positions_per_step(positions: DataFrame) -> DataFrame:
    """Return staged taxi counts per point ``before`` and ``after`` each step (two consecutive polls of a feed).

    Each poll's points are packed into one row for the join and shuffle, or salted across several if the poll is too
    large. Each step's output rows are contiguous, which reduces the size of the table and of downstream shuffles.
    """
    polls = JoinSide.of(positions, ["feed", TIME_COLUMN])
    salt = pmod(xxhash64(*POINT), lit(polls.most_salts)).alias("part")
    packed_points = positions.groupBy("feed", TIME_COLUMN, salt).agg(
        collect_list(struct(*POINT)).alias("points")
    )
    steps = (
        positions.selectExpr("feed", f"{TIME_COLUMN} AS step_start")
        .distinct()
        .withColumn(
            "step_end",
            lead("step_start").over(Window.partitionBy("feed").orderBy("step_start")),
        )
        .filter(expr("step_end - step_start") <= lit(POLL_INTERVAL))
        .withColumn(TIME_COLUMN, expr("explode(array(step_start, step_end))"))
    )
    return stage_columnar(
        skew_join(packed_points, stage(steps), ["feed", TIME_COLUMN])
        .repartition(
            choose_num_partitions(positions.sparkSession, 2 * polls.rows),
            *_STEP_KEYS,
            "part",
        )
        .select(*_STEP_KEYS, "part", TIME_COLUMN, inline("points"))
        .groupBy(*_STEP_KEYS, "part", *POINT)
        .agg(
            expr(f"count_if({TIME_COLUMN} = step_start) AS before"),
            expr(f"count_if({TIME_COLUMN} = step_end) AS after"),
        )
        .drop("part")
    )


def infer_moves(step_counts: DataFrame, max_move_m: float) -> DataFrame:
    """Return staged counts of ``taxis`` moving from ``lon``, ``lat`` to ``target_lon``, ``target_lat`` per step."""
    deltas = step_counts.selectExpr(*_STEP_KEYS, *POINT, "before - after AS surplus")
    return match_surpluses(deltas, _STEP_KEYS, max_move_m).withColumnRenamed(
        "amount", "taxis"
    )


def taxi_movement_inference(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    max_move_m: float = MAX_MOVE_M,
) -> DataFrame:
    """Estimate waiting, cruising, pickup and drop-off counts per map cell.

    ``taxis_before`` counts a cell's ``positions`` that have a next poll, and ``taxis_after`` those with a previous one.
    """
    positions = extract_feed_positions(
        Datasets(spark, raw_dir, warehouse_dir).whole_feed(TAXIS)
    )
    step_counts = count_positions_per_step(positions)
    moves = infer_moves(step_counts, max_move_m).withColumn(
        "seconds", micros_between("step_start", "step_end") / 1e6
    )
    events = union_all(
        [
            positions.select(*map_cell(), expr("1L AS positions")),
            step_counts.select(
                *map_cell(), "before", "after", expr("least(before, after) AS waiting")
            ),
            moves.select(
                *map_cell(),
                expr("taxis AS moved_from"),
                expr("3.6 * distance_m / seconds AS kmh"),
            ),
            moves.select(*map_cell(TARGET), expr("taxis AS moved_to")),
        ]
    ).fillna(0)
    return events.groupBy("cell_x", "cell_y").agg(
        expr("sum(positions) AS positions"),
        expr("sum(before) AS taxis_before"),
        expr("sum(after) AS taxis_after"),
        expr("sum(waiting) AS waiting"),
        expr("sum(moved_from) AS cruising_from"),
        expr("sum(moved_to) AS cruising_to"),
        expr("sum(before - waiting - moved_from) AS pickups"),
        expr("sum(after - waiting - moved_to) AS dropoffs"),
        expr("try_divide(sum(moved_from * kmh), sum(moved_from)) AS avg_cruising_kmh"),
    )


def taxi_cruising_routes(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    max_move_m: float = MAX_MOVE_M,
) -> DataFrame:
    """Estimate origin-destination counts for available taxis cruising between different map cells."""
    positions = extract_feed_positions(
        Datasets(spark, raw_dir, warehouse_dir).whole_feed(TAXIS)
    )
    moves = infer_moves(count_positions_per_step(positions), max_move_m)
    return (
        moves.groupBy(*map_cell(name="from"), *map_cell(TARGET, name="to"))
        .agg(
            expr("sum(taxis) AS moves"),
            expr("sum(taxis * distance_m) / sum(taxis) AS avg_distance_m"),
        )
        .filter("from_x != to_x OR from_y != to_y")
    )
