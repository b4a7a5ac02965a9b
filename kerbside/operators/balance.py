"""Skew-resistant joins and row expansions that distribute work evenly across tasks."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from kerbside.operators.staging import Stage, stage

# Broadcast threshold in rows. Only rows of numbers and ids are broadcast, so the default is about 100 MB.
BROADCAST_ROWS_SETTING = "spark.kerbside.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_500_000

_BLOCK_ROWS = 1024

# Target rows per task. Sorting or aggregating this many narrow rows takes a few hundred megabytes.
_TASK_ROWS = 2_000_000


def can_broadcast(spark: SparkSession, rows: int) -> bool:
    return rows <= int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a fixed-width DataFrame if its row count upper bound, ``rows``, is within the limit."""
    return broadcast(df) if can_broadcast(df.sparkSession, rows) else df


def choose_num_partitions(spark: SparkSession, rows: int = 0) -> int:
    """Choose a partition count for a step that is compute-heavy for its input size, or that holds ``rows`` rows."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        shuffle_partitions,
        math.ceil(rows / _TASK_ROWS),
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a stored or staged table if it has too few non-empty partitions to keep the cluster busy."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if parallelism / 2 < num_partitions <= 2 * parallelism:
        # A file with a single large row group is read as many partitions, all but one of them empty.
        num_partitions = df.select(spark_partition_id()).distinct().count()
    return df.repartition(parallelism) if num_partitions <= parallelism / 2 else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: str,
    spread_by: Sequence[str],
    having: str = "true",
    stage_groups: Stage = lambda groups: groups,
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task.

    Rows are hashed to one of 64 salts by their ``spread_by`` columns. Each group's aggregates are replicated only
    to the salts it uses; adaptive execution can split the join further. Groups that fail ``having`` or have a null
    key are dropped. ``rows`` is shuffled twice; with ``stage_groups`` the first shuffle completes before the second.
    """
    salted = rows.withColumn("salt", pmod(F.hash(*spread_by), lit(64)))
    groups = salted.groupBy(*keys).agg(
        expr("bit_or(shiftleft(1L, salt)) AS salts"), *map(expr, aggregates)
    )
    group_salts = expr(
        "explode(filter(sequence(0, 63), salt -> bit_get(salts, salt) = 1))"
    )
    replicated = (
        stage_groups(groups.filter(having))
        .withColumn("salt", group_salts)
        .drop("salts")
    )
    return salted.join(replicated, [*keys, "salt"]).drop("salt")


def lookup_join(
    rows: DataFrame, row_count: int, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a lookup with few rows per key, salting if ``row_count`` exceeds the broadcast threshold."""
    if can_broadcast(rows.sparkSession, row_count):
        return rows.join(lookup, list(keys), "left")
    return salted_lookup_join(rows, lookup, keys, "left")


def salted_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup with few rows per key, using up to 64 salts per join key. ``rows`` is read twice."""
    salted = rows.withColumn("salt", pmod(F.hash(*rows.columns), lit(64)))
    replicated = salted.select(*keys, "salt").distinct().join(lookup, list(keys))
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def skew_join(
    large_df: DataFrame,
    narrow_df: DataFrame,
    keys: Sequence[str],
    narrow_rows: int | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join without concentrating a hot key in a single task.

    Broadcast ``narrow_df`` if its row count, or the upper bound ``narrow_rows``, is within the broadcast threshold;
    otherwise fall back to :func:`salted_join`.
    """
    if can_broadcast(
        large_df.sparkSession, narrow_df.count() if narrow_rows is None else narrow_rows
    ):
        return large_df.join(broadcast(narrow_df), list(keys))
    return salted_join(stage(large_df), narrow_df, keys)


def salted_join(
    large_df: DataFrame, narrow_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner shuffle join, salting each hot key of ``large_df`` in proportion to its share of the output.

    Only the hot keys are replicated in ``narrow_df``. Adaptive execution cannot handle this skew because it measures
    a join's input bytes, not its output rows. Both inputs are read twice.
    """
    spark, keys = large_df.sparkSession, list(keys)
    num_partitions = choose_num_partitions(spark)
    hot_keys = broadcast(
        _find_hot_keys(large_df, narrow_df, keys, pieces=8 * num_partitions)
    )
    salted = large_df.join(hot_keys, keys, "left").select(
        *large_df.columns,
        pmod(xxhash64(*large_df.columns), expr("coalesce(splits, 1)")).alias("salt"),
    )
    replicated = narrow_df.join(hot_keys, keys, "left").selectExpr(
        *narrow_df.columns, "explode(sequence(0L, coalesce(splits, 1) - 1)) AS salt"
    )
    salted_keys = [*keys, "salt"]
    return (
        salted.repartition(num_partitions, *salted_keys)
        .join(
            replicated.repartition(num_partitions, *salted_keys).hint("merge"),
            salted_keys,
        )
        .drop("salt")
    )


def _find_hot_keys(
    left: DataFrame, right: DataFrame, keys: list[str], pieces: int
) -> DataFrame:
    """Return split counts for keys producing over ``1 / pieces`` of the join output (fewer than ``pieces`` keys)."""
    pair_counts = (
        left.groupBy(*keys)
        .agg(expr("count(*) AS left_rows"))
        .join(right.groupBy(*keys).agg(expr("count(*) AS right_rows")), keys)
        .selectExpr(*keys, "double(left_rows) * right_rows AS pairs")
        .transform(stage)
    )
    total_pairs = pair_counts.agg(F.sum("pairs")).scalar()
    return pair_counts.select(
        *keys, ceil(col("pairs") * pieces / total_pairs).alias("splits")
    ).filter("splits > 1")


def cross_join_lookup(
    rows: DataFrame, lookup: DataFrame, lookup_count: int | None = None
) -> DataFrame:
    """Cross join with a narrow lookup to build the spine of a report that includes zero counts.

    The lookup is hashed into blocks of about a thousand rows and joined on the block id, so no task needs
    all of either side.
    """
    lookup_count = lookup.count() if lookup_count is None else lookup_count
    num_blocks = max(1, math.ceil(lookup_count / _BLOCK_ROWS))
    lookup_blocks = lookup.withColumn(
        "block", pmod(xxhash64(*lookup.columns), lit(num_blocks))
    )
    replicated = rows.withColumn(
        "block", expr(f"explode(sequence(0L, {num_blocks - 1}L))")
    )
    return replicated.join(
        broadcast_if_small(lookup_blocks, lookup_count), "block"
    ).drop("block")


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a 1-based ``copy`` index.

    Counts must be at least 1. Large counts are split into blocks, which are exploded by different tasks.
    """
    blocks = rows.withColumn(
        "first_copy", expr(f"explode(sequence(1L, {count_col}, {_BLOCK_ROWS}L))")
    )
    copy_index = expr(
        f"explode(sequence(first_copy, least(first_copy + {_BLOCK_ROWS - 1}, {count_col})))"
    )
    return (
        blocks.repartition(choose_num_partitions(rows.sparkSession))
        .withColumn("copy", copy_index)
        .drop(count_col, "first_copy")
    )
