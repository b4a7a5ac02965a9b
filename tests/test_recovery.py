from __future__ import annotations

import random

from kerbside.operators.components import connected_components
from kerbside.operators.staging import create_small_dataframe
from kerbside.plans.tables import taxi_counts_by_location
from tests.compare import assert_same_rows
from tests.outages import losing_shuffle_output


def test_lost_shuffle_output_is_recomputed(spark):
    task_runs = spark.sparkContext.accumulator(0)

    def count_task_runs(batches):
        task_runs.add(1)
        yield from batches

    shuffled_df = (
        spark.range(100, numPartitions=4)
        .mapInArrow(count_task_runs, "id bigint")
        .repartition(3, "id")
    )
    with losing_shuffle_output(spark) as lost_outputs:
        for _ in range(3):
            assert sorted(row.id for row in shuffled_df.collect()) == list(range(100))
    assert (len(lost_outputs), task_runs.value) == (1, 5)


def test_main_report_recovers_from_lost_shuffle_output(spark, awkward_dir):
    expected = taxi_counts_by_location(spark, awkward_dir).collect()
    with losing_shuffle_output(spark) as lost_outputs:
        assert_same_rows(taxi_counts_by_location(spark, awkward_dir), expected)
    assert lost_outputs


def test_connected_components_recovers_from_lost_shuffle_output(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges_df = create_small_dataframe(
        spark, zip(chain, chain[1:]), "a bigint, b bigint"
    ).repartition(4)
    with losing_shuffle_output(spark) as lost_outputs:
        assert_same_rows(
            connected_components(edges_df, links_per_task=20),
            [(node, 0) for node in range(1, 60)],
        )
    assert lost_outputs
