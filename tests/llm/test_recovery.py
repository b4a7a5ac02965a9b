from __future__ import annotations

import pytest

import corpus_pipeline
from kerbside.llm import queries
from tests.outages import losing_shuffle_output


@pytest.fixture(scope="module")
def split_dir(spark, small_dir, tmp_path_factory) -> str:
    """Write each table as multiple files, so output from retried tasks is combined with output from tasks that ran once."""
    output_dir = tmp_path_factory.mktemp("split")
    for table in ("documents.parquet", "embeddings.parquet"):
        spark.read.parquet(f"{small_dir}/{table}").repartition(4).write.parquet(
            str(output_dir / table)
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.stored_token_digests,
        queries.approximate_neighbours,
        queries.highest_inner_products,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, split_dir, job):
    expected = sorted(job(spark, split_dir).collect())
    with losing_shuffle_output(spark) as lost_outputs:
        assert sorted(job(spark, split_dir).collect()) == expected
    assert expected and lost_outputs
