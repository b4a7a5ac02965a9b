from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import concat, expr, lit

import corpus_pipeline
from kerbside.llm import cli
from kerbside.llm.resuming import run_resumably
from tests.compare import assert_same_rows
from tests.llm.corpus import documents


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    documents(spark, [(1, "one"), (2, "two")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return str(tmp_path)


def make_append_stages(letters: str, started_stages: list[str]) -> list:
    """Build one stage per letter, named after it, that appends the letter to every text."""

    def make_stage(letter: str):
        def stage(spark, docs, data_dir):
            started_stages.append(letter)
            return docs.withColumn("text", concat("text", lit(letter)))

        return stage

    return [(letter, make_stage(letter)) for letter in letters]


def run_and_read_final_stage(spark, stages, data_dir: str):
    return spark.read.parquet(
        run_resumably(spark, stages, data_dir, f"{data_dir}/work")[stages[-1][0]]
    )


def test_rerun_resumes_from_failed_stage(spark, data_dir):
    def failing_stage(spark, docs, data_dir):
        return docs.withColumn(
            "text",
            expr("if(doc_id = 2, raise_error('made-up outage'), 'half-written')"),
        )

    started_stages = []
    with pytest.raises(SparkRuntimeException, match="made-up outage"):
        run_and_read_final_stage(
            spark,
            [*make_append_stages("A", started_stages), ("B", failing_stage)],
            data_dir,
        )
    for _ in range(2):
        assert_same_rows(
            run_and_read_final_stage(
                spark, make_append_stages("ABC", started_stages), data_dir
            ),
            [(1, "oneABC"), (2, "twoABC")],
        )
    assert started_stages == list("ABC")


def test_renamed_stage_or_new_input_file_reruns_downstream_stages(spark, data_dir):
    started_stages = []
    run_and_read_final_stage(spark, make_append_stages("ABC", []), data_dir)
    assert_same_rows(
        run_and_read_final_stage(
            spark, make_append_stages("AXC", started_stages), data_dir
        ),
        [(1, "oneAXC"), (2, "twoAXC")],
    )
    assert started_stages == list("XC")

    documents(spark, [(3, "new")]).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    assert_same_rows(
        run_and_read_final_stage(spark, make_append_stages("AB", []), data_dir),
        [(1, "oneAB"), (2, "twoAB"), (3, "newAB")],
    )


def test_pipeline_cli_reports_each_stage(spark, data_dir, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.main(["--data", data_dir, "--work", f"{data_dir}/work"])
    stage_name, row_count, output_dir = capsys.readouterr().out.split()
    assert (stage_name, row_count) == ("sequence_packing", "2")
    assert_same_rows(
        spark.read.parquet(output_dir).select("doc_id", "sequence_id"), [(1, 0), (2, 0)]
    )


def test_cli_runs_single_job(spark, data_dir):
    assert len(cli.JOBS) == 10
    assert (
        cli.main(
            [
                "document_token_counts",
                "--data",
                data_dir,
                "--output",
                f"{data_dir}/counts",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{data_dir}/counts").select("doc_id", "n_tokens"),
        [(1, 1), (2, 1)],
    )
