"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns. Each output is written to Parquet and read back. When run as a script, the pipeline
retains these outputs, so a rerun resumes after the last completed stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, when

from kerbside.llm import packing
from kerbside.llm.jaccard_join import drop_near_duplicates
from kerbside.llm.language_id import identify_languages, train_language_model
from kerbside.llm.line_dedup import remove_repeated_lines
from kerbside.llm.resuming import run_resumably
from kerbside.llm.substring_dedup import remove_repeated_passages
from kerbside.operators.staging import scratch_tables, stage_columnar
from kerbside.session import build_session
from kerbside.sources.documents import with_column_evaluated_once

# Minimum share of a document's words in its dominant language. Text in only two known languages always passes.
MIN_LANGUAGE_SHARE = 0.5

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
SEQUENCE_TOKENS = 2048


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or are not mainly in one of the corpus's labelled languages.

    If the corpus has no labels to train on, only documents without letters are dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return _unnest_other_columns(
        identify_languages(_nest_other_columns(docs), model).filter(
            col("score") >= MIN_LANGUAGE_SHARE
        ),
        docs,
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line runs, long or frequent lines and whole texts, keeping the first. Drop documents left blank."""
    return _apply_text_removal(docs, remove_repeated_lines, "removed_lines")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate paragraphs and long passages, keeping the first. Drop documents left blank."""
    return _apply_text_removal(docs, remove_repeated_passages, "removed_words")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its position in the packed sequences."""
    chunks = packing.tokenize_and_split(docs, TOKENIZER_FILE, END_ID, SEQUENCE_TOKENS)
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("token_ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_each_class),
    ("substring_dedup", drop_repeated_passages),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet`` in that folder. Only the last result outlasts the call."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stage_columnar(last_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's name, row count and output directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="the folder of documents.parquet")
    parser.add_argument(
        "--work",
        required=True,
        help="a shared folder that keeps the result of every stage",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    for name, output_dir in run_resumably(spark, STAGES, args.data, args.work).items():
        print(name, spark.read.parquet(output_dir).count(), output_dir, sep="\t")


def _apply_text_removal(
    docs: DataFrame,
    remove_text: Callable[[DataFrame], DataFrame],
    removed_count_col: str,
) -> DataFrame:
    """Apply a text removal operator, drop the documents it leaves blank and update ``n_chars`` if present."""
    result = remove_text(_nest_other_columns(docs))
    is_unchanged = col(removed_count_col) == 0
    result = with_column_evaluated_once(
        result, "result", struct("text", "others", removed_count_col)
    ).select("result.*")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_unchanged, col("others.n_chars")).otherwise(length)
        result = result.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unnest_other_columns(
        result.filter(is_unchanged | col("text").rlike(r"\S")), docs
    )


def _nest_other_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the non-text columns in ``others`` so an operator cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _unnest_other_columns(nested_df: DataFrame, original_df: DataFrame) -> DataFrame:
    return nested_df.select(
        *(
            name if name == "text" else col("others")[name].alias(name)
            for name in original_df.columns
        )
    )


if __name__ == "__main__":
    main()
