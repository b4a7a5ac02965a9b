"""Jobs that apply each operator to a full table with production settings. Each job takes ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` and ``embeddings.parquet``. Jobs that produce token ids return their
checksums, which are enough to compare two runs or two stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    expr,
    octet_length,
    sha2,
    size,
    to_json,
)

from kerbside.llm import byte_bpe, multi_index, packing, token_files, voronoi_join
from kerbside.llm.documents import text_or_empty
from kerbside.llm.jaccard_join import similarity_classes
from kerbside.llm.language_id import identify_languages, train_language_model
from kerbside.llm.line_dedup import remove_repeated_lines
from kerbside.llm.substring_dedup import remove_repeated_passages
from kerbside.llm.token_counts import count_tokens
from kerbside.sources.files import Folder, new_scratch_dir

_QUERY_FILTER = "vec_id % 50 = 0"
_NUM_NEIGHBOURS = 5


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    clusters = similarity_classes(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine similarity for every fiftieth vector, via the multi-index."""
    df = _read_embeddings(spark, data_dir)
    return multi_index.find_nearest_neighbours(
        df.filter(_QUERY_FILTER), multi_index.build_index(df), _NUM_NEIGHBOURS
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top five inner products for every fiftieth vector, with components floored to steps of 1/256."""
    df = _read_embeddings(spark, data_dir).withColumn(
        "embedding", voronoi_join.quantise(col("embedding"), 256)
    )
    return voronoi_join.top_k_by_inner_product(
        df.filter(_QUERY_FILTER), df, _NUM_NEIGHBOURS
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, limit: int = 1024
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the limit, and how many characters fit."""
    return count_tokens(
        _read_documents(spark, data_dir), "byte_bpe_50k.json", limit
    ).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        "fitting_chars",
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, long or frequent lines and whole texts, and report the removed spans."""
    return remove_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def documents_without_repeated_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Deduplicate paragraphs and long passages, keeping the first occurrence, and report the removed spans."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a temporary token store, and read back each document's offset, length and checksum."""
    store_dir = new_scratch_dir(spark, "tokens")
    token_files.write_token_files(
        _read_documents(spark, data_dir), store_dir, "word_bpe_49k.json", end_id=1
    )
    Folder(spark, store_dir).remove_on_exit()
    stored_docs = token_files.read_documents(spark, store_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning checksums of the token ids and the decoded bytes."""
    ranks_file = "byte_bpe_multi_50k.tiktoken"
    return byte_bpe.encode(_read_documents(spark, data_dir), ranks_file).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2(byte_bpe.decode(spark, col("token_ids"), ranks_file), 256).alias(
            "decoded_sha256"
        ),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of them. The rest are ``held_out``."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", expr("crc32(binary(string(doc_id))) % 4 = 2")
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        to_json("lang_shares").alias("lang_shares"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, capacity: int = 2048
) -> DataFrame:
    """Return the position of each document, or each piece of a long document, in the packed training sequences."""
    pieces = packing.tokenize_and_split(
        _read_documents(spark, data_dir),
        "byte_bpe_50k.json",
        end_id=0,
        capacity=capacity,
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"), capacity
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
