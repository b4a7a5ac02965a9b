"""Build document keys and join operator results back to the input rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

DOCUMENT_KEY = ("doc", "version")

# Documents with a null id get a surrogate id at or above this value, derived from a hash of their text.
FIRST_SURROGATE_ID = 1 << 62


def text_or_empty(text_col: str) -> Column:
    return coalesce(col(text_col).cast("string"), lit(""))


def document_key_columns(id_col: str, text_col: str) -> list[Column]:
    """Return ``doc``, the id or its surrogate, and ``version``, a hash that distinguishes texts sharing an id."""
    version = xxhash64(text_or_empty(text_col))
    surrogate_id = shiftrightunsigned(version, 2) + FIRST_SURROGATE_ID
    return [
        coalesce(col(id_col).cast("long"), surrogate_id).alias("doc"),
        version.alias("version"),
    ]


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the non-null columns ``doc``, ``version`` and ``text``."""
    return docs.select(
        *document_key_columns(id_col, text_col), text_or_empty(text_col).alias("text")
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    id_col: str,
    text_col: str,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results`` on the document key and add the columns returned by ``build_columns``.

    ``results`` must have at most one row per document. ``build_columns`` receives it as a struct, null if unmatched.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    keyed = docs.withColumn(key_col, struct(*document_key_columns(id_col, text_col)))
    join_conditions = [
        col(key_col)[key] == col(result_col)[key] for key in DOCUMENT_KEY
    ]
    # Never broadcast: results grow with the corpus, and their compressed size is a poor estimate of in-memory size.
    joined = keyed.join(
        results.select(struct("*").alias(result_col)).hint("merge"),
        join_conditions,
        "left",
    )
    return joined.withColumns(build_columns(col(result_col))).drop(key_col, result_col)


def temp_column_name() -> str:
    """Return a temporary column name that cannot collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"
