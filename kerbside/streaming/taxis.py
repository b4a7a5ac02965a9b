"""Streaming deduplication of taxi documents."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from kerbside.functions.ordering import nulls_last_sort_key
from kerbside.functions.text import fingerprint
from kerbside.models import taxis
from kerbside.models.taxis import TIME_COLUMN
from kerbside.operators.balance import broadcast_if_small
from kerbside.operators.staging import scratch_tables
from kerbside.sources.feeds import ENVELOPE_SCHEMA
from kerbside.sources.live_tables import BatchLog, VersionedTable
from kerbside.streaming.job import TaxiBatchJob, make_sum_combiner


class FetchDedupStream(TaxiBatchJob):
    """Deduplicates taxi documents, regardless of how often or how late they are refetched or redelivered.

    Duplicates have the same payload and therefore the same document timestamp. Each batch checks only the stored
    fingerprints for the days it contains, so the job holds no streaming state that grows with the history.
    """

    name = "fetch_dedup"

    @cached_property
    def documents(self) -> BatchLog:
        schema = f"{ENVELOPE_SCHEMA.toDDL()}, {TIME_COLUMN} timestamp_ntz, fingerprint binary"
        return BatchLog(self.spark, f"{self.path}/documents", schema, TIME_COLUMN)

    @cached_property
    def summary(self) -> VersionedTable:
        schema = f"{TIME_COLUMN} timestamp_ntz, documents bigint, dropped_rows bigint, taxis bigint"
        return self.versioned("summary", schema, TIME_COLUMN)

    def apply(self, raw: DataFrame, batch: int) -> None:
        parsed = taxis.with_metadata_and_coordinates(raw).select(
            *ENVELOPE_SCHEMA.names,
            TIME_COLUMN,
            fingerprint("dataset_id", "data").alias("fingerprint"),
            taxis.count_valid_points().alias("taxis"),
            monotonically_increasing_id().alias("row"),
        )
        with scratch_tables(raw.sparkSession) as stage:
            # Find duplicates using the narrow columns, so the payloads only need an anti join on the few duplicate keys.
            incoming = stage(parsed)
            existing = self.documents.read(self.summary.periods_in(incoming)).filter(
                f"batch < {batch}"
            )
            first_occurrence = F.min(
                nulls_last_sort_key("created_at", "retrieved_at", "row")
            ).alias("first")
            distinct_keys = stage(
                incoming.groupBy("fingerprint", TIME_COLUMN, "taxis")
                .agg(first_occurrence, expr("count(*) AS copies"))
                .join(
                    existing.selectExpr("fingerprint", "true AS known"),
                    "fingerprint",
                    "left",
                )
                .selectExpr(
                    "fingerprint AS seen",
                    TIME_COLUMN,
                    "taxis",
                    "copies",
                    "if(known, NULL, first.row) AS kept_row",
                )
            )
            duplicate_keys = distinct_keys.filter(
                "copies > 1 OR kept_row IS NULL"
            ).select("seen", "kept_row")
            is_duplicate = expr("fingerprint = seen AND NOT row <=> kept_row")
            new_documents = incoming.join(
                broadcast_if_small(duplicate_keys, duplicate_keys.count()),
                is_duplicate,
                "left_anti",
            )
            self.documents.append(new_documents.drop("taxis", "row"), batch)

            counts = distinct_keys.groupBy(TIME_COLUMN).agg(
                expr("count(kept_row) AS documents"),
                expr("sum(copies) - count(kept_row) AS dropped_rows"),
                expr("sum(nvl2(kept_row, taxis, 0)) AS taxis"),
            )
            self.summary.merge(counts, make_sum_combiner(TIME_COLUMN), batch)

    def result(self) -> DataFrame:
        return self.summary.read()


def stream_fetch_dedup(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate all available taxi documents and return the retained and dropped counts per timestamp."""
    return FetchDedupStream(spark, raw_dir, warehouse_dir).catch_up()
