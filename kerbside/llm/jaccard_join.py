"""Exact self-join of documents on the Jaccard similarity of their word shingles, using parity sketches.

Identical shingle sets are deduplicated first. The distinct sets are grouped into *buckets*, one per key of their
:mod:`~kerbside.llm.parity_sketch`. The Hamming distance between sketches prunes most pairs in a bucket, and the rest
are verified against the original words. There are no false negatives or false positives.

A bucket may hold a large part of the corpus, so its full set of pairs is never materialised. To find connected
components, each member is first compared with the bucket's most typical member, which resolves nearly every bucket.
Buckets that still span several components are split into tiles of bounded size, in which only members of different
components are compared.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, row_number, when

from kerbside.llm.batches import compute_arrow_columns, flat_map_texts, iter_text_slices
from kerbside.llm.documents import (
    FIRST_SURROGATE_ID,
    DOCUMENT_KEY,
    select_keyed_texts,
    document_key_columns,
    temp_column_name,
    join_document_results,
)
from kerbside.llm.parity_sketch import (
    NUM_COUNTERS,
    SKETCH_SCHEMA,
    Similarity,
    get_counter_indices,
    compute_rarity_weights,
)
from kerbside.operators.balance import (
    salted_lookup_join,
    choose_num_partitions,
    with_group_aggregates,
)
from kerbside.operators.components import connected_components
from kerbside.operators.staging import Stage, scratch_tables, stage_columnar

# Approximate rows per side of a tile, reduced when their sketches would total more than a few megabytes.
_TILE_ROWS = 1024
_TILE_SHINGLES = 1 << 24
# Per-task shingle counters are split into this many stripes and summed about a thousand tasks at a time.
_STRIPES = 512


def similarity_classes(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_rows: int = _TILE_ROWS,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the connected component of similar documents.

    ASCII letters are lower-cased. A text of fewer than ``shingle_words`` words has one shingle; a text that is null or
    has no words has none and matches nothing. The Jaccard threshold is inclusive. Rows that share an id belong to the
    same component, and ``component_id`` is null if no row in the component has an id.
    """
    components = _compute_components(
        docs, _similarity(shingle_words, threshold), id_col, text_col, tile_rows
    )

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "n_shingles": result["size"],
            "component_id": _resolve_component_id(result["root"], col(id_col)),
        }

    return join_document_results(docs, components, id_col, text_col, build_columns)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id from each component found by :func:`similarity_classes`."""
    components = _compute_components(
        docs, _similarity(shingle_words, threshold), id_col, text_col, _TILE_ROWS
    )
    root_keys = (
        components.filter("doc = root")
        .groupBy("doc")
        .agg(F.min("version").alias("version"))
    )
    doc, version, row_num = (temp_column_name() for _ in range(3))
    keyed = docs.withColumns(
        dict(zip((doc, version), document_key_columns(id_col, text_col), strict=True))
    )
    numbered = keyed.withColumn(
        row_num, row_number().over(Window.partitionBy(doc, version).orderBy(doc))
    )
    deduplicated = numbered.filter(f"{row_num} = 1").join(
        root_keys.toDF(doc, version), [doc, version], "semi"
    )
    return deduplicated.drop(doc, version, row_num)


def similar_pairs(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_rows: int = _TILE_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping of duplicates. Rows with null ids are excluded.

    Pairs have ``left_id < right_id`` and their ``jaccard``; each set is identified by its smallest document id.
    The second DataFrame maps each ``doc_id`` with a duplicate set to the ``original_id`` that represents it.
    """
    texts = select_keyed_texts(docs.filter(col(id_col).isNotNull()), id_col, text_col)
    with scratch_tables(docs.sparkSession) as stage:
        buckets = _Buckets(
            texts, _similarity(shingle_words, threshold), stage, tile_rows
        )
        pairs = buckets.verified(
            buckets.close_pairs(buckets.members.withColumn("root", col("doc")))
        )
        pair_key = least("a", "b").alias("left_id"), greatest("a", "b").alias(
            "right_id"
        )
        pairs = pairs.groupBy(*pair_key).agg(F.max("jaccard").alias("jaccard"))
        return stage_columnar(pairs), stage_columnar(
            buckets.copies.distinct().toDF("doc_id", "original_id")
        )


def _similarity(shingle_words: int, threshold: float) -> Similarity:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and the threshold is above 0 and at most 1"
        )
    return Similarity(shingle_words, Fraction(threshold).limit_denominator())


def _resolve_component_id(root: Column, doc_id: Column) -> Column:
    return when(doc_id.isNotNull() | (root < FIRST_SURROGATE_ID), root)


def _compute_components(
    docs: DataFrame, similarity: Similarity, id_col: str, text_col: str, tile_rows: int
) -> DataFrame:
    """Return one row per distinct document, with its shingle set ``size`` and component ``root``."""
    with scratch_tables(docs.sparkSession) as stage:
        buckets = _Buckets(
            select_keyed_texts(docs, id_col, text_col), similarity, stage, tile_rows
        )

        def merge_components(edges: DataFrame, candidates: DataFrame) -> DataFrame:
            return connected_components(
                buckets.verified(candidates).drop("jaccard").union(edges)
            ).toDF("doc", "root")

        roots = merge_components(buckets.copies, buckets.star_pairs())
        # Limit each member to its few nearest neighbours, which usually also connect it to its other candidates.
        # Buckets in which a candidate list was truncated are searched again for components that are still separate.
        members, top_k = buckets.members.filter("members > 2"), 4
        while not (
            candidates := buckets.close_pairs(
                stage(_with_component_root(members, roots)), top_k
            )
        ).isEmpty():
            roots, pending_keys = (
                merge_components(roots, candidates),
                candidates.filter("has_more").select("key").distinct(),
            )
            if pending_keys.isEmpty():
                break
            members, top_k = buckets.members.join(stage(pending_keys), "key"), 8 * top_k
        return stage_columnar(
            _with_component_root(
                buckets.sets.select(*DOCUMENT_KEY, "size").distinct(), roots
            )
        )


def _with_component_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "doc", "left").withColumn("root", coalesce("root", "doc"))


class _Buckets:
    """A corpus's distinct shingle sets, bucketed by sketch key. ``members`` excludes singleton buckets."""

    def __init__(
        self, texts: DataFrame, similarity: Similarity, stage: Stage, tile_rows: int
    ) -> None:
        self._similarity, self._stage = similarity, stage
        self._slice_rows = (
            f"least({tile_rows}, shiftright({_TILE_SHINGLES}L, band) + 1)"
        )
        rarity = texts.sparkSession.sparkContext.broadcast(
            compute_rarity_weights(_count_shingles(texts, similarity))
        )
        sketches = flat_map_texts(
            texts,
            lambda batch: similarity.sketches(batch["text"], rarity.value),
            DOCUMENT_KEY,
            SKETCH_SCHEMA,
        )

        with scratch_tables(texts.sparkSession) as stage_temp:
            sketches = stage_temp(sketches)
            digests = sketches.select(*DOCUMENT_KEY, "size", "digest")
            self.sets = stage(
                with_group_aggregates(
                    digests, ["digest"], "min(doc) AS original", spread_by=["doc"]
                )
            )
            first = expr("min(struct(doc, version, size, sketch, keys)) AS first")
            distinct = stage(
                sketches.filter("size > 0")
                .groupBy("digest", "band")
                .agg(first)
                .select("band", "first.*")
            )
        self.copies = self.sets.filter("size > 0 AND doc > original").select(
            "doc", "original"
        )

        entries = distinct.selectExpr("doc", "band", "posexplode(keys) AS (rank, key)")
        shared_entries = with_group_aggregates(
            entries,
            ["key"],
            "count(*) AS members",
            spread_by=["doc"],
            having="members > 1",
            stage_groups=stage,
        )
        self.members = stage(shared_entries)
        candidate_docs = self.members.select("doc", "band").distinct()
        self._sketches = stage(
            distinct.drop("keys").join(candidate_docs, ["doc", "band"], "semi")
        )
        candidate_texts = texts.dropDuplicates(list(DOCUMENT_KEY)).join(
            self._sketches.select(*DOCUMENT_KEY).distinct(), list(DOCUMENT_KEY)
        )
        self._texts = stage(candidate_texts.select("doc", "text"))

    def star_pairs(self) -> DataFrame:
        """Return staged pairs of a member ``a`` and its bucket's most typical member ``b`` whose sketches are close."""
        centred = with_group_aggregates(
            self.members,
            ["key"],
            "min(struct(rank, doc)).doc AS centre",
            spread_by=["doc"],
        )
        pairs = centred.filter("doc != centre").groupBy(
            least("doc", "centre"), greatest("doc", "centre")
        )
        pairs = pairs.agg(
            expr("max(struct(members, band, doc AS a, centre AS b)) AS pair")
        ).select("pair.*")
        pairs = _join_pair_attributes(
            self._stage(pairs), self._sketches.drop("version"), "band"
        )
        distance = expr(
            "aggregate(zip_with(sketch_a, sketch_b, (x, y) -> bit_count(x ^ y)), 0L, (x, y) -> x + y)"
        )
        return self._stage(
            pairs.filter(
                self._similarity.allows(distance, expr("size_a + size_b"))
            ).select("a", "b")
        )

    def close_pairs(self, members: DataFrame, top_k: int = sys.maxsize) -> DataFrame:
        """Return staged pairs ``a``, ``b`` with close sketches, the same bucket ``key`` and a different ``root``.

        Each member ``a`` gets at most ``top_k`` candidates per tile; ``has_more`` is true if its list was truncated.
        """
        sliced = self._sliced(members).join(self._sketches, ["doc", "band"])
        tiles = sliced.selectExpr(
            "band",
            "key",
            "doc",
            "root",
            "size",
            "sketch",
            "slice",
            "explode(sequence(0, meets - 1)) AS other",
        )
        tiles = tiles.withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
        tile_keys = ["band", "key", "low", "high"]
        similarity = self._similarity
        # Tiles are far more expensive to process than their size suggests, so Spark must not coalesce the partitions.
        tiles = tiles.repartition(
            choose_num_partitions(members.sparkSession), *tile_keys
        ).groupBy(*tile_keys)
        schema = "key bigint, a bigint, b bigint, has_more boolean"
        return self._stage(
            tiles.applyInArrow(
                lambda tile: _compare_tile(similarity, top_k, tile), schema
            )
        )

    def _sliced(self, members: DataFrame) -> DataFrame:
        """Assign a ``slice`` to each member of a bucket that spans several components.

        ``meets`` is the number of slices the member is compared with. A bucket's largest component (``core``) fills
        the last slices and is not compared with itself. Buckets with identical members are deduplicated.
        """
        checksum = expr("sum(CAST(xxhash64(doc) AS decimal(19))) AS roll")
        components = members.groupBy("band", "key", "members", "root").agg(
            expr("count(*) AS size"), checksum
        )
        buckets = components.groupBy("band", "key", "members").agg(
            expr("max(struct(size, root)) AS core"), expr("sum(roll) AS roll")
        )
        buckets = buckets.filter("core.size < members").groupBy(
            "band", "members", "roll"
        )
        buckets = buckets.agg(
            expr("min(key) AS key"), expr("min_by(core, key) AS core")
        )

        num_salts = f"ceil(members / {self._slice_rows})"
        salted = members.withColumn("salt", expr(f"pmod(hash(doc), {num_salts})"))
        replicated = buckets.selectExpr(
            "key", "core", f"explode(sequence(0, {num_salts} - 1)) AS salt"
        )
        other_slices, core_slices = (
            f"ceil({rows} / {self._slice_rows})"
            for rows in ("(members - core.size)", "core.size")
        )
        return salted.join(replicated, ["key", "salt"]).selectExpr(
            "band",
            "key",
            "doc",
            "root",
            f"if(root = core.root, {other_slices} + pmod(xxhash64(doc), {core_slices}), pmod(xxhash64(doc), {other_slices})) AS slice",
            f"{other_slices} + if(root = core.root, 0, {core_slices}) AS meets",
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs ``a``, ``b`` whose exact similarity meets the threshold, with their ``jaccard``."""
        similarity = self._similarity

        def compute_overlaps(texts_a: pa.Array, texts_b: pa.Array) -> list:
            return list(
                zip(
                    *map(similarity.overlap, texts_a.to_pylist(), texts_b.to_pylist()),
                    strict=True,
                )
            )

        pairs = _join_pair_attributes(pairs.select("a", "b").distinct(), self._texts)
        sizes = compute_arrow_columns(
            compute_overlaps,
            [col("text_a"), col("text_b")],
            "shared bigint, either bigint",
        )
        overlaps = self._stage(pairs.withColumns(sizes).select("a", "b", *sizes))
        is_similar = similarity.allows(expr("either - shared"), expr("either + shared"))
        return overlaps.filter(is_similar).selectExpr(
            "a", "b", "shared / either AS jaccard"
        )


def _join_pair_attributes(
    pairs: DataFrame, attributes: DataFrame, *join_keys: str
) -> DataFrame:
    """Join per-document attributes onto both ``a`` and ``b``. The join on ``b`` is salted to handle skew."""

    def rename_for_side(side: str) -> DataFrame:
        renames = {
            column: f"{column}_{side}"
            for column in attributes.columns
            if column not in join_keys
        }
        return attributes.withColumnsRenamed(renames | {"doc": side})

    return salted_lookup_join(pairs, rename_for_side("b"), ["b", *join_keys]).join(
        rename_for_side("a"), ["a", *join_keys]
    )


def _count_shingles(texts: DataFrame, similarity: Similarity) -> np.ndarray:
    """Count the shingles that hash to each counter, across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_COUNTERS, np.int64)
        for batch in iter_text_slices(batches):
            np.add.at(
                counts,
                get_counter_indices(
                    np.concatenate(list(similarity.shingle_sets(batch["text"])))
                ),
                1,
            )
        if counts.any():
            yield pa.record_batch(
                [np.arange(_STRIPES), list(counts.reshape(_STRIPES, -1))],
                ["stripe", "counts"],
            )

    def sum_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            counts.values.to_numpy() for batch in batches for counts in batch["counts"]
        )
        yield pa.record_batch([[key[0].as_py()], [total]], ["stripe", "counts"])

    schema = "stripe bigint, counts array<bigint>"
    counts = np.zeros((_STRIPES, NUM_COUNTERS // _STRIPES), np.int64)
    task_counts = (
        texts.select("text")
        .mapInArrow(count_partition, schema)
        .withColumn("lot", expr("spark_partition_id() DIV 1024"))
    )
    subtotals = task_counts.groupBy("stripe", "lot").applyInArrow(sum_counts, schema)
    for stripe, total in zip(
        *subtotals.groupBy("stripe").applyInArrow(sum_counts, schema).toArrow().columns,
        strict=True,
    ):
        counts[stripe.as_py()] = total.values.to_numpy()
    return counts.ravel()


def _compare_tile(similarity: Similarity, top_k: int, tile: pa.Table) -> pa.Table:
    """Compare sketches across a tile's two slices, or pairwise within the slice if it has only one."""
    doc, root, size, slices = (
        tile[name].to_numpy() for name in ("doc", "root", "size", "slice")
    )
    sketches = (
        tile["sketch"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(doc), -1)
    )
    key, low, high = (tile[name][0].as_py() for name in ("key", "low", "high"))
    pairs = []
    for probe in np.flatnonzero(slices == low):
        targets = np.flatnonzero(
            (slices == high)
            & (root < root[probe] if low == high else root != root[probe])
        )
        distance = np.bitwise_count(sketches[targets] ^ sketches[probe]).sum(
            axis=1, dtype=np.int64
        )
        if len(
            matches := np.flatnonzero(
                similarity.allows(distance, size[targets] + size[probe])
            )
        ):
            nearest = doc[
                targets[
                    matches[
                        np.lexsort((doc[targets[matches]], distance[matches]))[:top_k]
                    ]
                ]
            ]
            pairs += [
                (key, doc[probe], neighbour, len(matches) > top_k)
                for neighbour in nearest.tolist()
            ]
    pair_type = pa.struct(
        {"key": pa.int64(), "a": pa.int64(), "b": pa.int64(), "has_more": pa.bool_()}
    )
    return pa.Table.from_struct_array(pa.array(pairs, pair_type))
