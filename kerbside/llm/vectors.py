"""What the vector searches share: clean inputs, bounded samples, and tiles of queries and entries.

Both searches take the same kind of input and treat odd rows alike. A row takes no part if its id or vector is null,
or the vector has a null or non-finite component. Shorter vectors are filled up with zeros. A query never finds a row
with its own id. Repeated entries are each found, and a repeated query id is answered once, for its least vector.
Without queries or without entries the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.llm.batches import flatten_lists, to_record_batch
from kerbside.operators.balance import choose_num_partitions

# A side of a tile holds at most about this many vector components, and a task scores this many pairs at a time.
_TILE_COMPONENTS = 1 << 21
_MIN_TILE_ROWS = 512
_MAX_PAIRS_PER_BLOCK = 1 << 21

# From a tile's queries and its entries in order of id: the query's index, entry's index and score of each find.
Scorer = Callable[
    [pa.Table, pa.Table], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
]


def select_valid_vectors(
    rows: DataFrame, id_col: str, vector_col: str, component: str
) -> DataFrame:
    """``id`` and ``vector`` of the rows that take part."""
    vectors = rows.select(
        col(id_col).cast("long"), col(vector_col).cast(f"array<{component}>")
    )
    return vectors.toDF("id", "vector").where(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def sample_vectors(vectors: DataFrame, rows: int, wanted: int) -> pa.Table:
    """At most ``wanted`` of the ``rows`` vectors, the same ones however the table is partitioned."""
    drawn = vectors.withColumn("draw", expr("xxhash64(id, vector) / pow(2, 64) + 0.5"))
    return (
        drawn.where(col("draw") * rows <= 2 * wanted + 100)
        .orderBy("draw")
        .limit(wanted)
        .toArrow()
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows, filled up with zeros to at least that width."""
    components, offsets = flatten_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    width = np.diff(offsets).max(initial=width)
    matrix = np.zeros((len(vectors), width), components.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = components
    return matrix


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centres.T
        + (centres**2).sum(axis=1)
    ).clip(0)


def fit_centroids(sample: np.ndarray, count: int, steps: int = 10) -> np.ndarray:
    """Lloyd's algorithm, started from the first points of a sample in random order."""
    centres = sample[:count].copy()
    for _ in range(steps):
        parts = split_row_blocks(len(sample), len(centres))
        nearest = np.concatenate(
            [squared_distances(sample[part], centres).argmin(axis=1) for part in parts]
        )
        for centre in np.unique(nearest):
            centres[centre] = sample[nearest == centre].mean(axis=0)
    return centres


def split_row_blocks(rows: int, columns: int) -> list[slice]:
    """Runs of rows whose matrix against all the columns is of bounded size."""
    step = max(1, _MAX_PAIRS_PER_BLOCK // max(1, columns))
    return [slice(start, min(start + step, rows)) for start in range(0, rows, step)]


def kth_highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Each row's ``k``-th highest score, or its lowest if it has fewer, as a column."""
    place = max(0, scores.shape[1] - k)
    return np.partition(scores, place, axis=1)[:, place, None]


def top_k_indices(
    scores: np.ndarray, k: int, excluded: float
) -> tuple[np.ndarray, np.ndarray]:
    """The row and column of each row's ``k`` highest scores above ``excluded``. Ties go to the first column."""
    kth = kth_highest(scores, k)
    above = scores > kth
    tied = (scores == kth) & (kth > excluded)
    return np.nonzero(
        above
        | tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )


def search_groups(
    queries: DataFrame, entries: DataFrame, score: Scorer, k: int, width: int
) -> DataFrame:
    """Each query's ``k`` best among the entries that share a ``group`` with it. Both sides are read twice.

    However large a group is, both its sides are dealt into slices of bounded size, and a task scores one slice of
    queries against one of entries. The number of groups must be bounded: their sizes are broadcast.
    """
    tasks = choose_num_partitions(queries.sparkSession)
    fields = StructType.fromDDL(_candidate_schema(entries))
    schema = to_arrow_schema(fields)
    sizes = queries.groupBy("group").agg(expr("count(*) AS query_slice"))
    sizes = sizes.join(
        entries.groupBy("group").agg(expr("count(*) AS entry_slice")), "group"
    ).toArrow()
    counts = {name: sizes[name].to_numpy() for name in ("query_slice", "entry_slice")}
    # Tiles are as large as memory allows, unless that would leave cores without one.
    pairs = np.dot(*(count.astype(float) for count in counts.values()))
    side = min(
        max(np.sqrt(pairs / tasks), _MIN_TILE_ROWS), max(1, _TILE_COMPONENTS // width)
    )
    slices = {
        f"{name}s": np.ceil(count / side).astype(np.int32)
        for name, count in counts.items()
    }

    def tiles(rows: DataFrame, own: str, other: str) -> GroupedData:
        sliced = broadcast(
            rows.sparkSession.createDataFrame(
                pa.table({"group": sizes["group"], **slices})
            )
        )
        dealt = rows.join(sliced, "group").withColumn(
            own, expr(f"pmod(hash(id), {own}s)")
        )
        copied = dealt.withColumn(other, expr(f"explode(sequence(0, {other}s - 1))"))
        return copied.repartition(tasks, "group", *counts).groupBy("group", *counts)

    def solve(asking: pa.Table, among: pa.Table) -> pa.Table:
        among = among.sort_by("id")
        query_ids = asking["id"].to_numpy()
        entry_ids = among["id"].to_numpy()
        finds = score(asking, among) if len(asking) and len(among) else []
        batches = [
            to_record_batch([query_ids[row], entry_ids[column], scores], schema)
            for row, column, scores in finds
        ]
        return pa.Table.from_batches(batches, schema)

    found = (
        tiles(queries, *counts)
        .cogroup(tiles(entries, *reversed(counts)))
        .applyInArrow(solve, fields)
    )
    return _rank_candidates(found).where(col("rank") <= k)


def empty_neighbours(entries: DataFrame) -> DataFrame:
    return _rank_candidates(
        entries.sparkSession.createDataFrame([], _candidate_schema(entries))
    )


def _candidate_schema(entries: DataFrame) -> str:
    return f"query_id bigint, vec_id bigint, score {entries.schema['vector'].dataType.elementType.simpleString()}"


def _rank_candidates(found: DataFrame) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score")
