"""Deduplicate runs of lines across a corpus using winnowing (Schleimer et al., 2003).

Every window of ``min_lines`` line hashes selects its minimum as a fingerprint. Identical windows select the same line,
so every duplicate run shares a fingerprint with its earlier occurrence. Positions are joined on their fingerprints,
shared fingerprints are expanded to the windows that selected them, and overlapping duplicate windows are merged into
runs. Each position is compared only with the earliest occurrence, so a line shared by millions of documents does not
cause a quadratic join.

Winnowing cannot detect duplicates shorter than its window. Single lines, shorter runs and texts shorter than a window
are therefore grouped by their own digests. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_prepend,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    inline,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kerbside.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    join_document_results,
)
from kerbside.operators.balance import with_group_aggregates
from kerbside.operators.staging import scratch_tables, stage_columnar

_WHITESPACE_CHARS = " \t\r\x0b\x0c"
_RUNS_SCHEMA = "array<struct<first_line: int, last_line: int>>"
_UNIT_KEY = ("digest", "chars", "needed")


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_lines: int = 3,
    min_chars: int = 50,
    min_copies: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines and runs of lines that also start earlier in the same text or in one with a smaller id.

    A duplicate is removed if it has at least ``min_lines`` lines or ``min_chars`` characters, occurs at least
    ``min_copies`` times in the corpus, or is a whole text equal to an earlier one. Only duplicates that are both short
    and rare are kept, because unrelated texts share those by chance.

    Lines are compared exactly after trimming whitespace. Blank lines are ignored in comparisons and removed only
    inside a run. Every row is returned, with its remaining text, ``removed_runs`` (the zero-based first and last line
    of each run in the original) and the total ``removed_lines``. A text with all its lines removed becomes empty, and
    a null text stays null. A line repeated many times in a row is reduced to one occurrence.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    if min_copies < 2:
        raise ValueError("a repeated line has at least two copies")
    texts = select_keyed_texts(docs, id_col, text_col)
    with scratch_tables(docs.sparkSession) as stage:
        positions = stage(_winnow_fingerprints(texts, min_lines))
        candidates = with_group_aggregates(
            positions,
            ["fingerprint"],
            "count(*) AS uses",
            spread_by=["doc", "context"],
            having="uses > 1",
        )
        windows = stage(_expand_to_windows(candidates, min_lines))
        units = stage(
            _find_candidate_units(
                stage(_extract_short_units(texts, min_lines, min_chars, min_copies))
            )
        )
        runs = stage_columnar(
            _merge_duplicate_runs(
                _find_duplicate_windows(windows).unionByName(
                    _find_duplicate_units(units)
                )
            )
        )
    return join_document_results(
        docs, runs, id_col, text_col, partial(_remove_runs, text_col)
    )


def _winnow_fingerprints(texts: DataFrame, window_size: int) -> DataFrame:
    """Select each line that is the rightmost minimum of a window, with the lines of all such windows as ``context``."""

    def select_fingerprints(lines: Column) -> Column:
        def find_bounds(line: Column, i: Column) -> Column:
            before = [
                get(lines, i - step)["hash"] >= line["hash"]
                for step in range(1, window_size)
            ]
            after = [
                get(lines, i + step)["hash"] > line["hash"]
                for step in range(1, window_size)
            ]
            first = i - _count_leading_true(before)
            last = i + _count_leading_true(after)
            return struct(
                line["hash"].alias("fingerprint"),
                first.alias("first"),
                last.alias("last"),
            )

        def with_context(line: Column) -> Column:
            context = F.slice(
                lines, line["first"] + 1, line["last"] - line["first"] + 1
            )
            return struct(
                line["fingerprint"].alias("fingerprint"), context.alias("context")
            )

        minima = F.filter(
            transform(lines, find_bounds),
            lambda line: line["last"] - line["first"] + 1 >= window_size,
        )
        return transform(minima, with_context)

    return texts.select(
        *DOCUMENT_KEY, inline(_let(_non_blank_lines(), select_fingerprints))
    )


def _non_blank_lines(**metrics: Callable[[Column], Column]) -> Column:
    """Return an array with the ``hash``, line ``number`` and any extra metrics of each non-blank line."""

    def to_line_struct(line: Column, number: Column) -> Column:
        extra_fields = [metric(line).alias(name) for name, metric in metrics.items()]
        return struct(
            xxhash64(line).alias("hash"), number.alias("number"), *extra_fields
        )

    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITESPACE_CHARS))
    )
    return F.filter(
        transform(trimmed, to_line_struct),
        lambda line: line["hash"] != xxhash64(lit("")),
    )


def _expand_to_windows(positions: DataFrame, window_size: int) -> DataFrame:
    """Explode each fingerprint into one row per window that selected it."""
    windows = f"explode(transform(sequence(1, size(context) - {window_size} + 1), at -> slice(context, at, {window_size})))"
    return positions.selectExpr(
        *DOCUMENT_KEY, "fingerprint", f"{windows} AS lines"
    ).selectExpr(
        "fingerprint",
        "xxhash64(lines.hash) AS extension",
        "struct(doc, version, lines[0].number AS first_line) AS position",
        f"lines[{window_size - 1}].number AS last_line",
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    matched = with_group_aggregates(
        windows,
        ["fingerprint", "extension"],
        "min(position) AS earliest",
        "count(*) AS uses",
        spread_by=["position"],
        having="uses > 1",
    )
    return matched.filter("position > earliest").select("position.*", "last_line")


def _extract_short_units(
    texts: DataFrame, window_size: int, min_chars: int, min_copies: int
) -> DataFrame:
    """Extract units shorter than a window: single lines, whole texts and runs of at least ``min_chars`` characters.

    ``needed`` is the number of occurrences required before a unit's duplicates are removed.
    """

    def build_unit(run: Column, is_whole: bool) -> Column:
        return struct(
            xxhash64(lit(is_whole), run["hash"]).alias("digest"),
            aggregate(run["chars"], lit(0), lambda acc, chars: acc + chars).alias(
                "chars"
            ),
            array_min(run["number"]).alias("first_line"),
            array_max(run["number"]).alias("last_line"),
            lit(is_whole).alias("is_whole"),
        )

    def extract_units(lines: Column) -> Column:
        def extract_runs(length: int) -> Column:
            starts = F.filter(lines, lambda _, i: i + length <= size(lines))
            return transform(
                starts, lambda _, i: build_unit(F.slice(lines, i + 1, length), False)
            )

        whole = F.filter(
            array(lines), lambda run: size(run).between(1, window_size - 1)
        )
        return concat(
            transform(whole, lambda run: build_unit(run, True)),
            *map(extract_runs, range(1, window_size)),
        )

    is_distinctive = f"is_whole OR chars >= {min_chars}"
    return (
        texts.select(
            *DOCUMENT_KEY, inline(_let(_non_blank_lines(chars=F.length), extract_units))
        )
        .filter(f"{is_distinctive} OR first_line = last_line")
        .withColumn("needed", expr(f"if({is_distinctive}, 2, {min_copies})"))
        .drop("is_whole")
    )


def _find_candidate_units(units: DataFrame) -> DataFrame:
    """Prefilter units by row count. This is cheap, but overcounts when a document appears twice in the input."""
    candidates = with_group_aggregates(
        units,
        _UNIT_KEY,
        "count(*) AS uses",
        spread_by=["doc", "first_line"],
        having="uses >= needed",
    )
    return candidates.selectExpr(
        *_UNIT_KEY, "struct(doc, version, first_line) AS position", "last_line"
    )


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    aggregates = ("min(position) AS earliest", "count(DISTINCT position) AS copies")
    matched = with_group_aggregates(
        units, _UNIT_KEY, *aggregates, spread_by=["position"], having="copies >= needed"
    )
    return matched.filter("position > earliest").select("position.*", "last_line")


def _merge_duplicate_runs(duplicates: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent duplicate spans into ``runs``."""
    spans = "collect_set(struct(first_line, last_line))"
    bounds = [
        expr(f"sort_array({spans}.{bound}_line) AS {bound}s")
        for bound in ("first", "last")
    ]
    run_starts = "filter(firsts, (line, at) -> at = 0 OR line > lasts[at - 1] + 1)"
    run_ends = (
        "filter(lasts, (line, at) -> at = size(lasts) - 1 OR firsts[at + 1] > line + 1)"
    )
    runs = f"CAST(arrays_zip({run_starts}, {run_ends}) AS {_RUNS_SCHEMA}) AS runs"
    return (
        duplicates.groupBy(*DOCUMENT_KEY).agg(*bounds).selectExpr(*DOCUMENT_KEY, runs)
    )


def _remove_runs(text_col: str, found: Column) -> dict[str, Column]:
    text = col(text_col)
    runs = coalesce(found["runs"], array().cast(_RUNS_SCHEMA))

    def drop_run_lines(lines: Column) -> Column:
        after = array_prepend(runs["last_line"], -1)
        before = array_append(runs["first_line"], size(lines))
        return flatten(
            zip_with(
                after,
                before,
                lambda last, first: F.slice(lines, last + 2, first - last - 1),
            )
        )

    remaining_text = array_join(_let(split(text, "\n"), drop_run_lines), "\n")
    return {
        text_col: when(found.isNull(), text).otherwise(remaining_text),
        "removed_runs": runs,
        "removed_lines": aggregate(
            runs,
            lit(0),
            lambda acc, run: acc + run["last_line"] - run["first_line"] + 1,
        ),
    }


def _count_leading_true(conditions: list[Column]) -> Column:
    """Count the true conditions before the first false or null one."""
    failures = [
        when(~condition.eqNullSafe(True), count)
        for count, condition in enumerate(conditions)
    ]
    return coalesce(*failures, lit(len(conditions)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise re-evaluate it for every element in a higher-order function that references it.
    """
    return transform(array(value), body)[0]
