"""Helpers for comparing results against reference implementations in SQL and Python."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from kerbside.functions.geo import EARTH_RADIUS_M
from kerbside.plain_sql import statement


def run_sql(sql: str, raw_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(raw_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(sql))


def run_reference_sql(name: str, raw_dir: str) -> list[dict]:
    """Run the named reference SQL statement in DuckDB and return its rows."""
    return run_sql(statement(name), raw_dir).to_pylist()


def assert_matches_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def assert_matches_sql(actual: DataFrame, name: str, raw_dir: str) -> None:
    assert_matches_table(actual.toArrow(), run_sql(statement(name), raw_dir))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance of 1e-6."""

    def sort_key(row: Sequence) -> tuple:
        rounded_floats = [
            round(value, 4) + 0.0 for value in row if isinstance(value, float)
        ]
        exact_floats = [value for value in row if isinstance(value, float)]
        return (
            repr([float if isinstance(value, float) else value for value in row]),
            rounded_floats,
            exact_floats,
        )

    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-6)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def haversine(a: Sequence[float], b: Sequence[float]) -> float:
    lon_a, lat_a, lon_b, lat_b = map(math.radians, (*a, *b))
    lat_term = math.sin((lat_b - lat_a) / 2) ** 2
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1, abs(lat_term + lon_term))))
