"""Builders for raw rows. All places, feeds and malformed documents in the tests are synthetic."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kerbside.sources.feeds import GEOJSON_FEEDS, WEATHER

TABLES = (*GEOJSON_FEEDS, WEATHER, "districts")
BASE_TIME = datetime(2024, 1, 30, 8, 0)

_ENVELOPE_SCHEMA = pa.schema(
    {
        "dataset_id": pa.string(),
        "retrieved_at": pa.timestamp("us"),
        "data": pa.string(),
        "created_at": pa.timestamp("us"),
    }
)
_DISTRICTS_SCHEMA = pa.schema(
    {
        "district_id": pa.int64(),
        "district_name": pa.string(),
        "region_name": pa.string(),
        "centre_lon": pa.float64(),
        "centre_lat": pa.float64(),
        "boundary": pa.string(),
    }
)


def minute(offset: float) -> datetime:
    return BASE_TIME + timedelta(minutes=offset)


def day(offset: float) -> datetime:
    return BASE_TIME + timedelta(days=offset)


def make_raw_row(
    data: str | None, retrieved_at: datetime | None = BASE_TIME, **envelope
) -> dict:
    return {
        "dataset_id": "feed",
        "retrieved_at": retrieved_at,
        "data": data,
        "created_at": retrieved_at,
        **envelope,
    }


def make_feature_collection(*features: object) -> str:
    return json.dumps({"type": "FeatureCollection", "features": features})


def make_feature(coordinates: object, **properties: object) -> dict:
    return {
        "type": "Feature",
        "geometry": {"type": "Point", "coordinates": coordinates},
        "properties": properties,
    }


def make_raw_taxi_row(
    snapshot_time: datetime,
    points: list,
    *,
    properties: Mapping | None = None,
    **envelope,
) -> dict:
    defaults = {
        "timestamp": f"{snapshot_time.isoformat()}+08:00",
        "taxi_count": len(points),
        "api_info": {"status": "healthy"},
    }
    return make_raw_row(
        make_feature_collection(
            make_feature(points, **{**defaults, **(properties or {})})
        ),
        **{"retrieved_at": snapshot_time, **envelope},
    )


def make_raw_place_row(
    retrieved_at: datetime | None, *features: object, **envelope
) -> dict:
    return make_raw_row(make_feature_collection(*features), retrieved_at, **envelope)


def build_html_rows(**cells: str | None) -> str:
    return "".join(
        f"<tr><th>{key}</th>\n<td>{value}</td></tr>"
        for key, value in cells.items()
        if value is not None
    )


def make_hawker_feature(
    name: object, point: object, stalls: object = 40, **properties: object
) -> dict:
    return make_feature(
        point,
        **{
            "OBJECTID": 1,
            "NAME": name,
            "NUMBER_OF_COOKED_FOOD_STALLS": stalls,
            **properties,
        },
    )


def make_station_exit_feature(
    station: str | None, exit_code: str | None, point: object
) -> dict:
    return make_feature(
        point,
        Name="exit",
        Description=build_html_rows(STATION_NA=station, EXIT_CODE=exit_code),
    )


def make_attraction_feature(title: str | None, point: object, **cells: str) -> dict:
    return make_feature(
        point, Name="sight", Description=build_html_rows(PAGETITLE=title, **cells)
    )


def box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_district_row(
    district_id: int,
    region: str,
    polygons: list | str,
    centre: tuple[float, float] = (103.85, 1.3),
) -> dict:
    boundary = (
        polygons
        if isinstance(polygons, str)
        else json.dumps({"type": "MultiPolygon", "coordinates": polygons})
    )
    return dict(
        zip(
            _DISTRICTS_SCHEMA.names,
            (district_id, f"District {district_id}", region, *centre, boundary),
            strict=True,
        )
    )


def write_raw_tables(
    raw_dir: Path, rows_by_table: Mapping[str, Iterable[dict]], days_old: int = 0
) -> str:
    """Append a file backdated by `days_old` to each given table, create any missing tables, and return `raw_dir`."""
    for table in TABLES:
        table_dir = raw_dir / f"{table}.parquet"
        if table in rows_by_table or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                list(rows_by_table.get(table, [])),
                _DISTRICTS_SCHEMA if table == "districts" else _ENVELOPE_SCHEMA,
            )
            pq.write_table(
                arrow_table, file_path := table_dir / f"{uuid.uuid4().hex}.parquet"
            )
            os.utime(
                file_path,
                ((datetime.now() - timedelta(days=days_old)).timestamp(),) * 2,
            )
    return str(raw_dir)
