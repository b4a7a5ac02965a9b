from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbside.cli import main
from kerbside.datasets import Datasets
from kerbside.models.catalog import GOLD_TABLES, SILVER_TABLES
from kerbside.plans.documentation import data_catalog
from kerbside.plans.environments import build_environment, compare_environments
from kerbside.plans.gated import (
    build_and_test,
    build_with_declared_checks,
    build_with_quarantine,
)
from kerbside.plans.ingest import raw_ingest
from kerbside.plans.layers import build_gold_layer, build_silver_layer
from kerbside.quality.checks import (
    WARN,
    AcceptedValues,
    NotNull,
    Relationships,
    Unique,
    run_checks,
    count_by_status,
)
from kerbside.quality.suite import quality_report
from kerbside.reports.maps import proximity_geojson_export
from kerbside.sources import feeds
from kerbside.sources.warehouse import BRONZE, QUARANTINE, Warehouse
from tests.compare import assert_matches_sql, assert_same_rows, run_reference_sql
from tests.feeds import (
    day,
    make_hawker_feature,
    write_raw_tables,
    minute,
    make_raw_row,
    make_raw_place_row,
    make_raw_taxi_row,
)
from tests.golden import HAWKER_FEATURE, make_golden_rows


@pytest.fixture
def raw_dir(tmp_path):
    return write_raw_tables(tmp_path / "raw", make_golden_rows())


@pytest.fixture
def warehouse_dir(tmp_path):
    return str(tmp_path / "warehouse")


def list_parquet_files(*path_parts: str) -> set[Path]:
    return set(Path(*path_parts).rglob("*.parquet"))


def test_failed_check_skips_only_downstream_models(spark, raw_dir, warehouse_dir):
    baseline = build_and_test(spark, raw_dir, warehouse_dir).collect()
    assert [sum(row[column] for row in baseline) for column in range(3, 7)] == [
        45,
        1,
        0,
        0,
    ]
    assert {row.model: row.row_count for row in baseline if row.status == "WARN"} == {
        "taxi_availability": 6
    }
    published_files = list_parquet_files(warehouse_dir, "gold/taxi_counts_by_location")

    write_raw_tables(
        Path(raw_dir),
        {
            feeds.HAWKER_CENTRES: [
                make_raw_place_row(day(1), make_hawker_feature(None, [103.85, 1.3]))
            ]
        },
    )
    results = {
        row.model: row[1:]
        for row in build_and_test(spark, raw_dir, warehouse_dir).collect()
    }
    assert results["hawker_centres"] == ("ERROR", 1, 4, 0, 1, 0)
    assert results["all_locations"] == ("SKIP", None, 0, 0, 0, 6)
    assert results["taxi_counts_by_location"] == ("SKIP", None, 0, 0, 0, 12)
    assert results["tourist_attractions_proximity"] == ("SKIP", None, 0, 0, 0, 9)
    assert results["taxi_counts"] == ("PASS", 2, 2, 0, 0, 0)
    assert (
        list_parquet_files(warehouse_dir, "gold/taxi_counts_by_location")
        == published_files
    )


def test_quarantine_accounts_for_all_rows_and_clears_errors(
    spark, awkward_dir, warehouse_dir
):
    summary = {
        row.model: row[1:]
        for row in build_with_quarantine(spark, awkward_dir, warehouse_dir).collect()
    }
    assert len(summary) == 9
    for model in (
        "taxi_availability_metadata",
        "hawker_centres",
        "mrt_station_exits",
        "tourist_attractions",
    ):
        assert sum(summary[model][:2]) == len(run_reference_sql(model, awkward_dir))
    positions = run_reference_sql("positions", awkward_dir)
    quarantined_count = len(run_reference_sql("taxi_availability", awkward_dir)) - len(
        positions
    )
    out_of_bounds_count = sum(not row["in_singapore"] for row in positions)
    assert summary["taxi_availability"] == (
        len(positions),
        quarantined_count,
        out_of_bounds_count,
    )
    valid_place_count = sum(
        summary[feed.removeprefix("raw_")][0] for feed in feeds.PLACE_FEEDS
    )
    assert summary["all_locations"][:2] == (valid_place_count, 0)

    assert (
        count_by_status(quality_report(spark, awkward_dir, warehouse_dir))["ERROR"] == 0
    )
    swapped_df = (
        Warehouse(spark, warehouse_dir)
        .read(QUARANTINE, "tourist_attractions")
        .filter("page_title = 'Swapped'")
    )
    assert_same_rows(
        swapped_df.select("model", "broken_checks"),
        [("tourist_attractions", ["geo_bounds(coords)"])],
    )


def test_gold_reads_stored_silver_after_single_table_rebuild(
    spark, raw_dir, warehouse_dir, tmp_path
):
    build_silver_layer(spark, raw_dir, warehouse_dir)
    write_raw_tables(
        Path(raw_dir),
        {
            feeds.HAWKER_CENTRES: [
                make_raw_place_row(
                    day(1),
                    make_hawker_feature("New", [1, 1]),
                    make_hawker_feature("Newer", None),
                )
            ]
        },
    )
    rebuild_summary_df = build_silver_layer(
        spark, raw_dir, warehouse_dir, model="hawker_centres"
    )
    assert_same_rows(rebuild_summary_df, [("hawker_centres", 2, 2, 1)])

    silver_files = list_parquet_files(warehouse_dir)
    assert_same_rows(
        build_gold_layer(
            spark,
            "/no/raw/feeds",
            warehouse_dir,
            target_dir=str(tmp_path / "elsewhere"),
        ),
        [
            ("taxi_counts", 2, 6),
            ("taxi_counts_by_location", 3, 8),
            ("tourist_attractions_proximity", 1, 667),
        ],
    )
    assert list_parquet_files(warehouse_dir) == silver_files


def test_rejects_unknown_model(spark, raw_dir):
    with pytest.raises(ValueError, match="unknown model 'taxi_counts'"):
        build_silver_layer(spark, raw_dir, model="taxi_counts")


def test_ingest_preserves_rows_and_is_idempotent(spark, awkward_dir, warehouse_dir):
    raw_ingest(spark, awkward_dir, warehouse_dir)
    assert_matches_sql(
        raw_ingest(spark, awkward_dir, warehouse_dir), "raw_ingest", awkward_dir
    )
    datasets = Datasets(spark, awkward_dir, warehouse_dir)
    valid_df = feeds.read_feed(spark, f"{warehouse_dir}/{BRONZE}", feeds.TAXIS)
    quarantined_df = datasets.warehouse.read(QUARANTINE, feeds.TAXIS)
    assert {row.verdict for row in quarantined_df.collect()} == {
        "no_data",
        "invalid_json",
        "no_features",
        "no_fetch_time",
    }
    assert_same_rows(
        valid_df.union(quarantined_df.select(*valid_df.columns)),
        datasets.raw(feeds.TAXIS).collect(),
    )


def test_ingest_reports_missing_and_mistyped_columns(spark, raw_dir, warehouse_dir):
    (parquet_file,) = list_parquet_files(raw_dir, f"{feeds.HAWKER_CENTRES}.parquet")
    pq.write_table(
        pa.table({"dataset_id": ["a"], "retrieved_at": ["today"], "data": ["{}"]}),
        parquet_file,
    )
    with pytest.raises(
        feeds.SchemaMismatchError,
        match="retrieved_at .* but is string; created_at .* but is missing",
    ):
        raw_ingest(spark, raw_dir, warehouse_dir)
    assert not list_parquet_files(warehouse_dir)


def test_export_writes_geojson_partitioned_by_location_type(
    spark, awkward_dir, warehouse_dir
):
    row_count = proximity_geojson_export(spark, awkward_dir, warehouse_dir).count()
    files = Path(warehouse_dir).rglob("*.json")
    features = [
        (file.parent.name, json.loads(line))
        for file in files
        for line in file.read_bytes().splitlines()
    ]
    assert len(features) == row_count
    assert all(
        partition == f"location_type={feature['properties']['location_type']}"
        for partition, feature in features
    )
    assert {
        (feature["type"], feature["geometry"] and feature["geometry"]["type"])
        for _, feature in features
    } == {
        ("Feature", "Point"),
        ("Feature", None),
    }


def test_not_null_counts_rows_and_accepted_values_counts_distinct_values(spark):
    df = spark.sql("VALUES ('a'), ('x'), ('x'), (''), (NULL), (NULL) AS t(code)")
    checks = [
        NotNull("code", severity=WARN),
        AcceptedValues("code", ["a"]),
        AcceptedValues("code", ["a", "x", ""]),
    ]
    assert_same_rows(
        run_checks(df, checks).select("failures", "status"),
        [(2, "WARN"), (2, "ERROR"), (0, "PASS")],
    )


def test_cli_exits_nonzero_only_on_errors(
    spark, raw_dir, awkward_dir, warehouse_dir, capsys
):
    dir_args = ["--raw", raw_dir, "--warehouse", warehouse_dir]
    assert main(["run", "quality_report", "model=taxi_availability", *dir_args]) == 0
    assert main(["run", "build_and_test", "--raw", awkward_dir]) == 1
    max_distance_query = "SELECT distance_category(max(distance_m(lon, lat, 103.85, 1.3))) FROM taxi_availability"
    assert main(["sql", max_distance_query, "--warehouse", warehouse_dir]) == 0
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert "Very Far (>2000m)" in stdout
    assert "taxi_stand_placement" in stdout


def test_cli_parses_bounding_box_date_and_check_arguments(
    spark, raw_dir, warehouse_dir, capsys
):
    dir_args = ["--raw", raw_dir, "--warehouse", warehouse_dir]
    assert (
        main(
            [
                "run",
                "taxi_history_area_lookup",
                "box=(104.1, 104.3, 1, 2)",
                "day=2024-01-30",
                *dir_args,
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "104.2" in stdout
    assert "103.85" not in stdout
    unique_check_arg = "more_checks=[('taxi_availability', 'lon', 'unique', 'error')]"
    assert (
        main(
            [
                "run",
                "quality_report",
                "model=taxi_availability",
                unique_check_arg,
                *dir_args,
            ]
        )
        == 1
    )


def test_duplicate_json_key_uses_last_value_regardless_of_session_config(
    spark, tmp_path
):
    duplicate_key_row = make_raw_row(
        '{"features": [{"properties": {"NAME": "First", "NAME": "Last"}}]}', day(1)
    )
    raw_dir = write_raw_tables(
        tmp_path,
        {
            feeds.HAWKER_CENTRES: [
                make_raw_place_row(day(0), HAWKER_FEATURE),
                duplicate_key_row,
            ]
        },
    )
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    assert (
        Datasets(strict_session, raw_dir).table("hawker_centres").first().name == "Last"
    )


def test_key_checks_warn_or_block_by_severity(spark, raw_dir, warehouse_dir):
    duplicate_snapshots = [
        make_raw_taxi_row(minute(0), []),
        make_raw_taxi_row(minute(7), []),
        make_raw_taxi_row(minute(7), []),
    ]
    duplicate_hawker = make_hawker_feature("Alpha Market", [103.9, 1.3], 7)
    write_raw_tables(
        Path(raw_dir),
        {
            feeds.TAXIS: duplicate_snapshots,
            feeds.HAWKER_CENTRES: [make_raw_place_row(day(0), duplicate_hawker)],
        },
    )
    assert_same_rows(
        build_with_declared_checks(spark, raw_dir, warehouse_dir).drop("column_name"),
        [
            ("all_locations", "unique", "warn", 1, "WARN"),
            ("taxi_availability_metadata", "unique", "error", 2, "ERROR"),
            ("taxi_availability_metadata", "relationships", "warn", 2, "WARN"),
            ("taxi_counts", "relationships", "error", None, "SKIP"),
            ("taxi_counts_by_location", "unique", "error", 1, "ERROR"),
            ("taxi_counts_by_location", "relationships", "error", 0, "PASS"),
            ("tourist_attractions_proximity", "relationships", "error", 0, "PASS"),
        ],
    )
    assert set(Warehouse(spark, warehouse_dir).register_views()) == {
        *SILVER_TABLES,
        *GOLD_TABLES,
    } - {"taxi_counts"}


def test_relationship_check_never_blocks_parent_model(spark, raw_dir):
    checks = {
        "all_locations": [
            Relationships("location_id", "tourist_attractions_proximity", "location_id")
        ],
        "taxi_counts": [
            Unique("taxi_count"),
            Relationships("taxi_count", "taxi_counts_by_location", "lon"),
        ],
    }
    results = {
        row.model: row[1:]
        for row in build_and_test(spark, raw_dir, more_checks=checks).collect()
    }
    assert results["tourist_attractions_proximity"] == ("PASS", 1, 9, 0, 0, 0)
    assert results["all_locations"] == ("ERROR", 3, 6, 0, 1, 0)
    assert results["taxi_counts_by_location"] == ("SKIP", None, 0, 0, 0, 12)
    assert results["taxi_counts"] == ("PASS", 2, 3, 0, 0, 1)
    with pytest.raises(ValueError, match="unknown model 'fleets'"):
        build_with_declared_checks(
            spark, raw_dir, checks={"taxi_counts": [Relationships("a", "fleets", "b")]}
        )


def test_environments_are_compared_as_row_multisets(spark, raw_dir, warehouse_dir):
    build_environment(spark, raw_dir, warehouse_dir, "published")
    published_files = list_parquet_files(warehouse_dir)
    renamed_hawker = make_hawker_feature(
        "ALPHA Market",
        [103.85, 1.3],
        ADDRESS_MYENV="1 Alpha Road",
        ADDRESSPOSTALCODE="012345",
    )
    duplicate_snapshot = make_raw_taxi_row(minute(0), [[103.85, 1.3], None])
    write_raw_tables(
        Path(raw_dir),
        {
            feeds.TAXIS: [duplicate_snapshot],
            feeds.HAWKER_CENTRES: [make_raw_place_row(day(1), renamed_hawker)],
        },
    )
    build_environment(spark, raw_dir, warehouse_dir, "candidate")
    assert (
        list_parquet_files(warehouse_dir, "environments/published") == published_files
    )

    assert_same_rows(
        compare_environments(
            spark, "/no/raw/feeds", warehouse_dir, "published", "candidate"
        ),
        [
            ("taxi_availability", 6, 8, 6, 2, 0),
            ("taxi_availability_metadata", 2, 3, 2, 1, 0),
            ("taxi_counts", 2, 3, 2, 1, 0),
            ("hawker_centres", 1, 1, 0, 1, 1),
            ("mrt_station_exits", 1, 1, 1, 0, 0),
            ("tourist_attractions", 1, 1, 1, 0, 0),
            ("all_locations", 3, 3, 2, 1, 1),
            ("taxi_counts_by_location", 3, 3, 2, 1, 1),
            ("tourist_attractions_proximity", 1, 1, 0, 1, 1),
        ],
    )
    diff_df = Warehouse(spark, warehouse_dir).read("differences", "hawker_centres")
    assert_same_rows(
        diff_df["name", "rows_added", "rows_removed"],
        [("ALPHA Market", 1, 0), ("Alpha Market", 0, 1)],
    )


def test_catalog_profiles_every_column_and_exposes_descriptions_in_sql(
    spark, awkward_dir, warehouse_dir
):
    columns = data_catalog(spark, awkward_dir, warehouse_dir).collect()
    assert (
        len(columns)
        == len({(column.model, column.description) for column in columns})
        == 84
    )
    # Twelve of the 46 checks apply to a point, so they count towards both of its coordinate columns.
    assert sum(column.checks for column in columns) == 46 + 12
    Warehouse(spark, warehouse_dir).register_views()
    for model in SILVER_TABLES + GOLD_TABLES:
        model_columns = sorted(
            (column for column in columns if column.model == model),
            key=lambda column: column.column_position,
        )
        expected_schema = [
            (column.column_name, column.data_type, column.description)
            for column in model_columns
        ]
        assert [
            tuple(row)
            for row in spark.sql(f"DESCRIBE {model}").take(len(model_columns))
        ] == expected_schema
        rows = run_reference_sql(model, awkward_dir)
        for column in model_columns:
            values = [row[column.column_name] for row in rows]
            distinct_count = (
                None if column.data_type == "double" else len(set(values) - {None})
            )
            assert column[-3:] == (len(values), values.count(None), distinct_count)
