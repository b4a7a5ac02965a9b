"""Every job with a SQL equivalent must return the same result as its reference query."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from kerbside.jobs import JOBS
from kerbside.models.catalog import MODELS
from kerbside.plain_sql import has_statement, statement
from tests.compare import assert_matches_table, run_sql

# Jobs that produce the same result as another job using a different implementation.
EQUIVALENT_JOBS = {
    "stream_taxi_availability": "taxi_availability",
    "stream_taxi_counts": "taxi_counts",
    "stream_latest_dimension": "all_locations",
    "stream_live_proximity": "taxi_counts_by_location",
    "stream_attraction_proximity": "tourist_attractions_proximity",
    "stored_locations": "all_locations",
    "published_sites": "unique_locations",
    "best_served_sites": "site_taxi_counts",
}
JOBS_WITH_SQL = [
    name for name in JOBS if has_statement(EQUIVALENT_JOBS.get(name, name))
]

EMPTY_FEED_JOBS = [
    "build_gold_layer",
    "raw_ingest",
    "stream_live_proximity",
    "stream_fetch_dedup",
    "taxi_counts_by_location_asof",
    "taxi_catchments",
    "taxi_availability_by_region",
    "taxi_history_area_lookup",
    "taxi_hotspot_clusters",
    "location_history_scd2",
]

CASES = [
    *((job, "awkward_dir") for job in JOBS_WITH_SQL),
    *((job, "small_dir") for job in MODELS),
    *((job, "empty_dir") for job in EMPTY_FEED_JOBS),
]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since each is too small to use more than one core."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job: str, raw_dir: str):
        return JOBS[job](spark, raw_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["feeds"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["feeds"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "feeds"), CASES)
def test_job_matches_reference_sql(request, results, job, feeds):
    expected = run_sql(
        statement(EQUIVALENT_JOBS.get(job, job)), request.getfixturevalue(feeds)
    )
    assert expected.num_rows > 0 or feeds == "empty_dir"
    assert_matches_table(results[job, feeds].result(), expected)
