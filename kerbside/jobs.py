"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbside.explore import locations, payloads, report
from kerbside.incremental import compaction
from kerbside.incremental import places as incremental_places
from kerbside.incremental import taxis as incremental_taxis
from kerbside.plans import documentation, environments, gated, ingest, layers, tables
from kerbside.quality import monitoring, suite, violations
from kerbside.reports import (
    changes,
    clusters,
    current,
    districts,
    estimates,
    forecasts,
    history,
    maps,
    movement,
    planning,
    service,
    supply,
    surroundings,
)
from kerbside.streaming import health as streaming_health
from kerbside.streaming import supply as streaming_supply
from kerbside.streaming import tables as streaming_tables
from kerbside.streaming import taxis as streaming_taxis
from kerbside.streaming.job import StreamJob

_MODULES = (
    *(tables, ingest, layers, gated, environments, documentation),
    *(suite, violations, monitoring),
    *(incremental_taxis, incremental_places, compaction),
    *(streaming_tables, streaming_taxis, streaming_supply, streaming_health),
    *(current, history, service, surroundings, changes, districts, supply, maps),
    *(clusters, planning, forecasts, movement, estimates),
    *(payloads, locations, report),
)

_DEFINITIONS = [
    member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.getmodule(member) is module and not name.startswith("_")
]

# A job is a function that takes (spark, raw_dir, warehouse_dir=None, ...) and returns a DataFrame.
JOBS: dict[str, Callable[..., DataFrame]] = {
    member.__name__: member
    for member in _DEFINITIONS
    if inspect.isfunction(member) and "raw_dir" in inspect.signature(member).parameters
}

# Jobs that can also run continuously as streams.
STREAMS: dict[str, type[StreamJob]] = {
    member.name: member
    for member in _DEFINITIONS
    if inspect.isclass(member)
    and issubclass(member, StreamJob)
    and hasattr(member, "name")
}
