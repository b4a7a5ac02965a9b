"""Reference implementations of each job in plain DuckDB SQL over the raw tables.

The statements are stored in an ``sql`` directory next to the jobs. They use brute-force pairwise comparisons and are
not meant to scale, which makes them an independent check on the Spark jobs and a precise specification of their
output. A first line of the form ``-- uses: a, b`` declares a statement's dependencies.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from kerbside.functions.geo import EARTH_RADIUS_M

_USES_PATTERN = re.compile(r"-- uses: (.*)")

# The metres(a, b) macro expands to the great-circle distance between the points of two rows.
_METRES_MACRO_PATTERN = re.compile(r"metres\((\w+), (\w+)\)")
_HAVERSINE = (
    rf"({2 * EARTH_RADIUS_M} * asin(sqrt(abs(pow(sin(radians(\2.lat - \1.lat) / 2), 2)"
    r" + cos(radians(\1.lat)) * cos(radians(\2.lat)) * pow(sin(radians(\2.lon - \1.lon) / 2), 2)))))"
)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_statement(name: str) -> bool:
    return name in _load_statements()


def statement(name: str) -> str:
    """Return the named statement with its dependencies inlined."""
    return inline_dependencies(_load_statements()[name])


def inline_dependencies(sql: str) -> str:
    """Inline a query's transitive dependencies as CTEs, so that it reads only raw tables."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        header = _USES_PATTERN.match(query)
        for name in header[1].split(", ") if header else []:
            collect_dependencies(_load_statements()[name])
            dependencies.setdefault(name, _load_statements()[name])

    collect_dependencies(sql)
    ctes = ",\n".join(
        f"{name} AS (\n{query})"
        for name, query in {**dependencies, "result": sql}.items()
    )
    return _METRES_MACRO_PATTERN.sub(_HAVERSINE, f"WITH {ctes}\nSELECT * FROM result")
