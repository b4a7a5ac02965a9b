"""Apply one text or embedding operator to a whole table, and store its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from kerbside.llm import queries
from kerbside.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="python -m kerbside.llm",
        description=__doc__,
        epilog="\n".join(
            ["jobs:", *(f"  {name}\n      {job.__doc__}" for name, job in JOBS.items())]
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of documents.parquet and embeddings.parquet",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data).write.parquet(args.output)
    return 0
