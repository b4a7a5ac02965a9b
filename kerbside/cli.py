"""Run Kerbside's jobs from the command line."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.geo import BoundingBox
from kerbside.functions.sql import register_functions
from kerbside.jobs import JOBS, STREAMS
from kerbside.plans.gated import build_and_test, build_with_declared_checks
from kerbside.quality.checks import (
    AcceptedValues,
    Check,
    GeoBounds,
    NotNull,
    Relationships,
    Unique,
)
from kerbside.quality.suite import (
    gold_quality_report,
    quality_report,
    silver_quality_report,
)
from kerbside.session import build_session
from kerbside.sources.warehouse import Warehouse

# Jobs whose check results determine the exit code.
_QUALITY_CHECK_JOBS = (
    build_and_test,
    build_with_declared_checks,
    quality_report,
    silver_quality_report,
    gold_quality_report,
)

_CHECK_TYPES = {
    check.name: check
    for check in (NotNull, AcceptedValues, GeoBounds, Unique, Relationships)
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 1 if a data quality check has status ERROR, otherwise 0."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbside", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name and describe every job").set_defaults(
        command=_list_command
    )

    run_parser = subparsers.add_parser("run", help="run one job to the end")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "parameters",
        nargs="*",
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="the job's own parameters",
    )
    run_parser.set_defaults(command=_run_command)

    stream_parser = subparsers.add_parser(
        "stream", help="keep a job's tables current until stopped"
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="how often to refresh, such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--max-batch-bytes", help="the most bytes of input per batch"
    )
    stream_parser.add_argument(
        "--only",
        nargs="+",
        metavar="TABLE",
        help="leave the job's other tables suspended",
    )
    stream_parser.set_defaults(command=_stream_command)

    sql_parser = subparsers.add_parser(
        "sql", help="query the stored tables in Spark SQL"
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(command=_sql_command)

    for subparser in (run_parser, stream_parser):
        subparser.add_argument(
            "--raw", required=True, help="the folder of the raw tables"
        )
    for subparser in (run_parser, stream_parser, sql_parser):
        subparser.add_argument(
            "--warehouse",
            required=subparser is not run_parser,
            help="the folder of the stored tables",
        )
    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--output", help="a new folder for the whole result, in place of a preview"
        )
    return parser


def _parse_parameter(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        value = ast.literal_eval(value)
    except (SyntaxError, ValueError):
        pass
    converters = {
        "box": lambda bounds: BoundingBox(*bounds),
        "day": date.fromisoformat,
        "checks": _parse_checks,
        "more_checks": _parse_checks,
    }
    return name, converters[name](value) if name in converters else value


def _parse_checks(declared: Sequence[Sequence]) -> dict[str, list[Check]]:
    """Parse ``(table, column, check_type, severity, *args)`` tuples into checks grouped by table."""
    checks: dict[str, list[Check]] = {}
    for model, column, check_type, severity, *check_args in declared:
        if check_type not in _CHECK_TYPES:
            raise argparse.ArgumentTypeError(
                f"unknown check {check_type!r}; choose from {', '.join(_CHECK_TYPES)}"
            )
        checks.setdefault(model, []).append(
            _CHECK_TYPES[check_type](column, *check_args, severity=severity)
        )
    return checks


def _list_command(_: argparse.Namespace) -> int:
    for name, job in JOBS.items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_command(arguments: argparse.Namespace) -> int:
    job = JOBS[arguments.job]
    result = job(
        _get_or_create_session(),
        arguments.raw,
        arguments.warehouse,
        **dict(arguments.parameters),
    )
    _write_or_show(result, arguments.output)
    return int(
        job in _QUALITY_CHECK_JOBS and not result.filter("status = 'ERROR'").isEmpty()
    )


def _stream_command(arguments: argparse.Namespace) -> int:
    spark = _get_or_create_session()
    options = (
        {"maxBytesPerTrigger": arguments.max_batch_bytes}
        if arguments.max_batch_bytes
        else None
    )
    STREAMS[arguments.job](spark, arguments.raw, arguments.warehouse, options).start(
        arguments.every, arguments.only
    )
    spark.streams.awaitAnyTermination()
    return 0


def _sql_command(arguments: argparse.Namespace) -> int:
    spark = _get_or_create_session()
    register_functions(spark)
    Warehouse(spark, arguments.warehouse).register_views()
    _write_or_show(spark.sql(arguments.statement), arguments.output)
    return 0


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(50, truncate=40)
