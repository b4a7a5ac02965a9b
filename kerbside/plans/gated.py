"""Builds that use data quality checks to gate downstream tables."""

from __future__ import annotations

from collections import Counter
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from kerbside.datasets import Datasets
from kerbside.models.catalog import GOLD_TABLES, MODELS, SILVER_TABLES, all_upstream
from kerbside.operators.balance import union_all
from kerbside.operators.staging import create_small_dataframe, stage_columnar
from kerbside.plans.layers import run_in_dependency_order
from kerbside.quality.checks import (
    ERROR,
    STATUSES,
    WARN,
    Check,
    fails_any_check,
    broken_checks,
    run_checks,
)
from kerbside.quality.suite import CHECKS, KEY_CHECKS, ChecksByTable, merge_checks
from kerbside.sources.warehouse import QUARANTINE


class CheckResult(NamedTuple):
    """The result of a single data quality check."""

    model: str
    column_name: str
    check_name: str
    severity: str
    failures: int | None = None
    status: str = "SKIP"


def build_and_test(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    more_checks: ChecksByTable | None = None,
) -> DataFrame:
    """Build and validate all nine tables, skipping any table downstream of a failed check.

    A skipped table keeps its existing data. Warnings do not block the build. A summary is returned even if
    checks fail; the CLI exits with a non-zero status if it contains an ``ERROR``.
    """
    row_counts, results = _build_with_quality_gates(
        Datasets(spark, raw_dir, warehouse_dir), merge_checks(CHECKS, more_checks)
    )
    summary = []
    for model, row_count in row_counts.items():
        status_counts = Counter(
            result.status for result in results if result.model == model
        )
        worst_status = max(
            status_counts.keys() & STATUSES, key=STATUSES.index, default="SKIP"
        )
        summary.append(
            (
                model,
                worst_status,
                row_count,
                *(status_counts[status] for status in (*STATUSES, "SKIP")),
            )
        )
    count_fields = ", ".join(
        f"checks_{outcome} bigint"
        for outcome in ("passed", "warned", "failed", "skipped")
    )
    return create_small_dataframe(
        spark, summary, f"model string, status string, row_count bigint, {count_fields}"
    )


def build_with_declared_checks(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    checks: ChecksByTable = KEY_CHECKS,
) -> DataFrame:
    """Build the nine tables like :func:`build_and_test`, using only the given checks. Return one row per check."""
    _, results = _build_with_quality_gates(
        Datasets(spark, raw_dir, warehouse_dir), merge_checks(checks)
    )
    schema = "model string, column_name string, check_name string, severity string, failures bigint, status string"
    return create_small_dataframe(spark, results, schema)


def _build_with_quality_gates(
    data: Datasets, checks: ChecksByTable
) -> tuple[dict[str, int | None], list[CheckResult]]:
    """Build the tables and return their row counts (None if skipped) and all check results.

    A check runs as soon as its tables are available, and a table is built once its upstream checks have finished.
    To avoid a deadlock, a parent table never waits for a relationship check that depends on it.
    """
    row_counts: dict[str, int | None] = {}
    all_results: list[CheckResult] = []
    pending_checks = {
        model: list(model_checks) for model, model_checks in checks.items()
    }

    def build_model(model: str) -> int | None:
        failed = {result.model for result in all_results if result.status == "ERROR"}
        skipped = {name for name, row_count in row_counts.items() if row_count is None}
        return (
            None
            if MODELS[model].upstream & (failed | skipped)
            else data.build(model).count()
        )

    def run_ready_checks(model: str) -> list[CheckResult]:
        ready_checks = [
            check
            for check in pending_checks[model]
            if check.other_tables <= row_counts.keys()
        ]
        pending_checks[model] = [
            check for check in pending_checks[model] if check not in ready_checks
        ]
        runnable = [
            check
            for check in ready_checks
            if None not in map(row_counts.get, {model, *check.other_tables})
        ]
        results = (
            run_checks(data.stored(model), runnable, data.stored)
            .drop("row_count")
            .collect()
            if runnable
            else []
        )
        results += [
            (check.column, check.name, check.severity)
            for check in ready_checks
            if check not in runnable
        ]
        return [CheckResult(model, *result) for result in results]

    def get_dependencies(check: Check) -> set[str]:
        return check.other_tables.union(*map(all_upstream, check.other_tables))

    def is_unblocked(model: str) -> bool:
        return all(
            model in get_dependencies(check)
            for table in MODELS[model].upstream
            for check in pending_checks.get(table, [])
        )

    while pending_models := [model for model in checks if model not in row_counts]:
        candidates = [
            model
            for model in pending_models
            if MODELS[model].upstream.isdisjoint(pending_models)
        ]
        # All candidates are blocked only when relationship checks have a circular dependency on each other's parents.
        required_tables = {
            table
            for model in row_counts
            for check in pending_checks[model]
            for table in get_dependencies(check)
        }
        ready_models = list(filter(is_unblocked, candidates)) or [
            model for model in candidates if model in required_tables
        ]
        row_counts.update(
            zip(
                ready_models,
                data.together(*(partial(build_model, model) for model in ready_models)),
                strict=True,
            )
        )
        for results in data.together(
            *(partial(run_ready_checks, model) for model in row_counts)
        ):
            all_results += results
    return row_counts, all_results


def build_with_quarantine(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build all nine tables, quarantining rows that fail an error-level check.

    Rejected rows are written to ``quarantine/<model>`` with ``model`` and ``broken_checks`` columns. Each table is
    built from the cleaned upstream tables, so the reports are always published.
    """
    data = Datasets(spark, raw_dir, warehouse_dir)

    def build_model(name: str) -> DataFrame:
        error_checks, warn_checks = (
            [check for check in CHECKS[name] if check.severity == level]
            for level in (ERROR, WARN)
        )
        df = stage_columnar(data.derive(name))
        is_invalid = fails_any_check(error_checks)
        invalid_df = df.filter(is_invalid).withColumns(
            {"model": lit(name), "broken_checks": broken_checks(error_checks)}
        )
        stored_df, quarantined_df = data.together(
            lambda: data.store(name, df.filter(~is_invalid)),
            lambda: data.warehouse.write(QUARANTINE, name, invalid_df),
        )
        counts_df = stored_df.agg(
            count("*").alias("rows_stored"),
            count_if(fails_any_check(warn_checks)).alias("rows_warned"),
        )
        return counts_df.select(
            lit(name).alias("model"),
            "rows_stored",
            quarantined_df.agg(count("*")).scalar().alias("rows_quarantined"),
            "rows_warned",
        )

    return union_all(
        run_in_dependency_order(spark, SILVER_TABLES + GOLD_TABLES, build_model)
    )
