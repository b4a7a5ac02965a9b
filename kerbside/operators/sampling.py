"""Deterministic, fixed-size uniform sampling per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group without replacement, adding ``sample_number`` and ``weight``.

    Each row gets an exponentially distributed sort key derived from a hash, and the smallest keys are selected.
    Duplicate rows have the same hash, so they are counted first and assigned the order statistics of that many
    independent draws (Rényi, 1953). Every row thus has the same inclusion probability, and the sample is
    unaffected by row order or task retries.
    """
    columns_sql = ", ".join(df.columns)
    row_counts = (
        df.dropna(subset=list(keys))
        .groupBy(*df.columns)
        .agg(expr("count(*) AS copies"))
    )

    def exponential_spacing_sql(copy_index: str) -> str:
        uniform_sql = f"(shiftrightunsigned(xxhash64({columns_sql}, {copy_index}, {seed}), 12) + 0.5D) / {2**52}"
        return f"-ln({uniform_sql}) / (copies - {copy_index})"

    sort_key_sql = f"if(copy = 0, {exponential_spacing_sql('0L')}, aggregate(sequence(0L, copy), 0D, (total, done) -> total + {exponential_spacing_sql('done')}))"
    sampled = (
        row_counts.selectExpr(
            "*", f"explode(sequence(0L, least(copies, {sample_size}) - 1)) AS copy"
        )
        .selectExpr(*df.columns, f"{sort_key_sql} AS finish")
        .withColumn(
            "sample_number",
            row_number().over(Window.partitionBy(*keys).orderBy("finish", *df.columns)),
        )
        .filter(f"sample_number <= {sample_size}")
    )
    weights = row_counts.groupBy(*keys).agg(
        expr(f"sum(copies) / least(sum(copies), {sample_size}) AS weight")
    )
    return sampled.join(weights, list(keys)).select(
        *keys, "sample_number", *df.drop(*keys).columns, "weight"
    )
