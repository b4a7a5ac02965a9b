"""Taxi supply forecasts, trained on earlier days and evaluated on the latest day.

Both models are tables of learned rates. Training is a few aggregations, scoring is a join, and the model is
saved as plain Parquet under ``learned/``. Estimates for sparse hours are smoothed towards neighbouring hours and
the overall mean, which keeps forecasts stable when the history is short. The smoothing hyperparameters are
tuned by grid search, with the last training day held out for validation, and are saved with the model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, explode, expr, hour, lit

from kerbside.datasets import Datasets
from kerbside.functions.clock import hour_start, is_on_days
from kerbside.functions.geo import POINT
from kerbside.models.places import join_to_sites, select_distinct_points
from kerbside.models.taxis import TIME_COLUMN
from kerbside.operators.balance import skew_join, broadcast_if_small, cross_join_lookup
from kerbside.operators.spatial import nearest_distance, radius_totals
from kerbside.operators.staging import stage
from kerbside.reports.districts import district_supply
from kerbside.sources.warehouse import LEARNED

# Hyperparameter grid; the middle values are the defaults when there is no validation day. An observation's weight is
# multiplied by `decay` for each hour between it and the hour being estimated. Each prior is the amount of data needed
# to move an estimate halfway from its default, measured in snapshots for the citywide hourly rate, and in observed
# taxis for a key's level and hourly pattern.
_PARAM_GRID = {
    "decay": (0.25, 0.5, 0.75),
    "city_prior": (0.25, 1.0, 4.0),
    "level_prior": (1.0, 4.0, 16.0),
    "pattern_prior": (1.0, 4.0, 16.0),
}


def train_rates(observations: DataFrame, keys: list[str]) -> DataFrame:
    """Tune :func:`estimate_hourly_rates` with the last ``day`` held out for validation, then refit on all days."""
    observations = stage(observations)
    is_validation_day = col("day") == observations.agg(F.max("day")).scalar()
    candidate_rates = estimate_hourly_rates(
        observations.filter(~is_validation_day), keys, _PARAM_GRID
    )
    by_params = candidate_rates.join(
        observations.filter(is_validation_day), [*keys, "hour_of_day"]
    ).groupBy(*_PARAM_GRID)
    # Sum as decimals so that order-dependent floating-point rounding cannot break ties between candidates.
    squared_error = expr(
        "sum(CAST(snapshots * pow(rate - total / snapshots, 2) AS decimal(28, 6))) AS error"
    )
    best_params = by_params.agg(squared_error).orderBy("error", *_PARAM_GRID).first()
    return estimate_hourly_rates(
        observations,
        keys,
        {
            name: [best_params[name] if best_params else values[1]]
            for name, values in _PARAM_GRID.items()
        },
    )


def estimate_hourly_rates(
    observations: DataFrame, keys: list[str], param_grid: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Estimate each key's ``rate`` for all 24 hours from its ``total`` and ``snapshots`` per ``hour_of_day``.

    The rate is the citywide hourly rate multiplied by the key's level and hourly seasonality factors. Both
    factors are gamma-Poisson estimates, which shrink towards 1 on sparse data. ``mean_rate`` is the unsmoothed mean.
    Returns one row per key, hour and hyperparameter combination in ``param_grid``.
    """

    def explode_param(param_name: str) -> Column:
        return explode(lit(list(param_grid[param_name]))).alias(param_name)

    value_columns = ("total", "snapshots")
    city_params = ["decay", "city_prior"]
    observations = stage(
        observations.groupBy(*keys, "hour_of_day").agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )
    )
    hourly_means = observations.groupBy("hour_of_day").agg(
        *(avg(name).alias(name) for name in value_columns)
    )
    city_rate_expr = "(near_total + city_prior * all_total / all_snapshots) / (near_snapshots + city_prior) AS city"
    city_rates = _sum_hourly_windows(
        hourly_means.select("*", explode_param("decay")), ["decay"]
    ).select("*", explode_param("city_prior"))
    num_city_rows = 24 * len(param_grid["decay"]) * len(param_grid["city_prior"])
    city_rates = broadcast_if_small(
        city_rates.selectExpr(*city_params, "hour_of_day", city_rate_expr),
        num_city_rows,
    )

    with_expected = observations.join(city_rates, "hour_of_day").selectExpr(
        *observations.columns, *city_params, "snapshots * city AS expected"
    )
    return (
        _sum_hourly_windows(with_expected, [*keys, *city_params])
        .join(city_rates, [*city_params, "hour_of_day"])
        .select("*", explode_param("level_prior"))
        .select("*", explode_param("pattern_prior"))
        .withColumn(
            "level", expr("(all_total + level_prior) / (all_expected + level_prior)")
        )
        .withColumn(
            "lean",
            expr(
                "(near_total + pattern_prior) / (level * near_expected + pattern_prior)"
            ),
        )
        .withColumns(
            {
                "mean_rate": expr("all_total / all_snapshots"),
                "rate": expr("city * level * lean"),
            }
        )
        .select(*keys, "hour_of_day", "mean_rate", "rate", *param_grid)
    )


def _sum_hourly_windows(hourly: DataFrame, keys: list[str]) -> DataFrame:
    """For each key and all 24 hours, sum each value column unweighted (``all_*``) and decay-weighted (``near_*``)."""
    weight = "pow(decay, least(abs(hour_of_day - seen_hour), 24 - abs(hour_of_day - seen_hour)))"
    value_columns = hourly.drop(*keys, "hour_of_day").columns
    return (
        hourly.withColumnRenamed("hour_of_day", "seen_hour")
        .selectExpr("*", "explode(sequence(0, 23)) AS hour_of_day")
        .groupBy(*keys, "hour_of_day")
        .agg(
            *(expr(f"sum({name}) AS all_{name}") for name in value_columns),
            *(expr(f"sum({weight} * {name}) AS near_{name}") for name in value_columns),
        )
    )


def _with_day_and_hour(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"day": expr(f"date({TIME_COLUMN})"), "hour_of_day": hour(TIME_COLUMN)}
    )


def _is_latest_day(snapshots: DataFrame) -> Column:
    """Return a predicate matching rows on the date of the latest snapshot."""
    latest_time = snapshots.agg(F.max(TIME_COLUMN)).first()[0]
    return is_on_days(TIME_COLUMN, [latest_time.date()] if latest_time else [])


def train_supply_model(supply: DataFrame) -> DataFrame:
    """Train a model of each district's expected ``taxis`` by hour of day."""
    grouped = _with_day_and_hour(supply).groupBy("district_id", "day", "hour_of_day")
    return train_rates(
        grouped.agg(expr("sum(taxis) AS total"), expr("count(*) AS snapshots")),
        ["district_id"],
    )


def forecast_supply(model: DataFrame, hours: DataFrame) -> DataFrame:
    """Add ``baseline_taxis`` and ``predicted_taxis`` to rows keyed by ``district_id`` and ``hour_start``."""
    joined = hours.withColumn("hour_of_day", hour("hour_start")).join(
        model, ["district_id", "hour_of_day"]
    )
    return joined.selectExpr(
        *hours.columns, "mean_rate AS baseline_taxis", "rate AS predicted_taxis"
    )


def taxi_supply_forecast(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train on earlier days and return each district's predicted and actual hourly supply for the latest day."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    supply = stage(district_supply(data))
    is_test_day = _is_latest_day(supply)
    model = data.warehouse.write(
        LEARNED, "district_supply", train_supply_model(supply.filter(~is_test_day))
    )
    actuals = (
        supply.filter(is_test_day)
        .groupBy("district_id", hour_start(TIME_COLUMN).alias("hour_start"))
        .agg(avg("taxis").alias("actual_taxis"))
    )
    return forecast_supply(model, actuals)


def train_nearby_model(
    points: DataFrame, positions: DataFrame, radius_m: float
) -> DataFrame:
    """Train a model of the ``rate`` at which each point has a taxi within ``radius_m``, by hour of day."""
    time_keys = ["day", "hour_of_day"]
    # Training only distinguishes the last day from earlier days, so the radius search can aggregate the earlier ones.
    flagged_positions = _with_day_and_hour(positions).withColumn(
        "day", _is_latest_day(positions)
    )
    nearby_totals = radius_totals(
        points, flagged_positions, {"taxi": radius_m}, over=TIME_COLUMN, by=time_keys
    )
    snapshot_counts = flagged_positions.groupBy(*time_keys).agg(
        count_distinct(TIME_COLUMN).alias("snapshots")
    )
    observations = cross_join_lookup(points, snapshot_counts, 2 * 24).join(
        nearby_totals, [*POINT, *time_keys], "left"
    )
    return train_rates(
        observations.selectExpr(
            *POINT, *time_keys, "coalesce(taxi_hits, 0) AS total", "snapshots"
        ),
        list(POINT),
    )


def score_nearby(model: DataFrame, df: DataFrame) -> DataFrame:
    """Add the ``probability`` of a nearby taxi to timestamped rows, keeping only points present in the model."""
    joined = skew_join(
        df.withColumn("hour_of_day", hour(TIME_COLUMN)), model, [*POINT, "hour_of_day"]
    )
    return joined.selectExpr(*df.columns, "least(rate, 1D) AS probability")


def taxi_nearby_probability(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    radius_m: float = 300,
) -> DataFrame:
    """Return the probability of a nearby taxi and the actual outcome per site and snapshot of the latest day."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    sites, positions = data.together(data.sites, data.history)
    points = select_distinct_points(sites)
    is_test_day = _is_latest_day(positions)
    model = train_nearby_model(points, positions.filter(~is_test_day), radius_m)
    model = data.warehouse.write(LEARNED, "taxi_nearby", model)
    nearest = nearest_distance(
        points, positions.filter(is_test_day), limit_m=radius_m, by=[TIME_COLUMN]
    )
    scored = score_nearby(
        model,
        nearest.selectExpr(*POINT, TIME_COLUMN, "distance_m IS NOT NULL AS has_taxi"),
    )
    return join_to_sites(scored, sites).select(
        "location_id", TIME_COLUMN, "has_taxi", "probability"
    )
