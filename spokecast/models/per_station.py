"""Per-station regression, as an alternative to allocating a global forecast by station share.

Each station gets a ridge regression per hour of day, shrunk towards its mean demand. All
stations share the same features, and their demand is zero in most hours. The normal equations
therefore come from two aggregations, avoiding a cross join of stations and training hours:

* ``X'X`` is a reverse cumulative sum over hours, evaluated at the station's opening hour;
* ``X'y`` is a sum over the station-hours that have trips.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, get, lit, pandas_udf

from spokecast.functions.clock import hour_of_week
from spokecast.operators.allocation import compute_slot_shares
from spokecast.operators.backtests import BACKTEST_CUTOFF
from spokecast.operators.counts import STATION_ID
from spokecast.operators.diagnostics import error_metrics
from spokecast.operators.frames import spread, summarize, with_overall
from spokecast.operators.stations import weekly_profiles_from_counts
from spokecast.sources.workspace import (
    MaterializedLookup,
    broadcast_if_small,
    materialize,
    materialize_lookup,
)

# Features, scaled to roughly unit magnitude. The intercept must come first. The system-wide trend
# is excluded to avoid leakage: it is fitted on all dates, including the test period.
_FEATURE_EXPRS = {
    "constant": "1",
    "weekend": "is_weekend",
    "holiday": "is_holiday",
    "season_sin": "month_sin",
    "season_cos": "month_cos",
    "warmth": "coalesce((temperature_2m - mean_temperature) / 10, 0)",
    "wet": "coalesce(INT(precipitation > 0), 0)",
    "age": "days_to_cutoff / 1826",
}
_FEATURE_PAIRS = tuple(combinations_with_replacement(_FEATURE_EXPRS, 2))


def predict_by_station(
    station_series: DataFrame,
    features: DataFrame,
    cutoff: dt.date = BACKTEST_CUTOFF,
    ridge_penalty: float = 20.0,
) -> DataFrame:
    """Fit on the feature rows before ``cutoff`` and predict those on or after it.

    ``station_series`` is a materialized hourly series per station. Training starts at each
    station's first hour, and missing hours count as 0. The result has ``actual``, ``baseline``
    (mean training demand) and ``predicted`` for each station with training data and each test hour.
    """
    cutoff_sql = f"TIMESTAMP_NTZ '{cutoff}'"
    is_training = f"datetime < {cutoff_sql}"
    is_test = f"datetime >= {cutoff_sql}"
    hourly_features = materialize_lookup(
        with_overall(
            features,
            features.where(is_training),
            mean_temperature="avg(temperature_2m)",
        )
        .withColumn("days_to_cutoff", datediff(lit(cutoff), "date"))
        .selectExpr(
            "datetime",
            "hour",
            *(f"DOUBLE({expr}) AS {name}" for name, expr in _FEATURE_EXPRS.items()),
        )
    )
    models = _fit_station_models(
        station_series, hourly_features, is_training, ridge_penalty
    )
    dot_product = " + ".join(
        f"coefficients[{i}] * {name}" for i, name in enumerate(_FEATURE_EXPRS)
    )
    predictions = (
        spread(models, STATION_ID)
        .join(hourly_features.join_side.where(is_test), "hour")
        .selectExpr(
            STATION_ID,
            "datetime",
            "baseline",
            f"greatest(baseline + {dot_product}, 0D) AS predicted",
        )
    )
    actuals = broadcast_if_small(station_series.where(is_test))
    return predictions.join(actuals, [STATION_ID, "datetime"], "left").selectExpr(
        STATION_ID,
        "datetime",
        "coalesce(hourly_count, 0) AS actual",
        "baseline",
        "predicted",
    )


def compare_with_allocation(
    station_predictions: DataFrame, totals: DataFrame, training_series: DataFrame
) -> DataFrame:
    """Compare :func:`predict_by_station` with system-wide ``totals`` allocated by station share.

    Shares are computed from ``training_series``, the station series before the cutoff. Returns
    one row of error metrics per ``method``, all evaluated on the same station-hours.
    """
    slot_counts = summarize(
        training_series.withColumn("slot", hour_of_week("datetime")),
        [STATION_ID, "slot"],
        rides="sum(hourly_count)",
        active="true",
    )
    shares = compute_slot_shares(
        materialize(weekly_profiles_from_counts(slot_counts))
    ).drop("rides")
    unpivot_expr = """stack(3,
        'station_mean', baseline,
        'per_station_model', predicted,
        'global_model_with_shares', total_pred * share
    ) AS (method, predicted)"""
    scored = (
        station_predictions.join(broadcast_if_small(totals), "datetime")
        .withColumn("slot", hour_of_week("datetime"))
        .join(broadcast_if_small(shares), [STATION_ID, "slot"])
        .selectExpr("actual", unpivot_expr)
        .withColumn("residual", F.expr("actual - predicted"))
    )
    return error_metrics(scored, ["method"])


def _fit_station_models(
    demand: DataFrame,
    hourly_features: MaterializedLookup,
    is_training: str,
    ridge_penalty: float,
) -> DataFrame:
    """Fit ``baseline`` and ``coefficients`` for each station and all 24 hours of the day."""
    moments = summarize(
        demand.where(is_training).join(hourly_features.join_side, "datetime"),
        [STATION_ID, "hour"],
        opened="min(datetime)",
        moments=f"array({', '.join(f'sum(hourly_count * {name})' for name in _FEATURE_EXPRS)})",
    )
    stations = materialize(
        summarize(
            moments,
            [STATION_ID],
            opened="min(opened)",
            rides="sum(moments[0])",
            by_hour="map_from_entries(collect_list(struct(hour, moments)))",
        )
    ).withColumn("hour", F.expr("explode(sequence(0, 23))"))
    openings = stations.select("opened", "hour").distinct()
    normal_equations = stations.selectExpr(
        STATION_ID, "opened", "hour", "rides", "by_hour[hour] AS moments"
    ).join(
        _gram_matrices_since_opening(
            hourly_features.table.where(is_training), openings
        ),
        ["opened", "hour"],
    )
    training_hours = F.sum(get("products", 0)).over(Window.partitionBy(STATION_ID))
    # The first row of X'X holds the feature sums, which are used to centre X'y on the baseline.
    centred_moments = (
        f"nvl(moments[{i}], 0D) - baseline * products[{i}]"
        for i in range(len(_FEATURE_EXPRS))
    )
    return normal_equations.withColumn(
        "baseline", col("rides") / training_hours
    ).select(
        STATION_ID,
        "hour",
        "baseline",
        _solve_ridge(
            "products", F.expr(f"array({', '.join(centred_moments)})"), ridge_penalty
        ).alias("coefficients"),
    )


def _gram_matrices_since_opening(
    hourly_features: DataFrame, openings: DataFrame
) -> DataFrame:
    """Compute the upper triangle of ``X'X`` from each opening time onward, per hour of day."""
    query_rows = openings.selectExpr("opened AS datetime", "hour", "true AS is_asked")
    window_sql = "OVER (PARTITION BY hour ORDER BY datetime DESC)"
    sums_sql = ", ".join(
        f"nvl(sum({a} * {b}) {window_sql}, 0D)" for a, b in _FEATURE_PAIRS
    )
    return (
        hourly_features.unionByName(query_rows, allowMissingColumns=True)
        .selectExpr(
            "datetime AS opened", "hour", "is_asked", f"array({sums_sql}) AS products"
        )
        .where("is_asked")
        .drop("is_asked")
    )


def _solve_ridge(gram_col: str, moments: Column, ridge_penalty: float) -> Column:
    """Solve the ridge normal equations for each row, vectorized over Arrow batches."""
    num_features = len(_FEATURE_EXPRS)

    @pandas_udf("array<double>")
    def solve(xtx_upper: pd.Series, xty: pd.Series) -> pd.Series:
        rows, columns = np.triu_indices(num_features)
        xtx = np.zeros((len(xtx_upper), num_features, num_features))
        xtx[:, rows, columns] = xtx[:, columns, rows] = np.stack(xtx_upper)
        coefficients = np.linalg.solve(
            xtx + ridge_penalty * np.eye(num_features), np.stack(xty)[..., None]
        )
        return pd.Series(list(coefficients[..., 0]))

    return solve(gram_col, moments)
