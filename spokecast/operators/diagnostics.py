"""Forecast accuracy metrics and residual diagnostics.

All operators take *scored* rows with ``datetime, actual, predicted, residual`` from any model,
and the ``keys`` that identify a model. A positive residual is an under-prediction. Per-model
processing only uses aggregations, so data skew towards one model is not a problem.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, unix_date

from spokecast.functions import stats
from spokecast.functions.clock import (
    to_epoch_hour,
    truncate_to_hour,
    hour_of_week,
    weekday_name,
)
from spokecast.operators.frames import summarize
from spokecast.operators.timeline import with_running_sums
from spokecast.sources.workspace import (
    broadcast_if_small,
    materialize,
    materialize_lookup,
)

BY_MODEL = ("model_name",)


def deduplicate_forecasts(
    forecasts: DataFrame, extra_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Deduplicate a log's finite forecasts, shuffling no additional columns but ``extra_cols``."""
    finite = forecasts.filter(stats.is_finite("predicted"))
    return finite.selectExpr(
        "forecast_id", *extra_cols, "forecast_hour AS datetime", "predicted"
    ).distinct()


def with_actuals(predictions: DataFrame, series: DataFrame) -> DataFrame:
    """Add ``actual`` and ``residual``, dropping predictions for hours with no observed demand."""
    actuals = broadcast_if_small(
        series.selectExpr("datetime", "hourly_count AS actual")
    )
    return predictions.join(actuals, "datetime").selectExpr(
        "*", "actual - predicted AS residual"
    )


def error_metrics(scored: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the number of ``forecasts`` and their ``mae, rmse, bias, r2, correlation``."""
    return summarize(
        scored,
        keys,
        forecasts="count(*)",
        mae=stats.mae("residual"),
        rmse=stats.rmse("residual"),
        bias="avg(residual)",
        r2=stats.r_squared("residual", "actual"),
        correlation=stats.correlation("actual", "predicted"),
    )


def metrics_by_lead_time(
    scored: DataFrame, keys: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute :func:`error_metrics` per ``lead_days``, whole days since the ``issued_at`` hour.

    A negative lead time means the forecast was logged after its target hour.
    """
    lead_days = floor(
        (to_epoch_hour("datetime") - to_epoch_hour("issued_at")) / 24
    ).cast("int")
    return error_metrics(
        scored.withColumn("lead_days", lead_days), [*keys, "lead_days"]
    )


def with_running_baseline(
    scored: DataFrame, issue_times: DataFrame, series: DataFrame
) -> DataFrame:
    """Add ``baseline``, the mean demand over all hours completed by each row's ``issued_at``.

    This as-of join runs at hourly granularity: the end times of demand hours are unioned with
    the hours in ``issue_times``, and only the running means are joined back to the forecasts.
    Rows issued before the first demand hour ended are dropped.
    """
    completed_hours = series.selectExpr(
        "datetime + INTERVAL 1 HOUR AS datetime", "hourly_count"
    )
    issue_hours = issue_times.select(truncate_to_hour("issued_at").alias("datetime"))
    timeline = summarize(
        completed_hours.unionByName(issue_hours, allowMissingColumns=True),
        ["datetime"],
        rides="coalesce(sum(hourly_count), 0)",
        hours="count(hourly_count)",
        is_asked="count(*) > count(hourly_count)",
    )
    running_means = (
        with_running_sums(materialize(timeline), past_rides="rides", past_hours="hours")
        .filter("is_asked AND past_hours > 0")
        .selectExpr(
            "datetime AS issue_hour", "try_divide(past_rides, past_hours) AS baseline"
        )
    )
    scored_with_key = scored.withColumn("issue_hour", truncate_to_hour("issued_at"))
    return scored_with_key.join(broadcast_if_small(running_means), "issue_hour").drop(
        "issue_hour"
    )


def compare_with_baseline(
    scored: DataFrame, keys: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compare the MAE and RMSE of ``predicted`` and ``baseline``, with the percent improvement."""
    errors = summarize(
        scored,
        keys,
        mae=stats.mae("residual"),
        rmse=stats.rmse("residual"),
        baseline_mae=stats.mae("actual - baseline"),
        baseline_rmse=stats.rmse("actual - baseline"),
    )
    unpivot = "stack(2, 'MAE', mae, baseline_mae, 'RMSE', rmse, baseline_rmse)"
    return errors.selectExpr(
        *keys, f"{unpivot} AS (metric, model_error, baseline_error)"
    ).withColumn(
        "improvement_pct", expr("100 * (1 - try_divide(model_error, baseline_error))")
    )


def histogram(
    scored: DataFrame, keys: Sequence[str] = BY_MODEL, bins: int = 50
) -> DataFrame:
    """Count a materialized DataFrame's residuals in equal-width bins over each model's range.

    Empty bins are kept. Only the last bin includes its upper edge. If all residuals are equal,
    the bins cover a range of width 1 centred on that value.
    """
    margin = "IF(min(residual) = max(residual), 0.5D, 0D)"
    ranges = materialize_lookup(
        summarize(
            scored, keys, lo=f"min(residual) - {margin}", hi=f"max(residual) + {margin}"
        )
    )
    bin_expr = (
        f"INT(least(floor(try_divide(residual - lo, hi - lo) * {bins}), {bins - 1}))"
    )
    binned = scored.join(ranges.join_side, [*keys]).selectExpr(
        *keys, f"{bin_expr} AS bin", "1 AS n"
    )
    all_bins = ranges.table.selectExpr(
        *keys, f"explode(sequence(0, {bins - 1})) AS bin", "0 AS n"
    )
    counts = summarize(binned.union(all_bins), [*keys, "bin"], forecasts="sum(n)")
    return counts.join(ranges.join_side, [*keys]).selectExpr(
        *keys,
        "bin",
        f"lo + bin * (hi - lo) / {bins} AS bin_start",
        f"lo + (bin + 1) * (hi - lo) / {bins} AS bin_end",
        "forecasts",
    )


def weekday_hour_bias(scored: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Pivot mean residuals to one row per weekday (Monday first) and columns ``h00`` to ``h23``."""
    slot_bias = summarize(
        scored.withColumn("slot", hour_of_week("datetime")),
        [*keys, "slot"],
        bias="avg(residual)",
    )
    bias_maps = summarize(
        slot_bias, keys, by_slot="map_from_entries(collect_list(struct(slot, bias)))"
    )
    weekdays = bias_maps.withColumn("dow", expr("explode(sequence(0, 6))"))
    hour_exprs = (f"by_slot[dow * 24 + {hour}] AS h{hour:02d}" for hour in range(24))
    labelled = weekdays.withColumn("weekday", weekday_name("dow"))
    return labelled.selectExpr(*keys, "dow", "weekday", *hour_exprs)


def daily_error_alerts(
    scored: DataFrame,
    keys: Sequence[str] = BY_MODEL,
    window_days: int = 28,
    factor: float = 1.5,
) -> DataFrame:
    """Compute daily MAE, setting ``alert`` if it exceeds ``factor`` times the trailing MAE."""
    daily_errors = summarize(
        scored,
        [*keys, "CAST(datetime AS DATE) AS date"],
        forecasts="count(*)",
        error="sum(abs(residual))",
    )
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(unix_date("date"))
        .rangeBetween(-window_days, -1)
    )
    prior_mae = F.sum("error").over(prior_window) / F.sum("forecasts").over(
        prior_window
    )
    return daily_errors.withColumn("prior_mae", prior_mae).selectExpr(
        *keys,
        "date",
        "forecasts",
        "error / forecasts AS mae",
        "prior_mae",
        f"coalesce(error / forecasts > {factor} * prior_mae, false) AS alert",
    )


def residual_intervals(
    scored: DataFrame, keys: Sequence[str] = BY_MODEL, accuracy: int = 1000
) -> DataFrame:
    """Estimate p05, p50 and p95 residuals per hour of day, with rank error 1 / ``accuracy``."""
    quantiles = summarize(
        scored,
        [*keys, "hour(datetime) AS hour"],
        forecasts="count(*)",
        q=f"percentile_approx(residual, array(0.05, 0.5, 0.95), {accuracy})",
    )
    return quantiles.selectExpr("*", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95").drop(
        "q"
    )
