"""Queries that evaluate logged forecasts and the baselines a model must outperform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokecast.operators import backtests, diagnostics, splits
from spokecast.plans import inputs
from spokecast.sources.tables import HOURLY_FORECASTS, TRIPS
from spokecast.sources.workspace import materialize


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged forecast to actual demand."""
    forecasts = diagnostics.deduplicate_forecasts(
        HOURLY_FORECASTS.read(spark, data_dir)
    )
    scored = diagnostics.with_actuals(forecasts, inputs.load_series(spark, data_dir))
    return scored.select(
        "forecast_id", "model_name", "datetime", "actual", "predicted", "residual"
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MAE, RMSE, bias, R2 and correlation with actual demand."""
    return diagnostics.error_metrics(actual_vs_predicted(spark, data_dir))


def forecast_error_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics by lead time in days."""
    forecast_log = HOURLY_FORECASTS.read(spark, data_dir)
    forecasts = diagnostics.deduplicate_forecasts(
        forecast_log, ["model_name", "issued_at"]
    )
    scored = diagnostics.with_actuals(forecasts, inputs.load_series(spark, data_dir))
    return diagnostics.metrics_by_lead_time(scored)


def model_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's errors with a baseline of mean demand as of the forecast issue time."""
    forecast_log = HOURLY_FORECASTS.read(spark, data_dir)
    series = inputs.materialize_series(spark, data_dir)
    forecasts = diagnostics.deduplicate_forecasts(
        forecast_log, ["model_name", "issued_at"]
    )
    scored = diagnostics.with_actuals(forecasts, series)
    return diagnostics.compare_with_baseline(
        diagnostics.with_running_baseline(scored, forecast_log, series)
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of each model's residuals."""
    residuals = actual_vs_predicted(spark, data_dir).select("model_name", "residual")
    return diagnostics.histogram(materialize(residuals))


def residual_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean residual by weekday and hour to reveal systematic bias."""
    return diagnostics.weekday_hour_bias(actual_vs_predicted(spark, data_dir))


def forecast_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily error, flagging days well above the previous four weeks."""
    return diagnostics.daily_error_alerts(actual_vs_predicted(spark, data_dir))


def approx_residual_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 90% residual interval per model and hour of day."""
    return diagnostics.residual_intervals(actual_vs_predicted(spark, data_dir))


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors for a baseline that always predicts the training mean."""
    split = splits.with_holdout(inputs.materialize_series(spark, data_dir))
    return backtests.mean_baseline_scores(split)


def naive_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three naive baselines on the five time-series folds."""
    series = inputs.materialize_series(spark, data_dir)
    return backtests.score_naive_baselines(series, splits.plan_folds(series))


def station_allocation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-station error from allocating the latest year's actuals by earlier shares."""
    return backtests.score_allocation(TRIPS.read(spark, data_dir))
