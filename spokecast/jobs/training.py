"""Train the demand model and evaluate it on held-out hours."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokecast.jobs.features import load_features
from spokecast.models import validation
from spokecast.models.boosting import (
    DEFAULT_SETTINGS,
    BoostingSettings,
    fit_with_holdout,
)
from spokecast.models.forecaster import Forecaster
from spokecast.operators import allocation, diagnostics, splits, stations
from spokecast.operators.counts import STATION_ID
from spokecast.operators.features import FeatureState
from spokecast.session import run_concurrently
from spokecast.sources.tables import read_table, write_table, write_tables
from spokecast.sources.workspace import materialize, scratch

log = logging.getLogger(__name__)

MODEL_NAME = "boosted_trees"


@dataclass(frozen=True)
class _TrainingResult:
    forecaster: Forecaster
    metrics: DataFrame
    holdout: DataFrame

    def holdout_totals(self) -> DataFrame:
        return self.holdout.selectExpr("datetime", "predicted AS total_pred")


def load_shares(spark: SparkSession, profile_path: str) -> DataFrame:
    """Compute station shares from the 168 weekday-hour columns of a stored profile."""
    profile = read_table(spark, profile_path, stations.PROFILE_COLUMNS)
    return allocation.compute_slot_shares(
        materialize(stations.from_wide_profile(profile))
    )


def _train(
    features: DataFrame,
    shares: DataFrame,
    output_dir: str,
    settings: BoostingSettings,
    num_folds: int,
) -> _TrainingResult:
    """Fit and cross-validate the model concurrently, then write metrics and holdout predictions."""
    split = splits.with_holdout(features)
    time_folds = splits.plan_folds(features, num_folds) if num_folds else []
    fit_result, fold_scores, state = run_concurrently(
        features.sparkSession,
        [
            lambda: fit_with_holdout(split, settings),
            lambda: validation.cross_validate(features, time_folds, settings),
            lambda: FeatureState.fit(features),
        ],
    )
    report = validation.quality_report(fit_result.best, split, fold_scores)
    metrics = write_table(report, f"{output_dir}/metrics")
    log.info("Kept %d trees: %s", fit_result.best_round, dict(metrics.collect()))
    holdout = fit_result.best.score(split.filter("is_test")).select(
        lit(MODEL_NAME).alias("model_name"),
        "datetime",
        "actual",
        "predicted",
        "residual",
        "baseline",
    )
    predictions = write_table(
        holdout.orderBy("datetime"), f"{output_dir}/holdout_predictions"
    )
    return _TrainingResult(
        Forecaster(state, fit_result.best, shares), metrics, predictions
    )


def train_and_allocate(
    spark: SparkSession,
    features_path: str,
    profile_path: str,
    output_dir: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    num_folds: int = splits.FOLD_COUNT,
) -> DataFrame:
    """Train and save the ``model``, then write and return the holdout ``station_forecasts``.

    Also writes ``metrics`` and ``holdout_predictions`` under ``output_dir``.
    ``num_folds=0`` skips cross-validation, which leaves its two metrics null.
    """
    with scratch(spark):
        features = load_features(spark, features_path)
        shares = load_shares(spark, profile_path)
        result = _train(features, shares, output_dir, settings, num_folds)
        result.forecaster.save(f"{output_dir}/model")
        forecasts = allocation.allocate(result.holdout_totals(), shares).select(
            STATION_ID,
            "station_name",
            "datetime",
            "share",
            "total_pred",
            "station_pred",
        )
        return write_table(forecasts, f"{output_dir}/station_forecasts")


def evaluate_model(
    spark: SparkSession,
    features_path: str,
    profile_path: str,
    output_dir: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    num_folds: int = splits.FOLD_COUNT,
) -> dict[str, DataFrame]:
    """Train the model, write ``metrics`` and holdout diagnostics, and return the tables by name."""
    with scratch(spark):
        features = load_features(spark, features_path)
        shares = load_shares(spark, profile_path)
        result = _train(features, shares, output_dir, settings, num_folds)
        holdout = result.holdout
        weekday_shares = materialize(
            allocation.weekday_shares(result.holdout_totals(), shares)
        )
        sampled_shares = allocation.sample_by_name(weekday_shares, seed=settings.seed)
        tables = {
            "holdout_errors": diagnostics.error_metrics(holdout),
            "feature_importance": validation.importance_table(
                spark, result.forecaster.model
            ),
            "model_vs_baseline": diagnostics.compare_with_baseline(holdout),
            "residual_histogram": diagnostics.histogram(holdout),
            "residual_by_weekday_hour": diagnostics.weekday_hour_bias(holdout).orderBy(
                "dow"
            ),
            "sample_weekday_shares": sampled_shares.orderBy("station_name", "dow"),
        }
        written_tables = write_tables(spark, tables, output_dir)
    return {"metrics": result.metrics, "holdout_predictions": holdout, **written_tables}


def backtest_model(
    series: DataFrame,
    weather: DataFrame,
    output_dir: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    cutoff: dt.date | None = None,
) -> DataFrame:
    """Forecast a stored series from ``cutoff`` onwards, fitting only on earlier hours.

    Writes ``predictions`` and ``model_vs_baseline``, and returns the latter.
    """
    with scratch(series.sparkSession):
        forecast = validation.forecast_after_cutoff(series, weather, settings, cutoff)
        scored = forecast.selectExpr("*", "actual - predicted AS residual")
        predictions = write_table(scored, f"{output_dir}/predictions")
    comparison = diagnostics.compare_with_baseline(predictions, keys=())
    return write_table(comparison, f"{output_dir}/model_vs_baseline")
