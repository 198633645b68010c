"""Demand model evaluation. A *split* is a materialized feature table with an ``is_test`` column."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from spokecast.functions import stats
from spokecast.models.boosting import (
    DEFAULT_SETTINGS,
    BoostingSettings,
    DemandModel,
    HoldoutFit,
    TrainingSummary,
    fit_with_holdout,
    build_feature_array,
)
from spokecast.operators.backtests import mean_baseline_scores
from spokecast.operators.features import (
    LABEL,
    MODEL_INPUTS,
    FeatureState,
    feature_table,
)
from spokecast.operators.frames import summarize, with_overall
from spokecast.operators.splits import Fold, cutoff_date, fold_table
from spokecast.session import run_concurrently
from spokecast.sources.tables import create_dataframe
from spokecast.sources.workspace import materialize

_TIME_SPLIT_SCHEMA = "datetime TIMESTAMP_NTZ, actual BIGINT, trend DOUBLE, baseline DOUBLE, predicted DOUBLE"


def build_feature_matrix(split: DataFrame) -> DataFrame:
    """Return hourly ``label`` and ``features``, imputing weather from the training rows only."""
    fill_values = TrainingSummary.of(split.filter("NOT is_test")).fills
    return split.withColumn("features", build_feature_array(fill_values)).selectExpr(
        "datetime", "is_test", f"{LABEL} AS label", "features"
    )


def _baseline_rmse(split: DataFrame) -> float | None:
    return mean_baseline_scores(split).first()["rmse"]


def learning_curve(fit: HoldoutFit, split: DataFrame) -> DataFrame:
    """Return the training and hold-out RMSE per boosting round, flagging the best round."""
    train_rmse = fit.full.rmse_by_round(split.filter("NOT is_test"))
    rmse_pairs = zip(train_rmse, fit.test_rmse or [None] * len(train_rmse), strict=True)
    baseline = _baseline_rmse(split)
    return create_dataframe(
        split.sparkSession,
        [
            (i, *pair, baseline, i == fit.best_round)
            for i, pair in enumerate(rmse_pairs, start=1)
        ],
        "round INT, train_rmse DOUBLE, test_rmse DOUBLE, baseline_rmse DOUBLE, is_best BOOLEAN",
    )


def importance_table(spark: SparkSession, model: DemandModel) -> DataFrame:
    """Return the ``importance`` and ``rank`` of each model feature."""
    rows = [(*entry, rank) for rank, entry in enumerate(model.ranked_inputs(), start=1)]
    return create_dataframe(spark, rows, "feature STRING, importance DOUBLE, rank INT")


def cross_validate(
    features: DataFrame,
    folds: Sequence[Fold],
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run time-series cross-validation, fitting each fold on the hours before its test period.

    Folds are fitted concurrently. MLlib's ``CrossValidator`` is unsuitable because it would leak
    future hours into each fold's training set.
    """

    def evaluate_fold(fold: Fold) -> tuple[int, float, float]:
        model = DemandModel.fit(features.filter(fold.is_training()), settings)
        scored = model.score(features.filter(fold.is_test()))
        return (
            fold.fold,
            *scored.agg(stats.mae("actual - baseline"), stats.mae("residual")).first(),
        )

    spark = features.sparkSession
    fold_scores = create_dataframe(
        spark,
        run_concurrently(spark, [partial(evaluate_fold, fold) for fold in folds]),
        "fold INT, baseline_mae DOUBLE, mae DOUBLE",
    )
    bounds = fold_table(spark, folds).select(
        "fold", "train_rows", "test_start", "test_end"
    )
    return with_overall(
        bounds.join(fold_scores, "fold"),
        fold_scores,
        cv_mae_mean="avg(mae)",
        cv_mae_std="stddev_pop(mae)",
    )


def quality_report(
    model: DemandModel, split: DataFrame, fold_scores: DataFrame
) -> DataFrame:
    """Return 11 ``metric, value`` rows: hold-out, baseline, cross-validation and full dataset."""
    scored = model.score(split).withColumn(
        "held_out", expr("IF(is_test, actual, NULL)")
    )
    metrics = {}
    for name, prediction_col in (("test", "predicted"), ("baseline", "baseline")):
        error = f"held_out - {prediction_col}"
        metrics[f"{name}_mae"] = stats.mae(error)
        metrics[f"{name}_rmse"] = stats.rmse(error)
        metrics[f"{name}_r2"] = stats.r_squared(error, "held_out")
    metrics["fullset_mae"] = stats.mae("residual")
    metrics["fullset_rmse"] = stats.rmse("residual")
    metrics["fullset_bias"] = "avg(residual)"
    cv_metrics = summarize(
        fold_scores, [], cv_mae_mean="avg(mae)", cv_mae_std="stddev_pop(mae)"
    )
    return _unpivot_metrics(summarize(scored, [], **metrics)).union(
        _unpivot_metrics(cv_metrics)
    )


def _unpivot_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.unpivot([], metrics.columns, "metric", "value")


def forecast_after_cutoff(
    series: DataFrame,
    weather: DataFrame,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    cutoff: dt.date | None = None,
) -> DataFrame:
    """Train on a materialized series before ``cutoff`` and predict the rest (default: last 20%).

    The trend, holiday codes, fill values and trees are all fitted on training rows only, so
    unlike the random hold-out this measures true out-of-time forecast error.
    """
    is_test = col("datetime").cast("date") >= lit(cutoff or cutoff_date(series))
    training = series.filter(~is_test)
    if training.isEmpty():
        return create_dataframe(series.sparkSession, [], _TIME_SPLIT_SCHEMA)
    features = materialize(
        feature_table(series, weather, FeatureState.fit(training).observing(series))
    )
    model = DemandModel.fit(features.filter(~is_test), settings)
    scored = model.score(features.filter(is_test))
    return scored.select("datetime", "actual", "trend", "baseline", "predicted")


def select_features(
    split: DataFrame,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    sizes: Sequence[int] = (10, 5),
    tolerance: float = 1.05,
) -> DataFrame:
    """Run recursive feature elimination and choose the smallest acceptable feature set.

    A set is acceptable if its hold-out RMSE is at most ``tolerance`` times the lowest RMSE.
    """
    fits = [fit_with_holdout(split, settings)]
    for size in sorted(sizes, reverse=True):
        top_features = {name for name, _ in fits[-1].best.ranked_inputs()[:size]}
        fits.append(
            fit_with_holdout(
                split, settings, [c for c in MODEL_INPUTS if c in top_features]
            )
        )
    chosen = fits[0]
    if chosen.test_rmse:
        rmse_threshold = tolerance * min(fit.best_rmse for fit in fits)
        chosen = next(fit for fit in reversed(fits) if fit.best_rmse <= rmse_threshold)
    baseline = _baseline_rmse(split)
    return create_dataframe(
        split.sparkSession,
        [
            (
                len(fit.best.inputs),
                sorted(fit.best.inputs),
                fit.best_rmse,
                baseline,
                fit is chosen,
            )
            for fit in fits
        ],
        "inputs INT, features ARRAY<STRING>, test_rmse DOUBLE, baseline_rmse DOUBLE,"
        " is_chosen BOOLEAN",
    )
