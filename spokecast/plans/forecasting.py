"""Queries that fit the demand model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokecast.jobs import end_to_end, scoring, training
from spokecast.jobs.trip_feed import write_station_profile
from spokecast.models import per_station, validation
from spokecast.models.boosting import fit_with_holdout
from spokecast.models.forecaster import Forecaster
from spokecast.operators import calendar, counts, splits, stations
from spokecast.operators.backtests import BACKTEST_CUTOFF
from spokecast.operators.counts import STATION_ID
from spokecast.operators.features import FeatureState, feature_table, with_weather
from spokecast.operators.frames import summarize
from spokecast.plans import inputs
from spokecast.plans.features import write_features
from spokecast.plans.stations import active_stations
from spokecast.session import run_concurrently
from spokecast.sources.tables import TRIPS, WEATHER_RESPONSES
from spokecast.sources.workspace import materialize, new_temp_path


def _load_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.with_holdout(inputs.materialize_features(spark, data_dir))


def boosted_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the gradient-boosted trees and return predictions for the holdout set."""
    split = _load_holdout_split(spark, data_dir)
    scored = fit_with_holdout(split).best.score(split.filter("is_test"))
    return scored.select("datetime", "actual", "predicted", "residual")


def validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and holdout error after each boosting round."""
    split = _load_holdout_split(spark, data_dir)
    return validation.learning_curve(fit_with_holdout(split), split)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's features by importance."""
    return validation.importance_table(
        spark, fit_with_holdout(_load_holdout_split(spark, data_dir)).best
    )


def feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout error for the top 20, 10 and 5 features, and flag the selected set."""
    return validation.select_features(_load_holdout_split(spark, data_dir))


def time_series_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the model on each of the five time series folds and return the error per fold."""
    features = inputs.materialize_features(spark, data_dir)
    return validation.cross_validate(features, splits.plan_folds(features))


def time_split_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last 20% of hours, which are excluded from all fitting."""
    series = inputs.materialize_series(spark, data_dir)
    return validation.forecast_after_cutoff(
        series, inputs.load_gauge_weather(spark, data_dir)
    )


def _load_station_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return demand per active station, and system demand with calendar and weather features."""
    station_series = materialize(
        counts.demand_series(TRIPS.read(spark, data_dir), [STATION_ID])
    )
    system_series = summarize(
        station_series, ["datetime"], hourly_count="sum(hourly_count)"
    )
    calendar_features = calendar.with_holiday_flag(
        calendar.with_calendar(system_series)
    )
    features = materialize(
        with_weather(calendar_features, inputs.load_gauge_weather(spark, data_dir))
    )
    return (
        stations.filter_by_stations(station_series, active_stations(spark, data_dir)),
        features,
    )


def per_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest year's demand with a separate model for each active station."""
    return per_station.predict_by_station(*_load_station_inputs(spark, data_dir))


def global_vs_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a global model allocated by share with per-station models on the latest year."""
    station_series, features = _load_station_inputs(spark, data_dir)
    system_series = features.select("datetime", "hourly_count")
    system_forecast = validation.forecast_after_cutoff(
        system_series, features, cutoff=BACKTEST_CUTOFF
    )
    return per_station.compare_with_allocation(
        per_station.predict_by_station(station_series, features),
        system_forecast.selectExpr("datetime", "predicted AS total_pred"),
        station_series.filter(f"datetime < TIMESTAMP_NTZ '{BACKTEST_CUTOFF}'"),
    )


def fit_and_save(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Fit and save the model, and return the feature rows with a ``predicted`` column."""
    series = inputs.materialize_series(spark, data_dir)
    state = FeatureState.fit(series)
    features = materialize(
        feature_table(series, inputs.load_gauge_weather(spark, data_dir), state)
    )
    fit_result, shares = run_concurrently(
        spark,
        [
            lambda: fit_with_holdout(splits.with_holdout(features)),
            lambda: inputs.shares(spark, data_dir),
        ],
    )
    Forecaster(state, fit_result.best, shares).save(model_dir)
    return fit_result.best.predict(features)


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly predictions from before and after saving and reloading the model."""
    model_dir = new_temp_path(spark, "model")
    scored = fit_and_save(spark, data_dir, model_dir)
    reloaded_preds = scoring.score_hours(
        model_dir, scored, inputs.load_gauge_weather(spark, data_dir)
    )
    original_preds = scored.selectExpr("datetime", "predicted AS fitted_pred")
    return reloaded_preds.join(original_preds, "datetime").select(
        "datetime", "day_index", "holiday_code", "trend", "fitted_pred", "predicted"
    )


def future_station_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next week per active station from the saved model and weather forecast."""
    model_dir = new_temp_path(spark, "model")
    fit_and_save(spark, data_dir, model_dir)
    weather_forecast = inputs.load_gauge_weather(spark, data_dir)
    return scoring.forecast_stations(
        model_dir, weather_forecast, new_temp_path(spark, "station_forecasts")
    )


def _write_training_inputs(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Write the feature table and the station profile, and return their paths."""
    features_path = new_temp_path(spark, "features")
    profile_path = new_temp_path(spark, "station_profile")
    run_concurrently(
        spark,
        [
            lambda: write_features(spark, data_dir, features_path),
            lambda: write_station_profile(TRIPS.read(spark, data_dir), profile_path),
        ],
    )
    return features_path, profile_path


def forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, and return its holdout predictions allocated to stations."""
    paths = _write_training_inputs(spark, data_dir)
    return training.train_and_allocate(spark, *paths, new_temp_path(spark, "forecast"))


def model_assessment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the model, and return its 11 evaluation metrics."""
    paths = _write_training_inputs(spark, data_dir)
    return training.evaluate_model(spark, *paths, new_temp_path(spark, "assessment"))[
        "metrics"
    ]


def raw_to_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw files and reconcile each holdout hour's prediction."""
    output_dir = new_temp_path(spark, "all_stages")
    files = inputs.load_csv_files(spark, data_dir)
    responses = WEATHER_RESPONSES.read(spark, data_dir)
    end_to_end.run_all_stages(files, responses, output_dir)
    return end_to_end.reconcile(spark, output_dir)
