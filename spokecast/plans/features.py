"""Feature engineering queries for the hourly demand model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokecast.functions.clock import label_at
from spokecast.jobs.features import build_features, build_series_features
from spokecast.models import validation
from spokecast.operators import calendar, counts, splits
from spokecast.operators.calendar import Calendar
from spokecast.operators.features import FeatureState
from spokecast.plans import inputs
from spokecast.sources.tables import TRIPS, WEATHER_READINGS, write_table
from spokecast.sources.workspace import new_temp_path


def _load_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    series = inputs.materialize_series(spark, data_dir)
    return Calendar.fit(series).apply(series)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's date parts, day index, weekend and rush flags and cyclic encodings."""
    features = _load_calendar_features(spark, data_dir)
    return features.select(
        "datetime", *calendar.CALENDAR_COLUMNS, *calendar.CYCLIC_COLUMNS
    )


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holidays for every year that has trips."""
    trips = counts.counted(TRIPS.read(spark, data_dir))
    return calendar.holiday_dates(trips.selectExpr("started_at AS datetime"))


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hour as holiday, near-holiday or non-holiday, and add the holiday code."""
    holiday_type = label_at(calendar.HOLIDAY_TYPE_INDEX, calendar.HOLIDAY_TYPES).alias(
        "holiday_type"
    )
    return _load_calendar_features(spark, data_dir).select(
        "datetime", *calendar.HOLIDAY_COLUMNS, holiday_type
    )


def daily_vs_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ride totals with the fitted exponential trend."""
    return FeatureState.fit(inputs.materialize_series(spark, data_dir)).daily_trend()


def write_features(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Aggregate trips by hour, then run the feature job on the counts and gauge readings."""
    totals_path = new_temp_path(spark, "hourly_totals")
    write_table(counts.hourly_counts(TRIPS.read(spark, data_dir)), totals_path)
    return build_features(spark, totals_path, WEATHER_READINGS.path(data_dir), path)


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the 24-column training table."""
    return write_features(spark, data_dir, new_temp_path(spark, "features"))


def station_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return features, treating each station as a separate time series."""
    trips = TRIPS.read(spark, data_dir)
    output_path = new_temp_path(spark, "station_hour_features")
    return build_series_features(trips, WEATHER_READINGS.path(data_dir), output_path)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly demand with about 20% of rows flagged as the test set."""
    return splits.with_holdout(inputs.load_series(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and 20 model features for each hour."""
    return validation.build_feature_matrix(
        splits.with_holdout(inputs.materialize_features(spark, data_dir))
    )


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five expanding-window folds, each tested on the next 672 hourly demand rows."""
    return splits.fold_table(
        spark, splits.plan_folds(inputs.materialize_series(spark, data_dir))
    )
