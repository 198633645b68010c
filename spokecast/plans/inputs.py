"""Shared query inputs derived from the raw feeds. Each scans the trips at most once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokecast.operators import allocation, counts, stations, weather
from spokecast.operators.features import feature_table
from spokecast.sources.line_table import LineTable
from spokecast.sources.tables import (
    HOURLY_FORECASTS,
    TRIP_CSV_LINES,
    TRIPS,
    WEATHER_READINGS,
)
from spokecast.sources.workspace import materialize


def load_csv_files(spark: SparkSession, data_dir: str) -> LineTable:
    """Load the raw trip CSV files as a line table."""
    return LineTable(TRIP_CSV_LINES.read(spark, data_dir))


def load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load system-wide hourly demand for plans that read it once."""
    return counts.demand_series(TRIPS.read(spark, data_dir))


def materialize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize system-wide hourly demand for plans that read it several times."""
    return materialize(load_series(spark, data_dir))


def load_gauge_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weather gauge readings, normalized to one row per timestamp."""
    return weather.normalize(WEATHER_READINGS.read(spark, data_dir))


def materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize the feature table used for training."""
    demand = materialize_series(spark, data_dir)
    return materialize(feature_table(demand, load_gauge_weather(spark, data_dir)))


def weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly demand profile of each active station."""
    return stations.active_weekly_profiles(TRIPS.read(spark, data_dir))


def shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active station's share of rides per weekday-hour slot."""
    return allocation.compute_slot_shares(materialize(weeks(spark, data_dir)))


def load_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest logged forecast for each hour."""
    return allocation.get_latest_forecasts(HOURLY_FORECASTS.read(spark, data_dir))
