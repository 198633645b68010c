"""Queries that allocate logged system-wide forecasts to stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokecast.jobs.scoring import allocate_logged_forecasts
from spokecast.jobs.training import load_shares
from spokecast.jobs.trip_feed import write_station_profile
from spokecast.operators import allocation, planning, stations
from spokecast.operators.counts import STATION_ID
from spokecast.plans import inputs
from spokecast.sources.tables import HOURLY_FORECASTS, TRIPS
from spokecast.sources.workspace import materialize, new_temp_path


def _station_forecasts(
    spark: SparkSession, data_dir: str, shares: DataFrame
) -> DataFrame:
    allocated = allocation.allocate(
        inputs.load_latest_forecasts(spark, data_dir), shares
    )
    return allocated.select(*allocation.STATION_FORECAST_COLUMNS)


def station_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active station's share of rides per weekday and hour."""
    return allocation.label_slots(inputs.shares(spark, data_dir))


def profile_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive station shares by unpivoting the stored wide profile, as the training job does."""
    profile_path = new_temp_path(spark, "station_profile")
    write_station_profile(TRIPS.read(spark, data_dir), profile_path)
    return allocation.label_slots(load_shares(spark, profile_path))


def inherited_station_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station shares, including the history of each renumbered station's previous IDs."""
    weekly_profiles = materialize(
        stations.merged_weekly_profiles(TRIPS.read(spark, data_dir))
    )
    return allocation.label_slots(allocation.compute_slot_shares(weekly_profiles))


def allocate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each hour's latest forecast to all active stations and write the result."""
    forecast_log = HOURLY_FORECASTS.read(spark, data_dir)
    shares = inputs.shares(spark, data_dir)
    return allocate_logged_forecasts(
        forecast_log, shares, new_temp_path(spark, "station_forecasts")
    )


def predicted_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station forecast as a fraction of the total for its hour."""
    forecasts = _station_forecasts(spark, data_dir, inputs.shares(spark, data_dir))
    predicted_shares = allocation.with_predicted_share(forecasts)
    return predicted_shares.select(STATION_ID, "datetime", "total_pred", "pred_share")


def station_weekday_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's mean predicted share by day of week."""
    totals = inputs.load_latest_forecasts(spark, data_dir)
    return allocation.weekday_shares(totals, inputs.shares(spark, data_dir))


def sample_station_forecasts(
    spark: SparkSession, data_dir: str, count: int = 2, seed: int = 42
) -> DataFrame:
    """Return forecasts for a random sample of stations, allocating only to those stations."""
    sampled_shares = allocation.sample_by_name(
        inputs.shares(spark, data_dir), count, seed
    )
    return _station_forecasts(spark, data_dir, sampled_shares)


def rebalancing_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the largest increase in forecast departures for each hour."""
    totals = inputs.load_latest_forecasts(spark, data_dir)
    return planning.top_demand_increases(totals, inputs.shares(spark, data_dir))


def share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in station shares to detect stale allocation weights."""
    return allocation.yearly_share_drift(TRIPS.read(spark, data_dir))
