"""Queries that aggregate the trip feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokecast.jobs.trip_feed import (
    write_hourly_totals,
    write_monthly_sketches,
    write_station_hours,
)
from spokecast.operators import counts, summaries, timeline, trend
from spokecast.plans import inputs
from spokecast.sources.tables import TRIPS
from spokecast.sources.workspace import new_temp_path


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate and late-arriving trips per source file."""
    return counts.source_file_quality_report(TRIPS.read(spark, data_dir))


def station_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly trip counts per station ID, name and coordinates, partitioned by year."""
    return write_station_hours(
        TRIPS.read(spark, data_dir), new_temp_path(spark, "station_hours")
    )


def system_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write system-wide hourly trip counts to a single file sorted by time."""
    return write_hourly_totals(
        TRIPS.read(spark, data_dir), new_temp_path(spark, "hourly_totals")
    )


def hourly_with_daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly trip counts with the corresponding daily total."""
    return trend.with_daily_total(inputs.load_series(spark, data_dir))


def dense_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled hourly totals, with the length of each run of hours without trips."""
    dense = timeline.fill_missing_hours(inputs.materialize_series(spark, data_dir))
    return dense.withColumnRenamed("hourly_count", "total")


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations and rides by month, year and overall from stored monthly sketches."""
    sketches = write_monthly_sketches(
        TRIPS.read(spark, data_dir), new_temp_path(spark, "sketches")
    )
    return summaries.estimate_distinct_counts(sketches)


def approx_station_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's hourly departure quantiles and peak, to size docks and bike stock."""
    return summaries.departure_quantiles(TRIPS.read(spark, data_dir))


def approx_busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations that account for at least 1% of a year's rides."""
    return summaries.busiest_stations(TRIPS.read(spark, data_dir))
