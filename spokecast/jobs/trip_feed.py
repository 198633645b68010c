"""Aggregate the typed trip feed into the count tables used by downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokecast.functions.clock import timestamp_at_hour
from spokecast.operators import counts, stations, summaries
from spokecast.sources.tables import write_sorted_file, write_table


def write_station_hours(trips: DataFrame, path: str) -> DataFrame:
    """Write hourly trip counts per station spelling variant, partitioned by year."""
    return write_table(counts.variant_hourly_counts(trips), path, partition_by=["year"])


def write_hourly_totals(trips: DataFrame, path: str, weight: str = "1") -> DataFrame:
    """Write hourly trip counts across all stations as a single file sorted by time."""
    totals = counts.hourly_counts(trips, weight=weight).toDF("date", "hour", "total")
    timestamped = totals.select(
        timestamp_at_hour("date", "hour").alias("datetime"), "*"
    )
    return write_sorted_file(timestamped, path, ["datetime"])


def write_station_profile(
    trips: DataFrame,
    path: str,
    recency_filter: str = stations.IS_RECENT,
    weight: str = "1",
) -> DataFrame:
    """Write the wide-format profile of the active stations, sorted by station ID."""
    profiles = stations.active_weekly_profiles(trips, recency_filter, weight).orderBy(
        counts.STATION_ID
    )
    return write_table(stations.to_wide_profile(profiles), path)


def write_monthly_sketches(trips: DataFrame, path: str) -> DataFrame:
    """Write monthly sketches that can be merged into distinct counts for any range of months."""
    return write_table(summaries.monthly_sketches(trips), path)


def count_feed(
    trips: DataFrame, output_dir: str, recency_filter: str = stations.IS_RECENT
) -> None:
    """Write ``station_hours``, plus ``hourly_totals`` and ``station_profile`` for training."""
    station_hours = write_station_hours(trips, f"{output_dir}/station_hours")
    aggregated = station_hours.withColumn(
        "started_at", timestamp_at_hour("date", "hour")
    ).drop("date", "hour")
    write_hourly_totals(
        aggregated, f"{output_dir}/hourly_totals", weight="hourly_count"
    )
    write_station_profile(trips, f"{output_dir}/station_profile", recency_filter)
