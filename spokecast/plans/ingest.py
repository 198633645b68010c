"""Queries over the lines of raw trip CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokecast.jobs.trip_feed import write_station_profile
from spokecast.jobs.trip_ingest import validate_trip_files, ingest_trip_files
from spokecast.operators import counts, trip_files
from spokecast.operators.counts import STATION_COLUMNS
from spokecast.plans.inputs import load_csv_files
from spokecast.sources.tables import TRIP_CSV_LINES
from spokecast.sources.workspace import new_temp_path


def trip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from all valid files as five string columns with canonical names."""
    return trip_files.scan_records(load_csv_files(spark, data_dir))


def harmonize_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-based header index of each required column in every valid file."""
    layouts = trip_files.get_valid_layouts(load_csv_files(spark, data_dir))
    return layouts.table.select("file_path", "positions.*")


def file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation status: ``ok`` or the reason it is skipped."""
    return validate_trip_files(
        load_csv_files(spark, data_dir), new_temp_path(spark, "quarantine")
    )


def duplicate_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file at another path, double-counting its trips."""
    return trip_files.find_duplicate_files(TRIP_CSV_LINES.read(spark, data_dir))


def clean_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records with a valid start time and derive the date, hour, weekday and year."""
    return trip_files.timed_records(trip_csv_scan(spark, data_dir))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records remaining after each ingest step, per processed file and overall."""
    return trip_files.audit(
        trip_files.aggregate_station_hours(load_csv_files(spark, data_dir)).counts
    )


def merge_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum station-hour counts across files and report the number of source files for each."""
    aggregated = trip_files.fold(
        load_csv_files(spark, data_dir), [*counts.DATE_AND_HOUR, *STATION_COLUMNS]
    )
    merged = trip_files.merge_file_counts(
        aggregated.counts, ["date", "hour", *STATION_COLUMNS]
    )
    return merged.withColumnRenamed("rides", "hourly_count")


def trip_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trip ingest job and return the hourly totals it writes."""
    files = load_csv_files(spark, data_dir)
    return ingest_trip_files(files, new_temp_path(spark, "trip_ingest")).hourly_totals


def station_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the wide profile of the active stations, in one pass over the records."""
    station_hour_counts = trip_files.aggregate_station_hours(
        load_csv_files(spark, data_dir)
    ).counts
    return write_station_profile(
        station_hour_counts, new_temp_path(spark, "station_profile"), weight="records"
    )
