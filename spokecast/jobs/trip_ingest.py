"""Ingest a directory tree of trip CSV files into hourly system totals and a station profile."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokecast.jobs.trip_feed import write_station_profile
from spokecast.operators import counts, stations, trip_files
from spokecast.operators.trip_files import (
    DEFAULT_FORMAT,
    FileAggregates,
    TextFiles,
    TripFormat,
)
from spokecast.session import run_concurrently
from spokecast.sources.tables import write_sorted_file, write_table
from spokecast.sources.workspace import scratch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Counts of CSV files (found, processed) and station-hour rows (total, at active stations)."""

    files_found: int
    files_processed: int
    hourly_rows: int
    kept_rows: int


@dataclass(frozen=True)
class TripIngestResult:
    """The output tables, each written to a subdirectory of the same name, and the run's report."""

    hourly_totals: DataFrame
    station_profile: DataFrame
    skipped_files: DataFrame
    audit: DataFrame
    report: IngestReport


def ingest_trip_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    trip_format: TripFormat = DEFAULT_FORMAT,
    recency_filter: str = stations.IS_RECENT,
) -> TripIngestResult:
    """Recursively ingest the CSV files under ``input_dir``; see :func:`ingest_trip_files`."""
    with scratch(spark):
        files = trip_files.list_trip_files(spark, input_dir)
        return ingest_trip_files(files, output_dir, trip_format, recency_filter)


def ingest_trip_files(
    files: TextFiles,
    output_dir: str,
    trip_format: TripFormat = DEFAULT_FORMAT,
    recency_filter: str = stations.IS_RECENT,
) -> TripIngestResult:
    """Count the trips in CSV files. Malformed or unreadable files are skipped and reported.

    The totals cover all stations. The profile covers the full history of stations with a record
    matching the SQL predicate ``recency_filter``. Records are parsed once for all outputs.
    """
    spark = files.spark
    with scratch(spark):
        aggregates = trip_files.aggregate_station_hours(files, trip_format)
        trip_counts = aggregates.counts
        hourly = counts.hourly_counts(trip_counts, weight="records").toDF(
            "date", "hour", "total"
        )
        profile_path = f"{output_dir}/station_profile"
        profile, totals, (skipped, audit, report) = run_concurrently(
            spark,
            [
                lambda: write_station_profile(
                    trip_counts, profile_path, recency_filter, weight="records"
                ),
                lambda: write_sorted_file(
                    hourly, f"{output_dir}/hourly_totals", ["date", "hour"]
                ),
                lambda: _write_ingest_audit(aggregates, output_dir, recency_filter),
            ],
        )
    log.info("Ingested trips: %s", report)
    return TripIngestResult(totals, profile, skipped, audit, report)


def _write_ingest_audit(
    aggregates: FileAggregates, output_dir: str, recency_filter: str
) -> tuple[DataFrame, DataFrame, IngestReport]:
    """Write the ``skipped_files`` and ``audit`` tables and return them with a summary report."""
    skipped, audit = run_concurrently(
        aggregates.counts.sparkSession,
        [
            lambda: write_skipped_files(aggregates.statuses, output_dir),
            lambda: write_table(
                trip_files.audit(aggregates.counts, recency_filter),
                f"{output_dir}/audit",
            ),
        ],
    )
    totals = audit.filter("file_path = 'ALL'").first()
    files_found = totals["files"] + skipped.filter("status <> 'ignored'").count()
    report = IngestReport(
        files_found, totals["files"], totals["hourly_rows"], totals["kept_rows"]
    )
    return skipped, audit, report


def write_skipped_files(statuses: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``skipped_files`` table, listing each skipped file and the reason."""
    skipped = statuses.filter("status <> 'ok'").select(*trip_files.STATUS_COLUMNS)
    return write_table(skipped, f"{output_dir}/skipped_files")


def validate_trip_files(
    files: TextFiles, output_dir: str, trip_format: TripFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Dry-run ingestion: write ``files`` and ``skipped_files`` only, and return file statuses."""
    with scratch(files.spark):
        raw_statuses = trip_files.fold(files, [], trip_format).statuses
        statuses = write_table(
            raw_statuses.select(*trip_files.STATUS_COLUMNS), f"{output_dir}/files"
        )
    write_skipped_files(statuses, output_dir)
    return statuses
