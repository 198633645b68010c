"""Incrementally ingest new trip files into stored hourly totals, counting each file exactly once.

Each batch writes its hourly counts first, then its file manifest. Writing the manifest commits the
batch: its files are recorded as seen and its counts are merged into the totals, by the next run if
this one is interrupted. An uncommitted batch is overwritten.

Unreadable files contribute nothing and are retried in every later batch, so they are ingested as
soon as they are repaired.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokecast.jobs.trip_ingest import write_skipped_files
from spokecast.operators import counts, trip_files
from spokecast.operators.frames import get_latest_by_key
from spokecast.operators.trip_files import DEFAULT_FORMAT, TextFiles, TripFormat
from spokecast.sources import folders
from spokecast.sources.line_table import LineTable
from spokecast.sources.tables import create_dataframe, write_table
from spokecast.sources.upserts import KeyedTable, period_partition_expr
from spokecast.sources.workspace import scratch

_FILES_SCHEMA = (
    "file_path STRING, status STRING, missing_column STRING, line_count BIGINT, rides BIGINT,"
    " batch INT"
)
_TOTALS_SCHEMA = "date DATE, hour INT, total BIGINT, files BIGINT"


def ingest_folder_incrementally(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    trip_format: TripFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Ingest new and repaired files under ``input_dir`` and return the status of every file.

    Also writes ``skipped_files`` to ``output_dir``, listing files that still contribute no trips.
    """
    ingest = IncrementalIngest(spark, output_dir, trip_format)
    ingest.add_folder(input_dir)
    write_skipped_files(ingest.known_files(), output_dir)
    return ingest.known_files()


@dataclass(frozen=True)
class IncrementalIngest:
    """Maintains hourly totals and a manifest of their source files in a directory."""

    spark: SparkSession
    folder: str
    trip_format: TripFormat = DEFAULT_FORMAT

    def totals(self) -> DataFrame:
        """Return the ``total`` trips and the number of source ``files`` per date and hour."""
        return self._totals_table().read()

    def known_files(self) -> DataFrame:
        """Return the latest status, batch and contributed ``rides`` for every file seen so far."""
        return get_latest_by_key(self._attempts(), ["file_path"], ["batch"])

    def add_folder(self, input_dir: str) -> int:
        """Ingest new and previously unreadable files under ``input_dir`` and return their count.

        Files that were already processed are not opened.
        """
        with scratch(self.spark):
            files = trip_files.list_trip_files(self.spark, input_dir)
            return self._add(files.without(self._settled()))

    def add_lines(self, lines: DataFrame) -> int:
        """Ingest the unprocessed files in ``lines`` and return their count.

        ``lines`` must contain complete files.
        """
        with scratch(self.spark):
            return self._add(LineTable(lines), self._settled())

    def _attempts(self) -> DataFrame:
        batch_count = self._committed_batches()
        if not batch_count:
            return create_dataframe(self.spark, [], _FILES_SCHEMA)
        manifest = self.spark.read.schema(_FILES_SCHEMA).parquet(f"{self.folder}/files")
        return manifest.filter(f"batch < {batch_count}")

    def _settled(self) -> DataFrame:
        return self._attempts().filter("status <> 'unreadable'").select("file_path")

    def _add(self, files: TextFiles, leave_out: DataFrame | None = None) -> int:
        batch = self._committed_batches()
        if batch:
            self._merge(batch - 1)
        headers = trip_files.read_headers(files, self.trip_format.aliases, leave_out)
        new_file_count = headers.table.count()
        if new_file_count:
            aggregated = trip_files.fold(
                files, counts.DATE_AND_HOUR, self.trip_format, headers
            )
            hourly_counts = trip_files.merge_file_counts(
                aggregated.counts, ["date", "hour"]
            )
            write_table(
                hourly_counts.withColumnRenamed("rides", "total"),
                self._counts_path(batch),
            )
            write_table(aggregated.statuses, f"{self.folder}/files/batch={batch}")
            self._merge(batch)
        return new_file_count

    def _merge(self, batch: int) -> None:
        hourly_counts = self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            self._counts_path(batch)
        )
        self._totals_table().add(batch, hourly_counts)

    def _committed_batches(self) -> int:
        names = folders.list_child_names(self.spark, f"{self.folder}/files")
        started = sum(name.startswith("batch=") for name in names)
        is_last_committed = folders.is_complete(
            self.spark, f"{self.folder}/files/batch={started - 1}"
        )
        return started if is_last_committed else max(started - 1, 0)

    def _counts_path(self, batch: int) -> str:
        return f"{self.folder}/counts/batch={batch}"

    def _totals_table(self) -> KeyedTable:
        partition = period_partition_expr("date", "year")
        return KeyedTable(
            self.spark,
            f"{self.folder}/hourly_totals",
            _TOTALS_SCHEMA,
            partition,
            ["date", "hour"],
        )
