"""Parse trip CSV files, from a directory or a table of lines, into records and counts.

Each file has a layout: its header line number and the positions of the required columns. Every
line is parsed with its file's layout in the task that reads it. The text is never shuffled or
grouped by file, so a large file is parsed in parallel by many tasks.

One invalid line rejects the whole file. Counting therefore reads the headers, aggregates and
validates all lines in a single pass, and drops the counts of rejected files afterwards. Only a
record-level scan has to validate all lines first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from spokecast.functions import csv_text
from spokecast.functions.clock import timestamp_at_hour, parse_trip_time, weekday_name
from spokecast.functions.literals import sql_string
from spokecast.operators.counts import (
    DATE_AND_HOUR,
    IS_VALID_TRIP,
    STATION_COLUMNS,
    STATION_ID,
)
from spokecast.operators.frames import summarize, with_column_evaluated_once
from spokecast.operators.stations import IS_RECENT, get_active_station_ids
from spokecast.sources.line_table import LineTable
from spokecast.sources.text_tree import FileTree
from spokecast.sources.workspace import (
    MaterializedLookup,
    broadcast_if_small,
    materialize,
    materialize_lookup,
)

TextFiles = FileTree | LineTable
ColumnAliases = Mapping[str, Sequence[str]]

# Current and historical header names for each column, in order of preference.
COLUMN_ALIASES: ColumnAliases = {
    "started_at": ("started_at", "starttime", "Start Time"),
    "start_station_id": ("start_station_id", "start station id", "Start Station ID"),
    "start_station_name": (
        "start_station_name",
        "start station name",
        "Start Station Name",
    ),
    "start_lat": ("start_lat", "start station latitude", "Start Station Latitude"),
    "start_lng": ("start_lng", "start station longitude", "Start Station Longitude"),
}

STATUS_COLUMNS = ("file_path", "status", "missing_column", "line_count")

_FILE_NAME = "substring_index(file_path, '/', -1)"
IS_TRIP_FILE = f"(endswith(file_path, '.csv') AND NOT startswith({_FILE_NAME}, '.'))"
_READ_FAILED = "line_no IS NOT NULL AND line_text IS NULL"
_IS_RECORD = "(positions IS NOT NULL AND line_no > header_no AND line_text <> '')"
# Sentinel field count for a line with unbalanced quotes.
_UNBALANCED_QUOTES_WIDTH = 2**31 - 1
_REJECT_REASON = f"""CASE
    WHEN NOT {IS_TRIP_FILE} THEN 'ignored'
    WHEN unreadable THEN 'unreadable'
    WHEN header_no IS NULL THEN 'empty'
    WHEN malformed THEN 'malformed'
    WHEN missing IS NOT NULL THEN 'missing_column'
END"""


@dataclass(frozen=True)
class TripFormat:
    """Header aliases for each column, and start-time formats in addition to the two defaults."""

    aliases: ColumnAliases = field(default_factory=lambda: COLUMN_ALIASES)
    time_formats: Sequence[str] = ()


DEFAULT_FORMAT = TripFormat()


@dataclass(frozen=True)
class FileAggregates:
    """The ``counts`` of valid files, and the ``statuses`` of all files with their ``rides``.

    A file's status is the first match among ``ignored``, ``unreadable``, ``empty``, ``malformed``,
    ``missing_column``, ``no_valid_rows`` and ``ok``.
    """

    counts: DataFrame
    statuses: DataFrame


def list_trip_files(spark: SparkSession, folder: str) -> FileTree:
    """List all files under a directory. Only those matching ``IS_TRIP_FILE`` are opened."""
    return FileTree.below(spark, folder, opens=IS_TRIP_FILE)


def _inspect_file_structure(
    lines: DataFrame, first_column_aliases: Sequence[str]
) -> DataFrame:
    """Find each file's header and flag files with unreadable or malformed lines.

    A header without the first required column is always rejected, so text is retained only for
    lines that contain one of that column's aliases. All other lines of a file aggregate into one
    fixed-width row per task, whereas ``min_by`` on the text would sort them all.
    """
    alias_literals = (
        sql_string(alias.replace('"', '""')) for alias in first_column_aliases
    )
    contains_alias = " OR ".join(
        f"contains(line_text, {literal})" for literal in alias_literals
    )
    line_stats = lines.withColumns(
        {
            "text": expr(f"IF({contains_alias}, line_text, NULL)"),
            "filled_no": expr("IF(line_text <> '', line_no, NULL)"),
            "width": csv_text.field_count("line_text"),
        }
    )
    partial_stats = summarize(
        line_stats,
        ["file_path", "text"],
        unreadable=f"bool_or({_READ_FAILED})",
        lines="count(line_text)",
        balanced="count(width)",
        widest="max(width)",
        first_no="min(filled_no)",
        first_width="min_by(width, filled_no)",
    )
    return summarize(
        partial_stats,
        ["file_path"],
        unreadable="bool_or(unreadable)",
        header_no="min(first_no)",
        header="coalesce(min_by(text, first_no), '')",
        malformed="sum(balanced) < sum(lines) OR max(widest) > min_by(first_width, first_no)",
    )


def _resolve_layouts(lines: DataFrame, aliases: ColumnAliases) -> DataFrame:
    """Return each file's structure, column ``positions`` and first ``missing`` column."""

    def position_sql(column: str) -> str:
        candidates = (
            f"array_position(names, {sql_string(alias)})" for alias in aliases[column]
        )
        return f"INT(get(array_remove(array({', '.join(candidates)}), 0L), 0)) - 1 AS {column}"

    first_missing = " ".join(
        f"WHEN positions.{name} IS NULL THEN '{name}'" for name in aliases
    )
    return (
        _inspect_file_structure(lines, next(iter(aliases.values())))
        .withColumn("names", csv_text.header_names("header"))
        .withColumn(
            "positions", expr(f"struct({', '.join(map(position_sql, aliases))})")
        )
        .withColumn("missing", expr(f"CASE {first_missing} END"))
    )


def get_valid_layouts(
    files: TextFiles, aliases: ColumnAliases = COLUMN_ALIASES
) -> MaterializedLookup:
    """Validate all lines and return ``header_no`` and zero-based ``positions`` for valid files."""
    layouts = with_column_evaluated_once(
        _resolve_layouts(files.lines(), aliases), "fault", expr(_REJECT_REASON)
    )
    return materialize_lookup(
        layouts.filter("fault IS NULL").select("file_path", "header_no", "positions")
    )


def read_headers(
    files: TextFiles,
    aliases: ColumnAliases = COLUMN_ALIASES,
    leave_out: DataFrame | None = None,
) -> MaterializedLookup:
    """Return the layout of every file not in ``leave_out``, parsing only the header lines.

    A file rejected by its name or header has null ``positions`` and so yields no records.
    """
    layouts = _resolve_layouts(files.first_lines(), aliases)
    if leave_out is not None:
        layouts = layouts.join(leave_out, "file_path", "left_anti")
    positions = (
        f"IF({IS_TRIP_FILE} AND NOT unreadable AND isnull(missing), positions, NULL)"
    )
    columns = (
        "file_path",
        "header_no",
        f"{positions} AS positions",
        "missing",
        "unreadable",
    )
    return materialize_lookup(layouts.selectExpr(*columns))


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add the raw ``fields``, plus each required column as a string (null for non-record lines)."""
    columns = lines.schema["positions"].dataType.names
    field_exprs = {
        c: expr(f"IF({_IS_RECORD}, get(fields, positions.{c}), NULL)") for c in columns
    }
    return (
        lines.withColumn("fields", csv_text.split_raw_fields("line_text"))
        .withColumns(field_exprs)
        .withColumns({name: csv_text.unquote(name) for name in columns})
        .withColumns({name: csv_text.null_if_token(name) for name in columns})
    )


def scan_records(
    files: TextFiles, aliases: ColumnAliases = COLUMN_ALIASES
) -> DataFrame:
    """Read ``file_path``, ``line_no`` and the required columns (as strings) from valid files."""
    read_error = (
        "raise_error(concat(file_path, ' passed its check, but can no longer be read'))"
    )

    def parse_records(lines: DataFrame) -> DataFrame:
        record_lines = lines.filter(f"IF({_READ_FAILED}, {read_error}, {_IS_RECORD})")
        return _with_parsed_fields(record_lines).select(
            "file_path", "line_no", *aliases
        )

    return files.map_lines(get_valid_layouts(files, aliases), parse_records)


def timed_records(
    raw_records: DataFrame, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the start time into ``datetime`` and its parts, dropping records that fail to parse."""
    start_time = parse_trip_time("started_at", time_formats)
    parsed = with_column_evaluated_once(raw_records, "datetime", start_time)
    return parsed.filter("datetime IS NOT NULL").select(
        "file_path",
        "line_no",
        "datetime",
        expr("CAST(datetime AS DATE) AS date"),
        expr("hour(datetime) AS hour"),
        weekday_name("weekday(CAST(datetime AS DATE))").alias("weekday"),
        expr("year(datetime) AS year"),
        *STATION_COLUMNS,
    )


def fold(
    files: TextFiles,
    keys: Sequence[str],
    trip_format: TripFormat = DEFAULT_FORMAT,
    headers: MaterializedLookup | None = None,
) -> FileAggregates:
    """Count each file's ``records`` and valid ``rides``, grouped by SQL ``keys`` on trip columns.

    If ``headers`` from :func:`read_headers` is given, only the files it lists are counted.
    """
    headers = headers or read_headers(files, trip_format.aliases)
    trip = struct(
        parse_trip_time("started_at", trip_format.time_formats).alias("started_at"),
        *STATION_COLUMNS,
        expr(
            f"IF({csv_text.balanced_quotes_sql('line_text')}, size(fields), {_UNBALANCED_QUOTES_WIDTH}) AS width"
        ),
    )

    def aggregate_lines(lines: DataFrame) -> DataFrame:
        parsed = with_column_evaluated_once(_with_parsed_fields(lines), "trip", trip)
        return summarize(
            parsed.select(
                "file_path", "line_no", "line_text", "header_no", "positions", "trip.*"
            ),
            ["file_path", *keys],
            records=f"count_if({_IS_RECORD})",
            rides=f"count_if({IS_VALID_TRIP})",
            timed="count(started_at)",
            lines="count(line_text)",
            failed=f"bool_or({_READ_FAILED})",
            widest="max(width)",
            header_width="max(IF(line_no = header_no, width, 0))",
        )

    counts = materialize(files.map_lines(headers, aggregate_lines))
    file_stats = summarize(
        counts,
        ["file_path"],
        lines="sum(lines)",
        timed="sum(timed)",
        rides="sum(rides)",
        failed="bool_or(failed)",
        malformed=f"max(widest) > max(header_width) OR max(widest) = {_UNBALANCED_QUOTES_WIDTH}",
    )
    rejected_files = broadcast_if_small(
        file_stats.filter("failed OR malformed").select("file_path")
    )
    valid_counts = counts.filter("records > 0").join(
        rejected_files, "file_path", "left_anti"
    )
    validation_columns = ("timed", "lines", "failed", "widest", "header_width")
    return FileAggregates(
        valid_counts.drop(*validation_columns),
        _build_file_statuses(headers, file_stats),
    )


def _build_file_statuses(
    headers: MaterializedLookup, file_stats: DataFrame
) -> DataFrame:
    status = f"coalesce({_REJECT_REASON}, IF(timed > 0, 'ok', 'no_valid_rows'))"
    return (
        file_stats.join(headers.table, "file_path", "right")
        .withColumn("unreadable", expr("unreadable OR failed"))
        .withColumn("status", expr(status))
        .selectExpr(
            "file_path",
            "status",
            "IF(status = 'missing_column', missing, NULL) AS missing_column",
            "CASE status WHEN 'empty' THEN coalesce(lines, 0) WHEN 'unreadable' THEN NULL"
            " ELSE lines END AS line_count",
            "IF(status = 'ok', rides, 0) AS rides",
        )
    )


def aggregate_station_hours(
    files: TextFiles, trip_format: TripFormat = DEFAULT_FORMAT
) -> FileAggregates:
    """Aggregate files by hour and station into rows with trip columns, weighted by ``records``.

    Invalid trips are retained with their nulls: they still mark a station as active, and the
    audit reports them.
    """
    aggregates = fold(files, [*DATE_AND_HOUR, *STATION_COLUMNS], trip_format)
    station_hours = aggregates.counts.select(
        "file_path",
        expr(f"{_FILE_NAME} AS source_file"),
        timestamp_at_hour("date", "hour").alias("started_at"),
        *STATION_COLUMNS,
        "records",
    )
    return FileAggregates(station_hours, aggregates.statuses)


def merge_file_counts(file_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum :func:`fold` counts across files; ``files`` is the number contributing to each row."""
    return summarize(
        file_counts.filter("rides > 0"), keys, rides="sum(rides)", files="count(*)"
    )


def audit(station_hours: DataFrame, recent: str = IS_RECENT) -> DataFrame:
    """Report row counts at each stage per processed file, with totals in an ``ALL`` row."""
    active_stations = get_active_station_ids(station_hours, recent).selectExpr(
        STATION_ID, "true AS is_active"
    )
    metrics = {
        "files": "1L",
        "records": "sum(records)",
        "timed_records": "sum(IF(started_at IS NOT NULL, records, 0))",
        "counted_records": f"sum(IF({IS_VALID_TRIP}, records, 0))",
        "hourly_rows": f"count_if({IS_VALID_TRIP})",
        "kept_rows": f"count_if({IS_VALID_TRIP} AND is_active)",
    }
    flagged = station_hours.join(
        broadcast_if_small(active_stations), STATION_ID, "left"
    )
    file_metrics = (
        summarize(flagged, ["file_path"], **metrics)
        .filter("timed_records > 0")
        .withColumn("file_path", expr("explode(array(file_path, 'ALL'))"))
        .unionByName(station_hours.sparkSession.sql("SELECT 'ALL' AS file_path"), True)
    )
    return summarize(
        file_metrics, ["file_path"], **{c: f"coalesce(sum({c}), 0)" for c in metrics}
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files that duplicate, line for line, an ``original_path`` that landed earlier.

    Ingestion double-counts these duplicates. Files are compared by a 128-bit fingerprint
    aggregated from per-line hashes, so file contents are never collected or compared directly.
    """
    fingerprint_columns = ["line_count", "left_print", "right_print"]
    files = materialize(
        summarize(
            lines,
            ["file_path"],
            landed_at="max(landed_at)",
            line_count="count(*)",
            left_print="bit_xor(xxhash64(line_no, line_text))",
            right_print="bit_xor(xxhash64(line_text, line_no))",
        )
    )
    earliest_path = "min(struct(landed_at, file_path)).file_path"
    originals = summarize(files, fingerprint_columns, original_path=earliest_path)
    duplicates = files.join(originals, fingerprint_columns).filter(
        "file_path <> original_path"
    )
    return duplicates.select("file_path", "original_path", "line_count")
