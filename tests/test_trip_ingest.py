"""Tests for full and incremental ingestion of trip files."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spokecast.functions.clock import ISO_8601
from spokecast.jobs import incremental_ingest, training
from spokecast.jobs.incremental_ingest import (
    IncrementalIngest,
    ingest_folder_incrementally,
)
from spokecast.jobs.trip_ingest import (
    IngestReport,
    validate_trip_files,
    ingest_trip_folder,
)
from spokecast.operators import allocation, trip_files
from spokecast.operators.stations import PROFILE_COLUMNS
from spokecast.operators.trip_files import TripFormat
from spokecast.sources.line_table import LineTable
from spokecast.sources.tables import create_dataframe
from spokecast.sources.upserts import KeyedTable
from tests import samples
from tests.compare import rows
from tests.faults import stop_at
from tests.samples import TRIP_FILE_TOTALS, TRIP_FILES, at, parse_date


def test_invalid_files_get_first_matching_status(spark, tmp_path):
    lines_df = samples.lines_table(
        spark, {**samples.INVALID_FILES, **samples.EDGE_CASE_FILES}
    )
    statuses_df = validate_trip_files(LineTable(lines_df), str(tmp_path))
    expected_skipped = [
        ("a/.hidden.csv", "ignored", None, 2),
        ("a/2025-untimed.csv", "no_valid_rows", None, 2),
        ("a/UPPER.CSV", "ignored", None, 2),
        ("a/blank.csv", "empty", None, 2),
        ("a/cut.csv", "malformed", None, 3),
        ("a/header_only.csv", "no_valid_rows", None, 1),
        ("a/headerless.csv", "missing_column", "started_at", 2),
        ("a/no_lng.csv", "missing_column", "start_lng", 2),
        ("a/notes.txt", "ignored", None, 2),
        ("a/wide and short.csv", "malformed", None, 2),
        ("a/wide.csv", "malformed", None, 3),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/skipped_files")) == expected_skipped
    assert rows(statuses_df.filter("status = 'ok'"), "file_path") == [
        (path,) for path in sorted(samples.EDGE_CASE_FILES)
    ]


def test_scan_records_resolves_columns_by_name_and_preserves_raw_values(spark):
    path = "b/202503 quoted.csv"
    lines_df = samples.lines_table(spark, {path: samples.EDGE_CASE_FILES[path]})
    records_df = trip_files.scan_records(LineTable(lines_df))
    by_line = {row[1]: row[2:] for row in rows(records_df)}
    assert sorted(by_line) == [3, 4, 5, 7, 8, 9, 10, 11]
    assert by_line[3] == (
        "2025-03-09 02:30:00",
        "7",
        'Seven, "Old" Gate',
        "40.7",
        "-74.0",
    )
    assert by_line[4] == ("2024-11-03 01:30:00.5", "7", " padded ", "40,7", "-74.0")
    assert by_line[5] == ("3/9/2025 2:05", "7", None, "40.7", None)
    assert by_line[9] == ("12/31/2024 23:59:59", "7", None, None, None)
    assert by_line[11][2] == 'long "name", ' * 3000


def test_scan_records_supports_custom_column_aliases(spark):
    line_table = LineTable(
        samples.lines_table(spark, {"x.csv": ["l'arrêt,départ", "7,noon"]})
    )
    records_df = trip_files.scan_records(
        line_table, {"started_at": ["départ"], "stop": ["stop", "l'arrêt"]}
    )
    assert rows(records_df, "started_at", "stop") == [("noon", "7")]


class TestFolderIngest:
    @pytest.fixture(scope="class")
    @staticmethod
    def run(spark, tmp_path_factory):
        files = {**TRIP_FILES, "zero.csv": [], "notes.txt": ["hello"]}
        input_dir = samples.write_files(tmp_path_factory.mktemp("raw"), files)
        output_dir = tmp_path_factory.mktemp("ingested")
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        existing_files = set(checkpoint_dir.rglob("*.parquet"))
        result = ingest_trip_folder(spark, input_dir, str(output_dir))
        return (
            result,
            output_dir,
            set(checkpoint_dir.rglob("*.parquet")) - existing_files,
        )

    def test_totals_are_written_in_sorted_order(self, run):
        _, output_dir, _ = run
        stored_rows = pq.read_table(output_dir / "hourly_totals").to_pylist()
        assert [tuple(row.values()) for row in stored_rows] == TRIP_FILE_TOTALS

    def test_report_accounts_for_every_file(self, run):
        result, _, _ = run
        assert result.report == IngestReport(
            files_found=5, files_processed=3, hourly_rows=6, kept_rows=5
        )
        assert rows(result.skipped_files, "file_path", "status") == [
            ("broken.csv", "missing_column"),
            ("notes.txt", "ignored"),
            ("zero.csv", "empty"),
        ]
        assert rows(result.audit)[0] == ("ALL", 3, 10, 9, 7, 6, 5)

    def test_profile_includes_full_history_of_active_stations(self, run):
        profile_df = run[0].station_profile
        assert (
            profile_df.columns == list(PROFILE_COLUMNS)
            and len(profile_df.columns) == 173
        )
        populated_fields = [
            {name: value for name, value in row.asDict().items() if value}
            for row in profile_df.drop("start_lat", "start_lng").collect()
        ]
        alpha = {"start_station_id": "1", "start_station_name": "Alpha", "total": 2}
        beta = {"start_station_id": "2.10", "start_station_name": "Beta", "total": 3}
        assert populated_fields == [
            {**alpha, "Monday_08": 3},
            {**beta, "Monday_08": 1, "Monday_09": 1, "Saturday_00": 1},
        ]

    def test_profile_shares_allocate_forecast_to_stations(self, spark, run):
        shares = training.load_shares(spark, f"{run[1]}/station_profile")
        forecast_rows = [
            (at("2025-01-13 08:00"), 200.0),
            (at("2025-01-14 08:00"), 90.0),
        ]
        totals_df = create_dataframe(
            spark, forecast_rows, "datetime TIMESTAMP_NTZ, total_pred DOUBLE"
        )
        assert rows(
            allocation.allocate(totals_df, shares), "station_name", "station_pred"
        ) == [
            ("Alpha", 0.0),
            ("Alpha", 150.0),
            ("Beta", 0.0),
            ("Beta", 50.0),
        ]

    def test_intermediate_tables_are_cleaned_up(self, run):
        assert run[2] == set()


def test_rerun_with_empty_input_clears_output(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    spark.range(3).write.parquet(f"{tmp_path}/out/hourly_totals")
    result = ingest_trip_folder(spark, f"{tmp_path}/raw", f"{tmp_path}/out")
    assert result.hourly_totals.isEmpty() and result.station_profile.isEmpty()
    assert result.report == IngestReport(0, 0, 0, 0)


def test_ingest_handles_special_file_names_and_skips_unreadable_files(
    spark, setting, tmp_path
):
    setting("spark.sql.files.maxPartitionBytes", 3000)
    input_dir = samples.write_file_discovery_cases(tmp_path / "raw 5%")
    result = ingest_trip_folder(spark, input_dir, f"{tmp_path}/out")
    assert rows(result.hourly_totals) == [
        (parse_date("2025-03-09"), 2, len(samples.EDGE_CASE_PATHS))
    ]
    assert (
        rows(result.skipped_files, "file_path", "status")
        == samples.EXPECTED_SKIPPED_FILES
    )
    assert result.report.files_found == len(samples.EDGE_CASE_PATHS) + 4


def test_file_deleted_after_listing_is_unreadable(spark, tmp_path):
    files = trip_files.list_trip_files(
        spark, samples.write_files(tmp_path / "raw", TRIP_FILES)
    )
    records_df = trip_files.scan_records(files)
    (tmp_path / "raw/old/201409.csv").unlink()
    statuses = dict(
        rows(validate_trip_files(files, f"{tmp_path}/out"), "file_path", "status")
    )
    assert (statuses["old/201409.csv"], statuses["new/202501.csv"]) == (
        "unreadable",
        "ok",
    )
    with pytest.raises(Exception, match="201409.csv passed its check"):
        records_df.collect()


def test_repaired_file_is_ingested_once_and_processed_files_are_not_reread(
    spark, tmp_path
):
    input_dir = tmp_path / "raw"
    store_dir = f"{tmp_path}/store"

    def run_ingest():
        file_states_df = ingest_folder_incrementally(
            spark, str(input_dir), store_dir, TripFormat(time_formats=[ISO_8601])
        )
        (total,) = rows(IncrementalIngest(spark, store_dir).totals(), "total")
        assert total == rows(file_states_df.selectExpr("sum(rides)"))[0]
        return *total, rows(
            spark.read.parquet(f"{store_dir}/skipped_files"), "file_path", "status"
        )

    samples.write_file_discovery_cases(input_dir)
    assert run_ingest() == (
        len(samples.EDGE_CASE_PATHS),
        samples.EXPECTED_SKIPPED_FILES,
    )
    iso_8601_lines = [samples.HEADER, *["2025-03-09T02:30:00.5,7,Seven,40.7,-74.0"] * 2]
    samples.write_files(input_dir, {"bad end.csv": iso_8601_lines})
    (input_dir / "_x.csv").write_bytes(b"\xff")
    assert (
        run_ingest()
        == run_ingest()
        == (len(samples.EDGE_CASE_PATHS) + 2, samples.EXPECTED_SKIPPED_FILES[1:])
    )


def test_incremental_ingest_reads_each_path_once(spark, tmp_path):
    ingest = IncrementalIngest(spark, f"{tmp_path}/store")
    input_dir = samples.write_files(tmp_path / "raw", TRIP_FILES)
    assert ingest.add_folder(input_dir) == 4
    late_lines = [samples.HEADER, "2014-09-01 08:00:00,5,Five,1,1"]
    samples.write_files(
        tmp_path / "raw", {"late.csv": late_lines, "broken.csv": late_lines}
    )
    assert ingest.add_folder(input_dir) == 1
    assert ingest.add_folder(input_dir) == 0
    assert rows(ingest.totals()) == [
        (parse_date("2014-09-01"), 8, 3, 2),
        *((*total, 1) for total in TRIP_FILE_TOTALS[1:]),
    ]
    assert rows(ingest.known_files(), "file_path", "status", "batch")[:2] == [
        ("broken.csv", "missing_column", 0),
        ("late.csv", "ok", 1),
    ]


@pytest.mark.parametrize(
    "stop",
    [
        lambda: stop_at(
            incremental_ingest, "write_table", lambda _, path: "/files/" in path
        ),
        lambda: stop_at(KeyedTable, "add"),
    ],
    ids=["before its files are recorded", "before its counts are merged"],
)
def test_incremental_ingest_is_exactly_once_after_mid_batch_failure(
    spark, tmp_path, stop
):
    ingest = IncrementalIngest(spark, str(tmp_path))
    lines_df = samples.lines_table(spark, TRIP_FILES)
    with stop():
        ingest.add_lines(lines_df.filter("file_path LIKE 'old/%'"))
    ingest.add_lines(lines_df)
    assert rows(ingest.totals(), "date", "hour", "total") == TRIP_FILE_TOTALS
