"""Tests for table I/O, the shared workspace, text file reads and exactly-once upserts."""

from __future__ import annotations

import gzip
import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from spokecast.operators import trip_files
from spokecast.sources import folders, workspace
from spokecast.sources.tables import (
    MissingColumnsError,
    IncompleteTableError,
    create_dataframe,
    read_table,
    write_sorted_file,
    write_table,
)
from spokecast.sources.text_tree import FileTree
from spokecast.sources.upserts import KeyedTable, DeduplicationStore
from tests import samples
from tests.compare import rows
from tests.faults import stop_at


def test_overwrite_removes_stale_partitions(spark, setting, tmp_path):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for year in (2023, 2024):
        df = create_dataframe(spark, [(year, 1)], "year INT, n INT")
        stored_df = write_table(df, str(tmp_path), partition_by=["year"])
    assert rows(stored_df) == [(2024, 1)]
    assert [path.name for path in tmp_path.glob("year=*")] == ["year=2024"]


def test_write_sorted_file_produces_single_ordered_file(spark, tmp_path):
    write_sorted_file(spark.range(50, 0, -1, 4), str(tmp_path), ["id"])
    (file,) = tmp_path.glob("*.parquet")
    assert pq.read_table(file)["id"].to_pylist() == list(range(1, 51))


def test_read_table_reports_all_missing_columns(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path))
    assert read_table(spark, str(tmp_path), ["key"], {"id": "key"}).columns == ["key"]
    with pytest.raises(MissingColumnsError, match="date, hour"):
        read_table(spark, str(tmp_path), ["id", "date", "hour"])


def test_read_table_rejects_incomplete_table(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path))
    (tmp_path / "_SUCCESS").unlink()
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(IncompleteTableError):
        read_table(spark, str(tmp_path), ["id"])


def test_truncated_metadata_is_treated_as_missing(spark, tmp_path):
    folders.write_note(spark, f"{tmp_path}/whole.json", {"name": "Café"})
    (tmp_path / "cut.json").write_text('{"name": "Ca')
    metadata = [
        folders.read_metadata(spark, f"{tmp_path}/{name}.json")
        for name in ("whole", "cut", "no")
    ]
    assert metadata == [{"name": "Café"}, None, None]


def test_scratch_cleans_up_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), workspace.scratch(spark):
        file = Path(
            workspace.materialize(spark.range(3))
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
        raise ZeroDivisionError
    assert not file.exists()
    assert outer_df.count() == 3


def test_local_session_creates_default_checkpoint_dir(spark):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={}, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert [workspace.shared_folder(session)] == checkpoint_dirs
    assert folders.exists(spark, checkpoint_dirs[0])


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("size", "join"), [(10, "BroadcastHashJoin"), (50_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_size_threshold(spark, setting, size, join):
    setting(workspace.BROADCAST_LIMIT_SETTING, 100_000)
    lookup_df = workspace.broadcast_if_small(
        spark.range(size).selectExpr("id % 2 AS id")
    )
    joined_df = spark.range(5).join(lookup_df, "id")
    assert join in joined_df._jdf.queryExecution().executedPlan().toString()
    assert joined_df.count() == size


def test_line_numbers_are_preserved_across_input_splits(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", 1000)
    setting("spark.sql.files.openCostInBytes", 10)
    files = {
        "big.csv": [f"line {n} {'x' * (n % 37)}" if n % 9 else "" for n in range(400)],
        "a b/c+d/5%.csv": ["", "one"],
        "year=2025/é.csv": ["two"],
    }
    samples.write_files(
        tmp_path, {**files, "empty.csv": [], "skipped.txt": ["no"]}, "\r\n"
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"three\n"))
    (tmp_path / "old mac.csv").write_bytes(b"four\r\rfive")
    tree = FileTree.below(spark, str(tmp_path), opens="contains(file_path, '.csv')")
    lines_df = replace(tree, numbered=True).lines().dropna()
    assert lines_df.rdd.getNumPartitions() > 8
    files |= {"packed.csv.gz": ["three"], "old mac.csv": ["four", "", "five"]}
    assert rows(lines_df) == sorted(line[:3] for line in samples.file_lines(files))
    listed_paths = {path for (path,) in rows(tree.listing, "file_path")}
    assert listed_paths == {*files, "empty.csv", "skipped.txt"}


def test_scan_records_is_independent_of_input_partitioning(spark, setting, tmp_path):
    lines = [
        "",
        samples.HEADER,
        *(f"2025-01-06 08:00:00,{n},Stop,1,1" for n in range(100)),
    ]
    input_dir = samples.write_files(tmp_path, {f"{i}.csv": lines for i in range(24)})
    records_df = trip_files.scan_records(trip_files.list_trip_files(spark, input_dir))
    expected = rows(records_df)
    assert len(expected) == 2400
    for partition_bytes in (701, 50_000):
        setting("spark.sql.files.maxPartitionBytes", partition_bytes)
        assert rows(records_df) == expected
        assert (
            rows(trip_files.scan_records(trip_files.list_trip_files(spark, input_dir)))
            == expected
        )


class TestKeyedTable:
    SCHEMA = "key INT, n BIGINT"

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = KeyedTable(spark, str(tmp_path), self.SCHEMA, "key DIV 10", ["key"])
        assert rows(table.read()) == []
        table.add(0, create_dataframe(spark, [(1, 5), (2, 5), (11, 5)], self.SCHEMA))
        return table

    @pytest.fixture
    def change(self, spark):
        return create_dataframe(spark, [(2, 1), (3, 1)], self.SCHEMA)

    def test_upsert_rewrites_only_affected_partitions(self, table, change, tmp_path):
        unaffected_files = set(tmp_path.glob("rows/part=1/*"))
        table.upsert(1, change)
        assert rows(table.read()) == [(1, 5), (2, 1), (3, 1), (11, 5)]
        assert (
            unaffected_files and set(tmp_path.glob("rows/part=1/*")) == unaffected_files
        )

    def test_batch_replay_is_idempotent(self, table, change):
        table.add(1, change)
        table.add(1, change)
        table.add(2, change.limit(0))
        assert rows(table.read()) == [(1, 5), (2, 6), (3, 1), (11, 5)]

    def test_rejects_stale_batch_or_changed_partitioning(self, table, change):
        table.add(1, change)
        with pytest.raises(ValueError, match="past batch 0"):
            table.add(0, change)
        with pytest.raises(ValueError, match="already partitioned by key DIV 10"):
            replace(table, partition="key DIV 2").add(2, change)
        assert rows(table.read()) == [(1, 5), (2, 6), (3, 1), (11, 5)]

    def test_retry_after_partition_overwrite_does_not_double_count(self, table, change):
        with stop_at(folders, "write_note"):
            table.add(1, change)
        table.add(1, change)
        assert rows(table.read()) == [(1, 5), (2, 6), (3, 1), (11, 5)]

    def test_retry_recovers_from_partial_partition_overwrite(
        self, table, change, tmp_path
    ):
        with stop_at(KeyedTable, "_replace_partitions"):
            table.add(1, change)
        shutil.rmtree(tmp_path / "rows/part=0")
        table.add(1, change)
        assert rows(table.read()) == [(1, 5), (2, 6), (3, 1), (11, 5)]


def test_deduplicates_within_and_across_batches(spark, tmp_path):
    store = DeduplicationStore(spark, str(tmp_path), "id BIGINT", "id DIV 10")

    def deduplicate(batch_id, *ids):
        batch_df = create_dataframe(spark, [(n,) for n in ids], "id BIGINT")
        return [n for (n,) in rows(store.admit(batch_id, batch_df))]

    assert deduplicate(0, 1, 1, 12) == [1, 12]
    assert deduplicate(1, 1, 2, 25) == [2, 25]
    assert deduplicate(1, 1, 2, 25) == [2, 25]
    assert deduplicate(2, 12) == []
    assert deduplicate(3) == []


def test_deduplication_pushes_down_cell_filter_and_limits_file_count(
    spark, tmp_path, monkeypatch
):
    store = DeduplicationStore(
        spark, str(tmp_path), "id BIGINT", "id DIV 100", expr("id DIV 10"), lanes=2
    )
    plans, original_merge = [], KeyedTable.merge

    def spy_on_merge(table, batch_id, new_df, merge_fn):
        plans.append(new_df._jdf.queryExecution().executedPlan().toString())
        original_merge(table, batch_id, new_df, merge_fn)

    monkeypatch.setattr(KeyedTable, "merge", spy_on_merge)
    for batch_id in range(5):
        assert store.admit(batch_id, spark.range(10 * batch_id + 10)).count() == 10
    assert store.admit(5, spark.range(21, 25)).isEmpty()
    assert "GreaterThanOrEqual(cell,2), LessThanOrEqual(cell,2)" in plans[-1]
    assert len(list(tmp_path.glob("rows/*/*.parquet"))) == 2


def test_deduplication_writes_rows_once_for_new_partitions(spark, tmp_path):
    store = DeduplicationStore(spark, str(tmp_path), "id BIGINT", "id DIV 10")
    assert store.admit(0, spark.range(15)).count() == 15
    assert store.admit(1, spark.range(30)).count() == 15
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 30
    )


@pytest.mark.parametrize("lanes", [1, 2])
@pytest.mark.parametrize("lost", [[], [1], [0, 1, 2]])
def test_deduplication_is_exactly_once_after_mid_batch_failure(
    spark, tmp_path, lanes, lost
):
    store = DeduplicationStore(
        spark, str(tmp_path), "id BIGINT", "id DIV 10", lanes=lanes
    )
    store.admit(0, spark.range(0, 30, 2))
    with stop_at(folders, "write_note"):
        store.admit(1, spark.range(30))
    for partition in lost:
        shutil.rmtree(tmp_path / f"rows/part={partition}-{1 % lanes}")
    assert rows(store.admit(1, spark.range(30))) == [(n,) for n in range(1, 30, 2)]
    assert rows(store.admit(2, spark.range(31))) == [(30,)]


def test_large_partition_is_written_by_multiple_tasks(spark, setting, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    store = DeduplicationStore(spark, f"{tmp_path}/seen", "id BIGINT", "0")
    table = KeyedTable(spark, f"{tmp_path}/counts", "id BIGINT, n BIGINT", "0", ["id"])
    deduplicated_df = store.admit(
        0, spark.range(900_000).selectExpr("id % 800000 AS id")
    )
    table.add(0, deduplicated_df.selectExpr("id % 100 AS id", "1L AS n"))
    assert rows(table.read()) == [(n, 8000) for n in range(100)]
    for name in ("seen", "counts"):
        assert 1 < len(list(tmp_path.glob(f"{name}/rows/*/*.parquet"))) <= 4


def test_reads_directory_through_viewfs_mount(spark, tmp_path):
    input_dir = samples.write_files(tmp_path / "été", {"a/x.csv": ["one"]})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.trips.link./raw", f"file://{input_dir}"
    )
    lines_df = FileTree.below(spark, "viewfs://trips/raw").lines().dropna()
    assert rows(lines_df) == [("a/x.csv", 0, "one")]
