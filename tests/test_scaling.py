"""Test the physical plan properties that queries need to scale to much larger datasets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import expr, rand, spark_partition_id

from spokecast.functions.clock import from_epoch_hour
from spokecast.operators import allocation, trip_files
from spokecast.operators.counts import STATION_COLUMNS
from spokecast.operators.stations import active_weekly_profiles
from spokecast.plans import demand, inputs, stations
from spokecast.sources import folders, line_table
from spokecast.sources.line_table import LineTable
from spokecast.sources.tables import write_table
from spokecast.sources.workspace import BROADCAST_LIMIT_SETTING, materialize
from tests import samples
from tests.compare import assert_matches_sql, rows
from tests.test_plans import SQL_BY_QUERY


def final_plan(df) -> str:
    """Execute the DataFrame and return its final adaptive query execution (AQE) plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_columns(df) -> set[str]:
    """Return the input column names of all shuffle exchanges in the DataFrame's plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput (.*)", plan)))
    )


def shuffle_row_counts(node) -> list[int]:
    """Return the number of rows written by each shuffle in an executed plan."""
    if node.nodeName().endswith("QueryStage"):
        return shuffle_row_counts(node.plan())
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_counts = [
        n for i in range(children.size()) for n in shuffle_row_counts(children.apply(i))
    ]
    return [metric.get().value(), *child_counts] if metric.isDefined() else child_counts


def count_nonempty_partitions(df) -> int:
    return df.select(spark_partition_id()).distinct().count()


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, setting, awkward_dir):
    setting("spark.sql.maxMetadataStringLength", 10_000)
    plan = final_plan(stations.active_stations(spark, awkward_dir))
    assert "StringStartsWith(source_file,2025)" in plan
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "start_station_id",
        "start_lat",
        "start_lng",
        "source_file",
    ]


@pytest.mark.parametrize(
    "query",
    [inputs.weeks, stations.station_demand_spikes, demand.approx_busiest_stations],
)
def test_reused_trips_are_scanned_once(spark, awkward_dir, query):
    assert final_plan(query(spark, awkward_dir)).count("FileScan") == 1


def test_large_file_is_parsed_in_parallel_without_shuffle(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", 20_000)
    records = [
        f"2025-01-06 08:00:00,{station_id},Stop,40.7,-74.0"
        for station_id in range(3000)
    ]
    input_dir = samples.write_files(
        tmp_path, {"large.csv": ["", samples.HEADER, *records]}
    )
    scanned_df = trip_files.scan_records(trip_files.list_trip_files(spark, input_dir))
    assert "line_text" not in shuffled_columns(scanned_df)
    assert count_nonempty_partitions(scanned_df) > 5 and scanned_df.count() == len(
        records
    )


@pytest.mark.parametrize("kind", ["folder", "table"])
def test_text_is_not_shuffled_when_layouts_exceed_the_broadcast_limit(
    spark, setting, tmp_path, monkeypatch, kind
):
    setting(BROADCAST_LIMIT_SETTING, 12_000)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    contents = {
        f"{n:0100}.csv": samples.TRIP_FILES["old/201409.csv"] for n in range(150)
    }
    if kind == "folder":
        files = trip_files.list_trip_files(
            spark, samples.write_files(tmp_path, contents)
        )
    else:
        files = LineTable(materialize(samples.lines_table(spark, contents)))
    assert trip_files.read_headers(files).parts > 1
    shuffled_cols = set()

    def materialize_and_track_shuffles(df):
        shuffled_cols.update(shuffled_columns(df))
        return materialize(df)

    for module in (trip_files, line_table):
        monkeypatch.setattr(module, "materialize", materialize_and_track_shuffles)
    assert rows(
        trip_files.aggregate_station_hours(files).counts.selectExpr("sum(records)")
    ) == [(300,)]
    assert materialize_and_track_shuffles(trip_files.scan_records(files)).count() == 300
    assert "file_path" in shuffled_cols and not shuffled_cols & {"line_text", "fields"}


def test_allocation_is_parallelized_for_small_input(spark, awkward_dir):
    totals_df = inputs.load_latest_forecasts(spark, awkward_dir)
    shares_df = inputs.shares(spark, awkward_dir)
    parallelism = spark.sparkContext.defaultParallelism
    assert count_nonempty_partitions(allocation.allocate(totals_df, shares_df)) >= min(
        parallelism, 4
    )


def test_stored_allocation_uses_under_four_bytes_per_row(spark, tmp_path):
    weekly_profiles_df = spark.range(100).selectExpr(
        "STRING(id) AS start_station_id",
        "transform(sequence(0, 167), slot -> pmod(xxhash64(id, slot), 3)) AS week",
    )
    totals_df = spark.range(21_000).select(
        from_epoch_hour("id").alias("datetime"), rand(1).alias("total_pred")
    )
    shares_df = allocation.compute_slot_shares(weekly_profiles_df).repartition(
        4, "start_station_id"
    )
    allocated_df = allocation.allocate(totals_df, shares_df)
    stored_df = write_table(allocated_df, f"{tmp_path}/split")
    assert stored_df.filter("station_pred = total_pred * share").count() == 2_100_000
    assert folders.size_in_bytes(spark, f"{tmp_path}/split") < 4 * 2_100_000


def test_weekly_profiles_preaggregate_by_weekday_before_shuffle(spark):
    trips_df = spark.range(0, 2 * 168, numPartitions=1).select(
        from_epoch_hour("id").alias("started_at"),
        *(expr("STRING(id DIV 1000)").alias(name) for name in STATION_COLUMNS),
    )
    profiles_df = active_weekly_profiles(trips_df, recent="true")
    assert [(row["total"], row["week"]) for row in profiles_df.collect()] == [
        (336, [2] * 168)
    ]
    assert (
        max(
            shuffle_row_counts(
                profiles_df._jdf.queryExecution().executedPlan().executedPlan()
            )
        )
        <= 7 + 1
    )


@pytest.mark.parametrize(
    "name", ["ingest_audit", "predicted_share", "model_vs_baseline"]
)
def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, setting, awkward_dir, name
):
    setting(BROADCAST_LIMIT_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    (query,) = (query for query in SQL_BY_QUERY if query.__name__ == name)
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)
