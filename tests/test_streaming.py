"""Test that streaming results match batch despite out-of-order rows and mid-batch failures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.functions import raise_error

from spokecast.jobs import scoring
from spokecast.models.boosting import BoostingSettings, DemandModel
from spokecast.models.forecaster import Forecaster
from spokecast.operators.features import FeatureState
from spokecast.plans import demand_sql, ingest_sql, inputs, weather_sql
from spokecast.sources import folders, upserts
from spokecast.sources.tables import (
    HOURLY_FORECASTS,
    TRIPS,
    WEATHER_READINGS,
    create_dataframe,
    write_table,
)
from spokecast.sources.upserts import KeyedTable
from spokecast.streaming import forecasts, tables_sql, trips, weather
from tests import samples
from tests.compare import assert_matches_sql, assert_same_table, rows, run_sql
from tests.faults import stop_at

FEED_ROWS = samples.generate_edge_case_feeds()


class LandingFolder:
    """A streaming source directory that receives a feed's edge-case rows in two batches."""

    def __init__(self, spark, base_dir, feed):
        self.folder = base_dir / feed.name
        self.feed = feed
        self.folder.mkdir()
        self.stream = feed.watch(spark, str(self.folder))

    def land(self, batch_index):
        batch_rows = FEED_ROWS[self.feed][batch_index::2]
        samples.write_rows(
            self.folder / f"{batch_index}.parquet", self.feed, batch_rows
        )


def after_the_table_changed():
    """Inject a failure after a batch overwrites rows but before it writes commit metadata."""
    return stop_at(folders, "write_note")


def run_with_failure_and_restart(
    table, *batch_writers, inject_failure=after_the_table_changed
):
    """Process two input batches, failing partway through the second and then restarting."""
    for write_batch in batch_writers:
        write_batch(0)
    table.catch_up()
    for write_batch in batch_writers:
        write_batch(1)
    with inject_failure():
        table.catch_up()
    table.catch_up()
    return table.read()


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/live"


@pytest.fixture
def rides(spark, tmp_path):
    return LandingFolder(spark, tmp_path, TRIPS)


@pytest.fixture
def readings(spark, tmp_path):
    return LandingFolder(spark, tmp_path, WEATHER_READINGS)


def test_hourly_totals_limit_state_store_partitions(
    spark, setting, rides, folder, awkward_dir
):
    setting("spark.sql.shuffle.partitions", 100)
    result_df = run_with_failure_and_restart(
        trips.live_hourly_totals(rides.stream, folder), rides.land
    )
    assert_matches_sql(result_df, tables_sql.TOTAL_BY_HOUR, awkward_dir)
    assert (
        sum(name.isdigit() for name in os.listdir(f"{folder}/checkpoint/state/0")) == 8
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "100"


def test_station_rides_deduplicate_redelivered_rides(spark, rides, folder, awkward_dir):
    table = trips.live_station_rides(rides.stream, folder, period="month")
    result_df = run_with_failure_and_restart(table, rides.land)
    assert_matches_sql(result_df, tables_sql.DISTINCT_ON_TIME_RIDES, awkward_dir)
    reason_counts = dict(
        rows(spark.read.parquet(f"{folder}/rejected").groupBy("reason").count())
    )
    quality_pdf = run_sql(demand_sql.TRIP_QUALITY_REPORT, awkward_dir).to_pandas()
    assert 0 < reason_counts.pop("late") <= quality_pdf["late"].sum()
    assert (
        reason_counts
        == quality_pdf[["no_time", "no_station", "no_coordinates"]].sum().to_dict()
    )


def test_previous_shares_remain_readable_after_failed_refresh(
    rides, folder, awkward_dir, monkeypatch
):
    def write_with_failure(df, path, *options):
        if "/versions/" in path:
            df = df.withColumn("share", raise_error("staged stop").cast("double"))
        return write_table(df, path, *options)

    table = trips.live_station_shares(rides.stream, folder)
    assert rows(table.read()) == []
    rides.land(0)
    table.catch_up()
    previous_rows = rows(table.read())
    rides.land(1)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="staged stop"):
        patch.setattr(upserts, "write_table", write_with_failure)
        table.catch_up()
    assert previous_rows and rows(table.read()) == previous_rows
    table.catch_up()
    assert_matches_sql(table.read(), tables_sql.SHARES_BY_ID, awkward_dir)


def test_file_stream_accounts_for_all_files_after_restart(spark, tmp_path, folder):
    input_dir = samples.write_file_discovery_cases(tmp_path / "inbox")
    table = trips.live_daily_rides_from_files(spark, input_dir, folder)
    with stop_at(KeyedTable, "add"):
        table.catch_up()
    samples.write_files(
        tmp_path / "inbox", {"_late.csv": samples.EDGE_CASE_FILES["b/repeats.csv"]}
    )
    for _ in range(2):
        table.catch_up()
        assert rows(table.read(), "rides") == [(len(samples.EDGE_CASE_PATHS) + 2,)]
    rejected_df = spark.read.parquet(f"{folder}/rejected")
    assert rows(rejected_df, "file_path", "status") == samples.EXPECTED_SKIPPED_FILES


def test_file_stream_ingests_files_regardless_of_age(
    spark, tmp_path, folder, awkward_dir
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_batch(batch_index):
        files = [
            {**samples.EDGE_CASE_FILES, **samples.INVALID_FILES},
            samples.TRIP_FILES,
        ][batch_index]
        samples.write_files(input_dir, files)
        for name in files if batch_index else ():
            os.utime(input_dir / name, (1e9, 1e9))

    result_df = run_with_failure_and_restart(
        trips.live_daily_rides_from_files(spark, str(input_dir), folder), write_batch
    )
    assert_matches_sql(result_df, tables_sql.FILE_DAILY_RIDES, awkward_dir)
    skipped_sql = (
        f"FROM ({ingest_sql.FILE_QUARANTINE}) WHERE status NOT IN ('ok', 'ignored')"
    )
    rejected_df = spark.read.parquet(f"{folder}/rejected").drop("batch")
    assert_matches_sql(
        rejected_df.where("status <> 'ignored'"), skipped_sql, awkward_dir
    )
    assert rejected_df.where("status = 'ignored'").count() == 3


def test_current_weather(spark, readings, folder, awkward_dir):
    result_df = run_with_failure_and_restart(
        weather.live_weather(readings.stream, folder), readings.land
    )
    assert_matches_sql(result_df, weather_sql.LATEST_READINGS, awkward_dir)
    reason_counts_df = (
        spark.read.parquet(f"{folder}/rejected").groupBy("reason").count()
    )
    assert rows(reason_counts_df) == [("invalid_time", 4), ("no_time", 2)]


@pytest.mark.parametrize("weather_first", [True, False])
def test_demand_weather_join_is_independent_of_arrival_order(
    rides, readings, folder, awkward_dir, weather_first
):
    def write_batch(batch_index):
        source = readings if bool(batch_index) != weather_first else rides
        source.land(0)
        source.land(1)

    table = weather.live_demand_with_weather(rides.stream, readings.stream, folder)
    assert_matches_sql(
        run_with_failure_and_restart(table, write_batch),
        weather_sql.DEMAND_WITH_WEATHER,
        awkward_dir,
    )


def test_streaming_predictions_match_batch_scoring(
    spark, readings, folder, awkward_dir
):
    state = FeatureState.fit(inputs.materialize_series(spark, awkward_dir))
    model = DemandModel.fit(
        inputs.materialize_features(spark, awkward_dir), BoostingSettings(rounds=3)
    )
    model_dir = f"{folder}_model"
    Forecaster(state, model, samples.make_two_station_shares(spark)).save(model_dir)
    table = weather.live_predictions(readings.stream, model_dir, folder)
    result_df = run_with_failure_and_restart(table, readings.land)
    weather_df = inputs.load_gauge_weather(spark, awkward_dir)
    expected_df = scoring.score_hours(
        model_dir, weather_df.where("minute(datetime) = 0"), weather_df
    )
    assert_same_table(
        result_df.toArrow(), expected_df.select(result_df.columns).toArrow()
    )


def test_daily_plan_uses_latest_forecasts(spark, tmp_path, folder, awkward_dir):
    source = LandingFolder(spark, tmp_path, HOURLY_FORECASTS)
    table = forecasts.live_daily_plan(
        source.stream, inputs.shares(spark, awkward_dir), folder
    )
    result_df = run_with_failure_and_restart(table, source.land)
    assert_matches_sql(result_df, tables_sql.DAILY_STATION_PLAN, awkward_dir)


def test_run_scores_are_recomputed_for_partially_counted_hours(
    spark, rides, folder, awkward_dir
):
    forecasts_df = HOURLY_FORECASTS.read(spark, awkward_dir)
    result_df = run_with_failure_and_restart(
        forecasts.live_run_scores(rides.stream, forecasts_df, folder), rides.land
    )
    assert_matches_sql(result_df, tables_sql.RUN_SCORES, awkward_dir)


def test_late_trip_rescores_only_affected_runs(spark, rides, folder, monkeypatch):
    hour_by_run = {
        run_id: samples.at(f"2025-01-{run_id:02} 08:00") for run_id in range(1, 10)
    }
    forecast_rows = [
        (run_id, run_id, "model", hour_by_run[1], hour, 2.0)
        for run_id, hour in hour_by_run.items()
    ]
    forecasts_df = create_dataframe(spark, forecast_rows, HOURLY_FORECASTS.schema)
    rescored_runs = []
    original_upsert = KeyedTable.upsert

    def spy_on_upsert(table, batch_id, scores_df):
        rescored_runs.append([run_id for (run_id,) in rows(scores_df, "run_id")])
        original_upsert(table, batch_id, scores_df)

    monkeypatch.setattr(KeyedTable, "upsert", spy_on_upsert)
    log_listings = []
    for name, run_ids in (("all", hour_by_run), ("late", [2, 9])):
        samples.write_rows(
            rides.folder / name,
            TRIPS,
            [samples.trip(hour_by_run[run_id]) for run_id in run_ids],
        )
        table = forecasts.live_run_scores(rides.stream, forecasts_df, folder)
        table.catch_up()
        log_listings.append(set(os.listdir(f"{folder}/log")))
    assert (
        rescored_runs == [list(hour_by_run), [2, 9]]
        and log_listings[0] == log_listings[1]
    )
    assert rows(table.read().where("mae = 0"), "run_id") == [(2,), (9,)]
