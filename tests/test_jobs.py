"""Integration tests for the jobs from raw files to forecasts, mostly run through the CLI."""

from __future__ import annotations

import shutil
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from spokecast import cli
from spokecast.jobs import end_to_end, features, retraining
from spokecast.jobs.retraining import RetrainingPolicy
from spokecast.models.boosting import BoostingSettings
from spokecast.models.forecaster import Forecaster
from spokecast.operators import trip_files
from spokecast.plans.allocation_sql import STATION_FORECASTS
from spokecast.plans.demand_sql import SYSTEM_HOURLY_TOTALS
from spokecast.sources import folders
from spokecast.sources.line_table import LineTable
from spokecast.sources.tables import (
    HOURLY_FORECASTS,
    TRIPS,
    WEATHER_RESPONSES,
    create_dataframe,
)
from tests import samples
from tests.compare import assert_matches_sql, assert_same_table, rows
from tests.faults import stop_at
from tests.samples import SERIES_SCHEMA, WEATHER_SCHEMA

SETTINGS = BoostingSettings(rounds=3)
DEMAND, WEATHER = samples.generate_synthetic_demand(days=60, start="2024-12-01")


def run(spark, *argv):
    args = cli.parse_arguments([str(arg) for arg in argv])
    args.run(spark, args)


def read_parquet(path):
    return pq.read_table(path).to_pandas()


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    """Write the synthetic data as trip files for three stations and one weather archive response."""
    raw_dir = tmp_path_factory.mktemp("raw")
    files = {}
    for time, count in DEMAND:
        lines = files.setdefault(f"{time:%Y/%Y%m}.csv", [samples.HEADER])
        lines += [
            f"{time},{ride % 3},Stop {ride % 3},40.7,-74.0"
            for ride in range(count // 10)
        ]
    samples.write_files(raw_dir / "trips", files)
    times, temperatures, precipitation = zip(*WEATHER, strict=True)
    body = {
        "time": [f"{time:%Y-%m-%dT%H:%M}" for time in times],
        "temperature_2m": temperatures,
        "precipitation": precipitation,
    }
    samples.write_feeds(
        raw_dir, {WEATHER_RESPONSES: [samples.make_weather_response(1, body)]}
    )
    return raw_dir


@pytest.fixture(scope="module")
def finished(spark, raw, tmp_path_factory):
    """Run all stages without interruption and return the output directory."""
    output_dir = tmp_path_factory.mktemp("finished")
    responses_path = WEATHER_RESPONSES.path(raw)
    run(
        spark,
        "run-all",
        raw / "trips",
        responses_path,
        output_dir,
        "--trees",
        3,
        "--folds",
        0,
    )
    return output_dir


def run_stages(spark, raw, output_dir):
    files = trip_files.list_trip_files(spark, f"{raw}/trips")
    responses_df = WEATHER_RESPONSES.read(spark, raw)
    return end_to_end.run_all_stages(
        files, responses_df, str(output_dir), settings=SETTINGS
    )


class TestAllStages:
    def test_station_allocations_sum_to_predicted_totals(self, spark, finished):
        hourly_pdf = end_to_end.reconcile(spark, str(finished)).toPandas()
        demand = dict(DEMAND)
        assert len(hourly_pdf) == pytest.approx(len(DEMAND) / 5, rel=0.2)
        assert list(hourly_pdf["actual"]) == [
            demand[time] // 10 for time in hourly_pdf["datetime"]
        ]
        assert set(hourly_pdf["stations"]) == {3}
        np.testing.assert_allclose(hourly_pdf["allocated"], hourly_pdf["predicted"])
        assert (
            hourly_pdf["actual"] - hourly_pdf["predicted"]
        ).std() < 0.3 * hourly_pdf["actual"].std()

    def test_resumed_run_matches_uninterrupted_run(
        self, spark, raw, finished, tmp_path
    ):
        with stop_at(features, "build_features"):
            run_stages(spark, raw, tmp_path)
        assert run_stages(spark, raw, tmp_path) == ["features", "forecast"]
        assert run_stages(spark, raw, tmp_path) == []
        assert_same_table(
            *(
                end_to_end.reconcile(spark, str(path)).toArrow()
                for path in (tmp_path, finished)
            )
        )

    def test_all_eleven_metrics_are_reported_by_default(self, spark, raw, tmp_path):
        demand, _ = samples.generate_synthetic_demand(days=150)
        records = [
            f"{time},1,Stop,40.7,-74.0"
            for time, n in demand
            for _ in range(n // 30 + 1)
        ]
        files = LineTable(
            samples.lines_table(spark, {"2025.csv": [samples.HEADER, *records]})
        )
        responses_df = WEATHER_RESPONSES.read(spark, raw)
        settings = BoostingSettings(rounds=1)
        end_to_end.run_all_stages(files, responses_df, str(tmp_path), settings=settings)
        assert read_parquet(tmp_path / "forecast/metrics")["value"].count() == 11

    def test_incomplete_output_reruns_stage_and_downstream_stages(
        self, spark, raw, finished, tmp_path
    ):
        shutil.copytree(finished, tmp_path, dirs_exist_ok=True)
        (tmp_path / "weather/hourly_weather/_SUCCESS").unlink()
        assert run_stages(spark, raw, tmp_path) == ["weather", "features", "forecast"]


def test_assess_reports_match_holdout_predictions(spark, finished, tmp_path):
    input_paths = (finished / "features", finished / "trips/station_profile")
    run(spark, "assess", *input_paths, tmp_path, "--trees", 3, "--folds", 2)
    metrics = dict(read_parquet(tmp_path / "metrics").itertuples(index=False))
    holdout_pdf = read_parquet(tmp_path / "holdout_predictions")
    errors = holdout_pdf["actual"] - holdout_pdf["predicted"]
    assert len(metrics) == 11 and np.isfinite(list(metrics.values())).all()
    assert holdout_pdf["datetime"].is_monotonic_increasing
    assert metrics["test_mae"] == pytest.approx(errors.abs().mean())
    assert metrics["test_r2"] == pytest.approx(
        1 - np.mean(errors**2) / np.var(holdout_pdf["actual"])
    )
    assert (
        metrics["baseline_r2"] <= 0 < metrics["fullset_mae"] <= metrics["fullset_rmse"]
    )
    comparison_pdf = read_parquet(tmp_path / "model_vs_baseline").set_index("metric")
    assert comparison_pdf["baseline_error"]["RMSE"] == pytest.approx(
        metrics["baseline_rmse"]
    )
    (correlation,) = read_parquet(tmp_path / "holdout_errors")["correlation"]
    assert correlation == pytest.approx(
        holdout_pdf["actual"].corr(holdout_pdf["predicted"])
    )
    assert read_parquet(tmp_path / "feature_importance")[
        "importance"
    ].sum() == pytest.approx(1)
    histogram_pdf = read_parquet(tmp_path / "residual_histogram")
    assert len(histogram_pdf) == 50 and histogram_pdf["forecasts"].sum() == len(
        holdout_pdf
    )
    assert list(read_parquet(tmp_path / "residual_by_weekday_hour")["dow"]) == list(
        range(7)
    )
    assert (
        list(read_parquet(tmp_path / "sample_weekday_shares")["dow"]) == [*range(7)] * 2
    )


def test_backtest_scores_hours_at_or_after_cutoff(spark, finished, tmp_path):
    input_paths = (
        finished / "trips/hourly_totals",
        finished / "weather/hourly_weather",
    )
    run(
        spark,
        "backtest",
        *input_paths,
        tmp_path,
        "--trees",
        3,
        "--cutoff",
        "2025-01-21",
    )
    expected_hours = [time for time, _ in DEMAND if time >= samples.at("2025-01-21")]
    assert sorted(read_parquet(tmp_path / "predictions")["datetime"]) == expected_hours
    assert read_parquet(tmp_path / "model_vs_baseline")["improvement_pct"].min() > 70


def test_explore_excludes_specified_years(spark, finished, tmp_path):
    run(spark, "explore", finished / "features", tmp_path, "--exclude-years", 2024)
    profiles = (
        read_parquet(tmp_path / "profiles")
        .set_index(["profile", "label"])["value"]
        .sort_index()
    )
    january_total = sum(count // 10 for time, count in DEMAND if time.year == 2025)
    assert profiles["year"].to_dict() == {"2025": january_total}
    assert profiles["month"].dropna().to_dict() == {"Jan": january_total}
    assert (
        profiles["weekday"].sum()
        == read_parquet(tmp_path / "daily_vs_trend")["daily_total"].sum()
    )
    assert list(read_parquet(tmp_path / "preview")["datetime"]) == [
        time for time, _ in DEMAND[:5]
    ]
    assert read_parquet(tmp_path / "temperature_density")["hours"].sum() == len(WEATHER)


def test_cli_scores_and_forecasts_with_saved_model(spark, finished, tmp_path):
    model_path = finished / "forecast/model"
    weather_path = finished / "weather/hourly_weather"
    holdout_path = finished / "forecast/holdout_predictions"
    run(spark, "score", model_path, holdout_path, weather_path, tmp_path / "scores")
    horizon_args = ("--horizon", 24, "--first-hour", "2025-03-09T00:00")
    run(spark, "forecast", model_path, weather_path, tmp_path / "coming", *horizon_args)
    scores_pdf = read_parquet(tmp_path / "scores").sort_values("datetime")
    np.testing.assert_allclose(
        scores_pdf["predicted"], read_parquet(holdout_path)["predicted"]
    )
    station_counts = (
        read_parquet(tmp_path / "coming").groupby("datetime").size().to_dict()
    )
    assert station_counts == {
        samples.at("2025-03-09") + hour * samples.HOUR: 3 for hour in range(24)
    }


def test_cleaned_records_include_source_file_and_line_number(spark, tmp_path):
    input_dir = samples.write_files(tmp_path / "raw files", samples.TRIP_FILES)
    run(spark, "clean-trips", input_dir, tmp_path / "records")
    records_df = spark.read.parquet(f"{tmp_path}/records")
    assert records_df.count() == 9
    retired_df = records_df.where("start_station_name = 'Retired'")
    assert rows(retired_df, "file_path", "line_no", "year") == [
        ("old/201409.csv", 3, 2014)
    ]


def test_count_feed_and_allocate_match_reference_sql(spark, awkward_dir, tmp_path):
    run(spark, "count-feed", TRIPS.path(awkward_dir), tmp_path)
    forecast_log_path = HOURLY_FORECASTS.path(awkward_dir)
    run(
        spark,
        "allocate",
        forecast_log_path,
        tmp_path / "station_profile",
        tmp_path / "split",
    )
    sql_by_table = {"hourly_totals": SYSTEM_HOURLY_TOTALS, "split": STATION_FORECASTS}
    for name, sql in sql_by_table.items():
        assert_matches_sql(spark.read.parquet(f"{tmp_path}/{name}"), sql, awkward_dir)
    partitions = sorted(path.name for path in tmp_path.glob("station_hours/year=*"))
    assert partitions == ["year=2021", "year=2022", "year=2024", "year=2025"]


def test_cli_runs_predefined_query(spark, raw, tmp_path):
    run(spark, "query", "weather.weather_json_scan", raw, tmp_path)
    assert len(read_parquet(tmp_path)) == len(WEATHER)


def test_retraining_promotes_only_a_better_model(spark, tmp_path):
    registry_dir = str(tmp_path)
    policy = RetrainingPolicy(evaluation_hours=168, new_hours=240)
    weather_df = create_dataframe(spark, WEATHER, WEATHER_SCHEMA)
    shares_df = samples.make_two_station_shares(spark)
    drifted_demand = [
        (time, count * (3 if hour >= 960 else 1))
        for hour, (time, count) in enumerate(DEMAND)
    ]

    def retrain(num_hours, settings=SETTINGS):
        series_df = create_dataframe(spark, drifted_demand[:num_hours], SERIES_SCHEMA)
        decision = retraining.retrain(
            series_df, weather_df, shares_df, registry_dir, policy, settings
        )
        return decision.trigger, decision.promoted, decision.version

    assert retraining.current_model_path(spark, registry_dir) is None
    assert retrain(700) == ("first_model", True, 1)
    assert retrain(710) == ("not_due", False, 1)
    assert retrain(950, replace(SETTINGS, max_depth=0)) == ("new_data", False, 1)
    with stop_at(folders, "write_note", lambda _, path, __: "/decisions/" in path):
        retrain(1440)
    assert (
        retraining.current_model_path(spark, registry_dir)
        == f"{registry_dir}/versions/1"
    )
    assert retrain(1440) == ("drift", True, 4)
    current_forecaster = Forecaster.load(
        spark, retraining.current_model_path(spark, registry_dir)
    )
    assert current_forecaster.model.training.hours == 1440
    decisions_df = retraining.load_decision_log(spark, registry_dir)
    assert rows(decisions_df, "run", "new_hours") == [
        (1, 700),
        (2, 10),
        (3, 250),
        (4, 490),
    ]
    assert rows(decisions_df.where("current_mae IS NULL"), "run") == [(1,), (2,)]

    weather_df.write.parquet(f"{tmp_path}/weather")
    run(
        spark,
        "forecast",
        registry_dir,
        tmp_path / "weather",
        tmp_path / "coming",
        "--horizon",
        2,
    )
    assert (
        read_parquet(tmp_path / "coming")["datetime"].min()
        == DEMAND[-1][0] + samples.HOUR
    )
