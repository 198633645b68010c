"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spokecast.functions.clock import HOURS_PER_WEEK
from spokecast.jobs import (
    end_to_end,
    exploration,
    features,
    retraining,
    scoring,
    training,
    trip_feed,
    trip_ingest,
    weather_ingest,
)
from spokecast.jobs.incremental_ingest import ingest_folder_incrementally
from spokecast.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from spokecast.operators import trip_files
from spokecast.operators.counts import STATION_COLUMNS
from spokecast.operators.exploration import PARTIAL_YEARS
from spokecast.operators.splits import FOLD_COUNT
from spokecast.operators.stations import IS_RECENT
from spokecast.operators.trip_files import TripFormat
from spokecast.operators.weather import ARCHIVE_RANGE, DateRange
from spokecast.session import start_session
from spokecast.sources.tables import read_table, write_table
from spokecast.streaming.trips import live_daily_rides_from_files

_ARGUMENTS = {
    "input": {"help": "folder tree of trip CSV files"},
    "trips": {"help": "Parquet table of the trip feed"},
    "forecasts": {"help": "Parquet table of logged system-wide forecasts"},
    "responses": {"help": "Parquet table of weather archive answers"},
    "totals": {"help": "Parquet table of hourly totals"},
    "weather": {"help": "Parquet table of hourly weather, or the gauge feed"},
    "features": {"help": "Parquet table of features"},
    "profile": {"help": "Parquet table of the wide station profile"},
    "hours": {"help": "Parquet table with a datetime column"},
    "model": {"help": "folder of a saved model, or the output of retrain"},
    "name": {
        "help": "module and function in spokecast.plans, such as stations.station_trends"
    },
    "data": {"help": "folder that holds the raw feeds"},
    "output": {"help": "where to write"},
    "--recent": {
        "default": IS_RECENT,
        "help": "SQL condition for trips that make a station active",
    },
    "--time-format": {
        "action": "append",
        "help": "a further Spark pattern for start times",
    },
    "--start": {
        "type": dt.date.fromisoformat,
        "default": ARCHIVE_RANGE.start,
        "help": "first day",
    },
    "--end": {
        "type": dt.date.fromisoformat,
        "default": ARCHIVE_RANGE.end,
        "help": "last day",
    },
    "--exclude-years": {
        "type": int,
        "nargs": "*",
        "default": PARTIAL_YEARS,
        "help": "incomplete",
    },
    "--trees": {
        "type": int,
        "default": DEFAULT_SETTINGS.rounds,
        "help": "boosted trees to fit",
    },
    "--folds": {
        "type": int,
        "default": FOLD_COUNT,
        "help": "time folds; 0 skips cross-validation",
    },
    "--cutoff": {
        "type": dt.date.fromisoformat,
        "help": "default: at four fifths of the hours",
    },
    "--horizon": {"type": int, "default": HOURS_PER_WEEK, "help": "hours to forecast"},
    "--first-hour": {
        "type": dt.datetime.fromisoformat,
        "help": "default: after the training data",
    },
    "--every": {
        "help": "keep watching at an interval such as '1 minute'; else catch up and stop"
    },
}


def _read_weather_responses(spark: SparkSession, path: str) -> DataFrame:
    required = ["response_id", "start_date", "fetched_at", "http_status", "body_text"]
    return read_table(spark, path, required)


def _build_trip_format(args: Namespace) -> TripFormat:
    return TripFormat(time_formats=args.time_format or ())


def ingest_trips(spark: SparkSession, args: Namespace) -> None:
    """Count trip files into hourly totals and a station profile."""
    trip_ingest.ingest_trip_folder(
        spark, args.input, args.output, _build_trip_format(args), args.recent
    )


def clean_trips(spark: SparkSession, args: Namespace) -> None:
    """Write the records of trip files as one table, with parsed times and their line numbers."""
    records = trip_files.scan_records(
        replace(trip_files.list_trip_files(spark, args.input), numbered=True)
    )
    parsed_records = trip_files.timed_records(
        records, _build_trip_format(args).time_formats
    )
    write_table(parsed_records, args.output, ["year"])


def add_trips(spark: SparkSession, args: Namespace) -> None:
    """Add the trip files that are new or repaired since the last run to stored hourly totals."""
    ingest_folder_incrementally(
        spark, args.input, args.output, _build_trip_format(args)
    )


def watch_trips(spark: SparkSession, args: Namespace) -> None:
    """Keep daily station counts current as trip files land."""
    table = live_daily_rides_from_files(
        spark, args.input, args.output, _build_trip_format(args)
    )
    if not args.every:
        table.catch_up()
        return
    for stream in table.start(processingTime=args.every):
        stream.awaitTermination()


def count_feed(spark: SparkSession, args: Namespace) -> None:
    """Count the typed trip feed into station hours, hourly totals and a station profile."""
    trips = read_table(spark, args.trips, ["started_at", *STATION_COLUMNS])
    trip_feed.count_feed(trips, args.output, args.recent)


def ingest_weather(spark: SparkSession, args: Namespace) -> None:
    """Turn stored archive answers into hourly weather."""
    date_range = DateRange(args.start, args.end)
    weather_ingest.ingest_weather(
        _read_weather_responses(spark, args.responses), args.output, date_range
    )


def build_features(spark: SparkSession, args: Namespace) -> None:
    """Build the training table."""
    features.build_features(spark, args.totals, args.weather, args.output)


def explore(spark: SparkSession, args: Namespace) -> None:
    """Write the tables behind the demand charts."""
    exploration.explore_demand(spark, args.features, args.output, args.exclude_years)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the model, and split its hold-out predictions over stations."""
    settings = BoostingSettings(rounds=args.trees)
    training.train_and_allocate(
        spark, args.features, args.profile, args.output, settings, args.folds
    )


def assess(spark: SparkSession, args: Namespace) -> None:
    """Train the model and write its quality figures and diagnostics."""
    settings = BoostingSettings(rounds=args.trees)
    training.evaluate_model(
        spark, args.features, args.profile, args.output, settings, args.folds
    )


def backtest(spark: SparkSession, args: Namespace) -> None:
    """Fit everything to the dates before a cutoff and score the forecast of the rest."""
    training.backtest_model(
        features.load_series(spark, args.totals),
        features.load_weather(spark, args.weather),
        args.output,
        BoostingSettings(rounds=args.trees),
        args.cutoff,
    )


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain if it is due, and promote the new model if it is better."""
    retraining.retrain(
        features.load_series(spark, args.totals),
        features.load_weather(spark, args.weather),
        training.load_shares(spark, args.profile),
        args.output,
        settings=BoostingSettings(rounds=args.trees),
    )


def _resolve_model_dir(spark: SparkSession, args: Namespace) -> str:
    return retraining.current_model_path(spark, args.model) or args.model


def score(spark: SparkSession, args: Namespace) -> None:
    """Predict system-wide demand for given hours with a saved model."""
    hours = read_table(spark, args.hours, ["datetime"])
    weather = features.load_weather(spark, args.weather)
    write_table(
        scoring.score_hours(_resolve_model_dir(spark, args), hours, weather),
        args.output,
    )


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast the coming hours for every station with a saved model."""
    weather = features.load_weather(spark, args.weather)
    model_dir = _resolve_model_dir(spark, args)
    scoring.forecast_stations(
        model_dir, weather, args.output, args.horizon, args.first_hour
    )


def allocate(spark: SparkSession, args: Namespace) -> None:
    """Split the newest forecasts of a log over the stations of a profile."""
    required = ["forecast_id", "issued_at", "forecast_hour", "predicted"]
    forecast_log = read_table(spark, args.forecasts, required)
    scoring.allocate_logged_forecasts(
        forecast_log, training.load_shares(spark, args.profile), args.output
    )


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Run or resume all stages, from raw files to station forecasts."""
    end_to_end.run_all_stages(
        trip_files.list_trip_files(spark, args.input),
        _read_weather_responses(spark, args.responses),
        args.output,
        DateRange(args.start, args.end),
        BoostingSettings(rounds=args.trees),
        args.folds,
        _build_trip_format(args),
        args.recent,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query and store its result."""
    module_name, _, function_name = args.name.partition(".")
    query_fn = getattr(
        importlib.import_module(f"spokecast.plans.{module_name}"), function_name
    )
    write_table(query_fn(spark, args.data), args.output)


_COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {
    ingest_trips: "input output --recent --time-format",
    clean_trips: "input output --time-format",
    add_trips: "input output --time-format",
    watch_trips: "input output --every --time-format",
    count_feed: "trips output --recent",
    ingest_weather: "responses output --start --end",
    build_features: "totals weather output",
    explore: "features output --exclude-years",
    train: "features profile output --trees --folds",
    assess: "features profile output --trees --folds",
    backtest: "totals weather output --trees --cutoff",
    retrain: "totals weather profile output --trees",
    score: "model hours weather output",
    forecast: "model weather output --horizon --first-hour",
    allocate: "forecasts profile output",
    run_all: "input responses output --start --end --trees --folds --recent --time-format",
    query: "name data output",
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments. The result's ``run(spark, args)`` executes the subcommand."""
    parser = argparse.ArgumentParser(
        prog="spokecast", description="Hourly bike-share demand jobs."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subcommands.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand in its own Spark session."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokecast").setLevel(logging.INFO)
    with start_session(args.master) as spark:
        args.run(spark, args)
