"""End-to-end pipeline from raw trip files and weather responses to station forecasts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokecast.jobs import features, training, trip_ingest, weather_ingest
from spokecast.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from spokecast.operators.features import with_weather
from spokecast.operators.frames import summarize
from spokecast.operators.splits import FOLD_COUNT
from spokecast.operators.stations import IS_RECENT
from spokecast.operators.trip_files import DEFAULT_FORMAT, TextFiles, TripFormat
from spokecast.operators.weather import ARCHIVE_RANGE, MEASURES, DateRange
from spokecast.sources import folders
from spokecast.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Stage:
    name: str
    needs: Sequence[str]
    tables: Sequence[str]
    run: Callable[[], object]


def run_all_stages(
    trip_files: TextFiles,
    responses: DataFrame,
    output_dir: str,
    date_range: DateRange = ARCHIVE_RANGE,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    num_folds: int = FOLD_COUNT,
    trip_format: TripFormat = DEFAULT_FORMAT,
    recent_predicate: str = IS_RECENT,
) -> list[str]:
    """Run the stages that are incomplete in ``output_dir`` and return their names.

    A stage is complete when its completion marker, which is written last, exists and its output
    tables are complete. Rerunning a stage also reruns its downstream stages. Use a new output
    directory for new input.
    """
    spark = responses.sparkSession
    weather_path = f"{output_dir}/weather/hourly_weather"
    totals_path = f"{output_dir}/trips/hourly_totals"
    profile_path = f"{output_dir}/trips/station_profile"
    features_path = f"{output_dir}/features"
    forecast_dir = f"{output_dir}/forecast"
    stages = [
        _Stage(
            "weather",
            [],
            [weather_path],
            lambda: weather_ingest.ingest_weather(
                responses, f"{output_dir}/weather", date_range
            ),
        ),
        _Stage(
            "trips",
            [],
            [totals_path, profile_path],
            lambda: trip_ingest.ingest_trip_files(
                trip_files, f"{output_dir}/trips", trip_format, recent_predicate
            ),
        ),
        _Stage(
            "features",
            ["weather", "trips"],
            [features_path],
            lambda: features.build_features(
                spark, totals_path, weather_path, features_path
            ),
        ),
        _Stage(
            "forecast",
            ["trips", "features"],
            [f"{forecast_dir}/station_forecasts", f"{forecast_dir}/model/shares"],
            lambda: training.train_and_allocate(
                spark, features_path, profile_path, forecast_dir, settings, num_folds
            ),
        ),
    ]

    def marker_path(stage: _Stage) -> str:
        return f"{output_dir}/finished/{stage.name}.json"

    def is_stage_complete(stage: _Stage) -> bool:
        has_tables = all(folders.is_complete(spark, path) for path in stage.tables)
        return (
            has_tables and folders.read_metadata(spark, marker_path(stage)) is not None
        )

    pending: dict[str, _Stage] = {}
    for stage in stages:
        if not is_stage_complete(stage) or any(name in pending for name in stage.needs):
            pending[stage.name] = stage
            folders.write_note(spark, marker_path(stage), None)
    for stage in pending.values():
        log.info("Running the %s stage", stage.name)
        stage.run()
        folders.write_note(spark, marker_path(stage), {"tables": stage.tables})
    return list(pending)


def reconcile(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return weather and actual, predicted and allocated demand per hold-out hour.

    ``output_dir`` must contain a completed run.
    """
    holdout = read_table(
        spark,
        f"{output_dir}/forecast/holdout_predictions",
        ["datetime", "actual", "predicted"],
    )
    forecasts = read_table(
        spark, f"{output_dir}/forecast/station_forecasts", ["datetime", "station_pred"]
    )
    allocated_totals = summarize(
        forecasts, ["datetime"], stations="count(*)", allocated="sum(station_pred)"
    )
    weather = features.load_features(spark, f"{output_dir}/features")
    return (
        with_weather(holdout, weather)
        .join(allocated_totals, "datetime", "left")
        .fillna(0, ["stations", "allocated"])
        .select("datetime", "actual", *MEASURES, "stations", "predicted", "allocated")
    )
