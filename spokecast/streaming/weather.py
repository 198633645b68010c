"""Tables updated from the weather stream, using the last-received reading for each timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from spokecast.functions.clock import truncate_to_hour
from spokecast.models.forecaster import Forecaster
from spokecast.operators import counts, weather
from spokecast.operators.frames import summarize
from spokecast.operators.weather import MEASURES
from spokecast.sources.upserts import hourly_table
from spokecast.streaming.live_table import (
    LiveTable,
    foreach_update,
    write_rejected_stream,
)

_MEASURES_SCHEMA = ", ".join(f"{name} DOUBLE" for name in MEASURES)


def live_weather(readings_df: DataFrame, output_dir: str) -> LiveTable:
    """Maintain the latest reading per timestamp. Rows with no valid time go to ``rejected``."""
    schema = (
        f"reading_id BIGINT, {_MEASURES_SCHEMA}, weathercode INT, deliveries BIGINT"
    )
    table = hourly_table(readings_df.sparkSession, output_dir, schema)
    latest_writer = foreach_update(
        weather.get_latest_readings(readings_df), output_dir, table.upsert
    )
    rejected_writer = write_rejected_stream(
        weather.get_rejected_readings(readings_df), output_dir
    )
    return LiveTable(table.read, [latest_writer, rejected_writer])


def live_demand_with_weather(
    trips_df: DataFrame, readings_df: DataFrame, output_dir: str
) -> LiveTable:
    """Maintain the trip count and latest weather for each hour that has trips.

    The streams are unioned and aggregated by hour. Unlike a stream-stream join, this buffers no
    rows and tolerates any amount of lag between the two streams.
    """
    table = hourly_table(
        trips_df.sparkSession, output_dir, f"hourly_count BIGINT, {_MEASURES_SCHEMA}"
    )
    rides_df = counts.counted(trips_df).select(
        truncate_to_hour("started_at").alias("datetime"), lit(1).alias("ride")
    )
    weather_df = weather.parse_readings(readings_df).select(
        "datetime", struct(*weather.READING_ORDER, *MEASURES).alias("reading")
    )
    hourly_df = summarize(
        rides_df.unionByName(weather_df, allowMissingColumns=True),
        ["datetime"],
        hourly_count="count(ride)",
        reading="max(reading)",
    )
    demand_df = hourly_df.filter("hourly_count > 0").select(
        "datetime", "hourly_count", *(f"reading.{name}" for name in MEASURES)
    )
    return LiveTable(table.read, [foreach_update(demand_df, output_dir, table.upsert)])


def live_predictions(
    readings_df: DataFrame, model_dir: str, output_dir: str
) -> LiveTable:
    """Score on-the-hour readings with a saved model, rescoring whenever the weather changes."""
    forecaster = Forecaster.load(readings_df.sparkSession, model_dir)
    table = hourly_table(
        readings_df.sparkSession, output_dir, f"{_MEASURES_SCHEMA}, predicted DOUBLE"
    )

    def score_batch(batch_id: int, updates_df: DataFrame) -> None:
        predictions_df = forecaster.predict(updates_df)
        table.upsert(
            batch_id, predictions_df.select("datetime", *MEASURES, "predicted")
        )

    on_the_hour_df = weather.normalize(readings_df).filter("minute(datetime) = 0")
    return LiveTable(
        table.read, [foreach_update(on_the_hour_df, output_dir, score_batch)]
    )
