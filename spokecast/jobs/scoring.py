"""Batch scoring from a saved model or a forecast log. These jobs read no demand and fit nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from spokecast.functions.clock import HOURS_PER_WEEK
from spokecast.models.forecaster import Forecaster
from spokecast.operators import allocation
from spokecast.operators.features import with_weather
from spokecast.sources.tables import write_table
from spokecast.sources.workspace import scratch


def score_hours(model_dir: str, hours: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the recomputed features and ``predicted`` for each ``datetime`` in ``hours``."""
    forecaster = Forecaster.load(hours.sparkSession, model_dir)
    return forecaster.predict(with_weather(hours.select("datetime"), weather))


def forecast_stations(
    model_dir: str,
    weather: DataFrame,
    output_path: str,
    horizon: int = HOURS_PER_WEEK,
    first_hour: dt.datetime | None = None,
) -> DataFrame:
    """Write a forecast covering ``horizon`` hours for every station.

    The forecast starts at ``first_hour``, by default right after the model's last hour. Hours not
    covered by the weather forecast fall back to average weather.
    """
    forecaster = Forecaster.load(weather.sparkSession, model_dir)
    hours = with_weather(forecaster.coming_hours(horizon, first_hour), weather)
    with scratch(weather.sparkSession):
        return write_table(forecaster.predict_stations(hours), output_path)


def allocate_logged_forecasts(
    forecasts: DataFrame, shares: DataFrame, output_path: str
) -> DataFrame:
    """Allocate each hour's latest logged system-wide forecast to stations and write the result."""
    with scratch(forecasts.sparkSession):
        allocated = allocation.allocate(
            allocation.get_latest_forecasts(forecasts), shares
        )
        return write_table(
            allocated.select(*allocation.STATION_FORECAST_COLUMNS), output_path
        )
