"""Build and write the training table from stored hourly totals and weather."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spokecast.functions.stats import finite_or_null
from spokecast.operators import counts, weather
from spokecast.operators.counts import STATION_ID
from spokecast.operators.features import FEATURE_COLUMNS, feature_table, series_features
from spokecast.operators.weather import MEASURES
from spokecast.sources.tables import read_table, require_columns, write_table
from spokecast.sources.workspace import scratch


class DuplicateHourError(ValueError):
    """Raised when a weather table has conflicting rows for an hour and no tiebreaker."""


def load_series(spark: SparkSession, path: str) -> DataFrame:
    """Read hourly totals as a time series. The count column is ``total`` or ``hourly_count``."""
    required = ["date", "hour", "hourly_count"]
    return counts.to_series(
        read_table(spark, path, required, {"total": "hourly_count"})
    )


def load_weather(spark: SparkSession, path: str) -> DataFrame:
    """Read the gauge feed or an hourly weather table, deduplicated to one row per ``datetime``.

    For the gauge feed, the most recently received reading is kept. Conflicting rows in any other
    table raise :class:`DuplicateHourError`, because a duplicate join key would multiply demand.
    """
    table = read_table(
        spark, path, MEASURES, {"time": "datetime", **weather.LEGACY_COLUMN_NAMES}
    )
    if "reading_time" in table.columns:
        require_columns(table, ["reading_id", "received_at"], path)
        return weather.normalize(table)
    require_columns(table, ["datetime"], path)
    typed = table.select(
        expr("try_cast(datetime AS TIMESTAMP_NTZ) AS datetime"),
        *(finite_or_null(f"DOUBLE({name})").alias(name) for name in MEASURES),
    )
    hourly_weather = typed.filter("datetime IS NOT NULL").distinct()
    conflict = hourly_weather.groupBy("datetime").count().filter("count > 1").first()
    if conflict:
        raise DuplicateHourError(
            f"{path} has differing weather for {conflict['datetime']}"
        )
    return hourly_weather


def load_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature table written by :func:`build_features`."""
    return read_table(spark, path, FEATURE_COLUMNS)


def build_features(
    spark: SparkSession, totals_path: str, weather_path: str, output_path: str
) -> DataFrame:
    """Write one feature row per hour in the totals and return the written table."""
    features = feature_table(
        load_series(spark, totals_path), load_weather(spark, weather_path)
    )
    return write_table(features, output_path)


def build_series_features(
    trips: DataFrame,
    weather_path: str,
    output_path: str,
    keys: Sequence[str] = (STATION_ID,),
) -> DataFrame:
    """Write hourly features, treating each combination of ``keys`` as a separate time series."""
    rides = counts.counted(trips).selectExpr(
        *keys, "started_at AS datetime", "1L AS hourly_count"
    )
    hourly_weather = load_weather(trips.sparkSession, weather_path)
    with scratch(trips.sparkSession):
        return write_table(series_features(rides, hourly_weather, keys), output_path)
