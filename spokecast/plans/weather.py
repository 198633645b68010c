"""Queries over weather archive responses and gauge readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokecast.jobs.weather_ingest import ingest_weather
from spokecast.operators import weather
from spokecast.plans import inputs
from spokecast.sources.tables import WEATHER_RESPONSES
from spokecast.sources.workspace import new_temp_path


def _load_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.parse_responses(WEATHER_RESPONSES.read(spark, data_dir))


def weather_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings from valid archive responses, including revisions and duplicates."""
    return weather.explode_archive_readings(_load_parsed_responses(spark, data_dir))


def weather_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weather ingest job and return the hourly table it writes."""
    responses = WEATHER_RESPONSES.read(spark, data_dir)
    return ingest_weather(
        responses, new_temp_path(spark, "weather_ingest")
    ).hourly_weather


def weather_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monthly request windows and flag those that must be refetched."""
    parsed = _load_parsed_responses(spark, data_dir)
    return weather.month_coverage(
        parsed, weather.get_latest_archive_readings(parsed), weather.ARCHIVE_RANGE
    )


def normalize_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize gauge readings to one typed row per timestamp."""
    return inputs.load_gauge_weather(spark, data_dir)


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with missing or incomplete gauge readings and count the rides in each."""
    return weather.find_outages(
        inputs.load_gauge_weather(spark, data_dir), inputs.load_series(spark, data_dir)
    )


def weather_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the operator's gauge readings with the weather archive by month."""
    archive = weather.get_latest_archive_readings(
        _load_parsed_responses(spark, data_dir)
    )
    return weather.compare_sources_by_month(
        archive, inputs.load_gauge_weather(spark, data_dir)
    )
