"""Exploratory queries on the drivers of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokecast.jobs.exploration import explore_demand
from spokecast.operators import exploration
from spokecast.operators.features import LABEL, with_weather
from spokecast.plans import inputs
from spokecast.plans.features import write_features
from spokecast.sources.tables import TRIPS
from spokecast.sources.workspace import materialize, new_temp_path


def _load_demand_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_weather(
        inputs.load_series(spark, data_dir), inputs.load_gauge_weather(spark, data_dir)
    )


def demand_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return the demand profiles it writes."""
    features_path = new_temp_path(spark, "features")
    write_features(spark, data_dir, features_path)
    return explore_demand(spark, features_path, new_temp_path(spark, "exploration"))[
        "profiles"
    ]


def demand_hour_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides by hour of day for each day of week, and for weekdays versus weekends."""
    return exploration.demand_by_hour_and_weekday(inputs.load_series(spark, data_dir))


def precipitation_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hexbin counts of hourly precipitation versus demand."""
    hourly_demand = materialize(_load_demand_with_weather(spark, data_dir))
    return exploration.hexagon_density(hourly_demand, "precipitation", LABEL)


def temperature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hexbin counts of hourly temperature versus demand."""
    hourly_demand = materialize(_load_demand_with_weather(spark, data_dir))
    return exploration.hexagon_density(hourly_demand, "temperature_2m", LABEL)


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate demand with temperature and precipitation, overall and per hour of day."""
    return exploration.demand_correlations(_load_demand_with_weather(spark, data_dir))


def holiday_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of each holiday on ridership."""
    return exploration.holiday_ratios(inputs.load_series(spark, data_dir))


def station_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each station's ridership varies with rain and temperature."""
    trips = TRIPS.read(spark, data_dir)
    return exploration.weather_sensitivity_by_station(
        trips, inputs.load_gauge_weather(spark, data_dir)
    )
