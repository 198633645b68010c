"""Station-level queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokecast.models.clusters import cluster_weekly_profiles
from spokecast.models.exposure import fit_exposure
from spokecast.operators import counts, openings, planning, stations, trend
from spokecast.operators.counts import STATION_ID
from spokecast.plans import inputs
from spokecast.sources.tables import TRIPS


def _load_active_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = TRIPS.read(spark, data_dir)
    return stations.filter_by_stations(trips, stations.get_active_station_ids(trips))


def active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station IDs that appear with coordinates in the latest year's files."""
    return stations.get_active_station_ids(TRIPS.read(spark, data_dir))


def active_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts across all years for active stations."""
    return counts.hourly_counts(_load_active_trips(spark, data_dir), [STATION_ID])


def station_variant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips for each combination of station ID, name and coordinates."""
    return stations.variant_totals(TRIPS.read(spark, data_dir))


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension with one canonical name and location per ID."""
    return stations.build_station_dimension(TRIPS.read(spark, data_dir))


def distinct_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station names used in forecasts and the IDs that share each name."""
    return stations.get_distinct_names(
        stations.build_station_dimension(_load_active_trips(spark, data_dir))
    )


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station ID's name history with validity periods."""
    return stations.build_name_history(TRIPS.read(spark, data_dir))


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link stations across ID and name changes so historical trips can be attributed."""
    return stations.identity_groups(TRIPS.read(spark, data_dir))


def station_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip feed's active stations with one ride count column per weekday-hour."""
    return stations.to_wide_profile(inputs.weeks(spark, data_dir))


def station_peak_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each active station's three busiest weekday-hour slots, for staffing."""
    return planning.peak_slots(inputs.weeks(spark, data_dir))


def station_quiet_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each active station's lowest-demand four-hour window of the week, for maintenance."""
    return planning.find_lowest_demand_windows(inputs.weeks(spark, data_dir))


def station_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-hours with at least 3x the slot's mean departures over the prior four weeks."""
    return planning.detect_demand_spikes(TRIPS.read(spark, data_dir))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of station inactivity while the system was active, and estimate lost rides."""
    return planning.detect_station_outages(TRIPS.read(spark, data_dir))


def station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential growth trend for each station."""
    return trend.fit_growth_trends(TRIPS.read(spark, data_dir), [STATION_ID])


def area_demand_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride and station counts and yearly growth per grid cell, for siting new stations."""
    return planning.area_growth(TRIPS.read(spark, data_dir))


def station_opening_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rides each new station added, net of those diverted from nearby stations."""
    return openings.opening_impact(TRIPS.read(spark, data_dir))


def exposure_adjusted_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute allocation weights adjusted for the months in which each station was open."""
    return fit_exposure(TRIPS.read(spark, data_dir)).weights


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group active stations into four clusters by weekly pattern, such as commuter and leisure."""
    return cluster_weekly_profiles(inputs.weeks(spark, data_dir))
