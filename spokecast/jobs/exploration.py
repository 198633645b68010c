"""Build the tables for the demand charts from the training table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokecast.jobs.features import load_features
from spokecast.operators import exploration
from spokecast.operators.features import LABEL, FeatureState
from spokecast.sources.tables import write_tables

PREVIEW_ROWS = 5


def explore_demand(
    spark: SparkSession,
    features_path: str,
    output_dir: str,
    exclude_years: Sequence[int] = exploration.PARTIAL_YEARS,
) -> dict[str, DataFrame]:
    """Write each exploration table to a subdirectory named after it, and return them by name."""
    features = load_features(spark, features_path)
    density = exploration.hexagon_density
    tables = {
        "preview": features.orderBy("datetime").limit(PREVIEW_ROWS),
        "profiles": exploration.demand_profiles(features, exclude_years),
        "demand_hour_by_day": exploration.demand_by_hour_and_weekday(features),
        "precipitation_density": density(features, "precipitation_in_mm", LABEL),
        "temperature_density": density(features, "temperature_in_celsius", LABEL),
        "daily_vs_trend": FeatureState.fit(features).daily_trend(),
    }
    return write_tables(spark, tables, output_dir)
