"""Hourly trip counts. All counts use map-side partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from spokecast.functions.clock import timestamp_at_hour, weekday_name
from spokecast.operators.frames import summarize

STATION_ID = "start_station_id"
STATION_COLUMNS = (STATION_ID, "start_station_name", "start_lat", "start_lng")
START_DATE = "CAST(started_at AS DATE) AS date"
DATE_AND_HOUR = (START_DATE, "hour(started_at) AS hour")

IS_VALID_TRIP = " AND ".join(
    ["started_at IS NOT NULL", *(f"{c} <> ''" for c in STATION_COLUMNS)]
)
IS_LATE = "received_at > started_at + INTERVAL 24 HOURS"

_DROP_REASONS = {
    "no_time": "started_at IS NULL",
    "no_station": "(start_station_id <> '' AND start_station_name <> '') IS NOT TRUE",
    "no_coordinates": "(start_lat <> '' AND start_lng <> '') IS NOT TRUE",
}


def counted(trips: DataFrame) -> DataFrame:
    """Filter to trips with a start time and four non-empty station fields, keeping duplicates."""
    return trips.filter(IS_VALID_TRIP)


def drop_reason() -> Column:
    """Return the reason a trip is excluded from the counts, or null if it is valid."""
    branches = " ".join(
        f"WHEN {cond} THEN '{name}'" for name, cond in _DROP_REASONS.items()
    )
    return expr(f"CASE {branches} END")


def hourly_counts(
    trips: DataFrame, keys: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute ``hourly_count`` per ``keys``, ``date`` and ``hour``.

    For pre-aggregated input, ``weight`` is the SQL expression for the number of trips in a row.
    """
    return summarize(
        counted(trips), [*keys, *DATE_AND_HOUR], hourly_count=f"sum({weight})"
    )


def to_series(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Convert counts by ``date`` and ``hour`` to a time series keyed by ``datetime``."""
    return counts.select(
        *keys,
        timestamp_at_hour("CAST(date AS DATE)", "CAST(hour AS INT)").alias("datetime"),
        expr("CAST(hourly_count AS BIGINT) AS hourly_count"),
    )


def demand_series(trips: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build the system-wide hourly demand series, or one series per value of ``keys``."""
    return to_series(hourly_counts(trips, keys), keys)


def variant_hourly_counts(trips: DataFrame) -> DataFrame:
    """Count trips per hour and distinct combination of raw station id, name and coordinates."""
    return hourly_counts(trips, STATION_COLUMNS).select(
        "date",
        "hour",
        *STATION_COLUMNS,
        weekday_name("weekday(date)").alias("weekday"),
        expr("year(date) AS year"),
        "hourly_count",
    )


def source_file_quality_report(trips: DataFrame) -> DataFrame:
    """Count invalid, duplicate and late-arriving (over 24 hours) rows per source file.

    Distinct rides are counted exactly, using one bitmap per 64 consecutive ids. Feeds assign
    ride ids sequentially, so this shuffles far fewer rows than ``count(DISTINCT)``.
    """
    count_exprs = {
        "row_count": "count(*)",
        **{name: f"count_if(reason = '{name}')" for name in _DROP_REASONS},
        "counted": "count_if(reason IS NULL)",
    }
    bitmap_buckets = summarize(
        trips.withColumn("reason", drop_reason()),
        ["source_file", "shiftright(ride_id, 6) AS word"],
        **count_exprs,
        seen="bit_or(shiftleft(1L, INT(ride_id & 63)))",
        late=f"count_if({IS_LATE})",
    )
    return summarize(
        bitmap_buckets,
        ["source_file"],
        **{name: f"sum({name})" for name in count_exprs},
        repeats="sum(row_count - bit_count(seen))",
        late="sum(late)",
    )
