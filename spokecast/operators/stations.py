"""Station dimension, name history, identity resolution and weekly demand profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lag

from spokecast.functions.clock import HOURS_PER_WEEK, WEEKDAYS, hour_of_week
from spokecast.operators.components import connected_components
from spokecast.operators.counts import (
    IS_VALID_TRIP,
    START_DATE,
    STATION_COLUMNS,
    STATION_ID,
    counted,
)
from spokecast.operators.frames import summarize
from spokecast.sources.workspace import broadcast_if_small, materialize

# SQL predicate for trips recent enough to mark a station as active. Source files are
# named by month; a predicate on ``started_at`` also works.
IS_RECENT = "startswith(source_file, '2025')"

SLOT_COLUMNS = tuple(f"{day}_{hour:02d}" for day in WEEKDAYS for hour in range(24))
PROFILE_COLUMNS = (*STATION_COLUMNS, "total", *SLOT_COLUMNS)

_VARIANT_SORT_KEY = (
    "struct(-rides AS negated, start_station_name, start_lat, start_lng)"
)
_TOP_VARIANT_COLUMNS = (
    "best.start_station_name",
    "best.start_lat",
    "best.start_lng",
    "-best.negated AS total",
)
_RIDES_BY_SLOT = (
    "map_from_entries(collect_list(IF(slot IS NULL, NULL, struct(slot, rides))))"
)
_WEEKLY_PROFILE_EXPR = f"transform(sequence(0, {HOURS_PER_WEEK - 1}), s -> coalesce(by_slot[s], 0L)) AS week"


def is_recent_activity(recent: str = IS_RECENT) -> Column:
    """Return a predicate for recent rows with a station id and coordinates, even invalid trips."""
    return expr(
        f"({recent}) AND start_station_id <> '' AND start_lat <> '' AND start_lng <> ''"
    )


def get_active_station_ids(trips: DataFrame, recent: str = IS_RECENT) -> DataFrame:
    """Return the active station ids, each with its ``recent_rows`` count."""
    return summarize(
        trips.filter(is_recent_activity(recent)), [STATION_ID], recent_rows="count(*)"
    )


def filter_by_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose station id appears in ``stations``."""
    return df.join(
        broadcast_if_small(stations.select(STATION_ID)), STATION_ID, "left_semi"
    )


def with_activity(
    trips: DataFrame, recent: str = IS_RECENT, weight: str = "1"
) -> DataFrame:
    """Add ``rides`` and ``active`` in one scan, dropping rows that contribute to neither."""
    columns = {
        "rides": expr(f"IF({IS_VALID_TRIP}, {weight}, 0)"),
        "active": is_recent_activity(recent),
    }
    return trips.withColumns(columns).filter("rides > 0 OR active")


def variant_totals(trips: DataFrame) -> DataFrame:
    """Count the ``total`` trips per variant: a distinct combination of id, name and coordinates."""
    return summarize(counted(trips), STATION_COLUMNS, total="count(*)")


def build_station_dimension(trips: DataFrame) -> DataFrame:
    """Return one row per station id, with the name and coordinates of its most frequent variant.

    Ties are broken lexicographically by name, then coordinates.
    """
    return select_top_variants(variant_totals(trips))


def select_top_variants(totals: DataFrame) -> DataFrame:
    """Select each station's most frequent variant from the output of :func:`variant_totals`."""
    return summarize(
        totals.withColumnRenamed("total", "rides"),
        [STATION_ID],
        best=f"min({_VARIANT_SORT_KEY})",
        total_all_variants="sum(rides)",
        variants="count(*)",
    ).selectExpr(STATION_ID, *_TOP_VARIANT_COLUMNS, "total_all_variants", "variants")


def get_distinct_names(stations: DataFrame) -> DataFrame:
    """Summarize ids and rides per name in the output of :func:`build_station_dimension`."""
    return summarize(
        stations,
        ["start_station_name AS station_name"],
        ids="count(*)",
        first_id="min(start_station_id)",
        last_id="max(start_station_id)",
        rides="sum(total_all_variants)",
    )


def active_weekly_profiles(
    trips: DataFrame, recent: str = IS_RECENT, weight: str = "1"
) -> DataFrame:
    """Return each active station's top variant and weekly profile (``week``) across all years.

    A single scan aggregates trips by variant and weekday, with hours pivoted into columns. This
    keeps the number of groups per task low, so partial aggregation stays effective even with many
    stations. Two grouping sets then compute the weekday and variant totals without a join.
    """
    activity = with_activity(trips, recent, weight).withColumns(
        {"day": expr("weekday(CAST(started_at AS DATE))"), "hour": F.hour("started_at")}
    )
    hourly_aggs = {
        f"at_{hour}": f"sum(rides) FILTER (WHERE hour = {hour})" for hour in range(24)
    }
    weekday_counts = summarize(
        activity, [*STATION_COLUMNS, "day"], **hourly_aggs, active="bool_or(active)"
    )
    grouped = weekday_counts.groupingSets(
        [[STATION_ID, "day"], STATION_COLUMNS], *STATION_COLUMNS, "day"
    )
    hourly_sums = [f"coalesce(sum({name}), 0L)" for name in hourly_aggs]
    stations = summarize(
        grouped.agg(
            expr(f"array({', '.join(hourly_sums)}) AS by_hour"),
            expr(f"{' + '.join(hourly_sums)} AS rides"),
            expr("bool_or(active) AS active"),
        ),
        [STATION_ID],
        best=f"min(IF(day IS NULL AND rides > 0, {_VARIANT_SORT_KEY}, NULL))",
        by_day="map_from_entries(collect_list(IF(day IS NULL, NULL, struct(day, by_hour))))",
        active="bool_or(active)",
    )
    day_arrays = ", ".join(
        f"coalesce(by_day[{day}], array_repeat(0L, 24))" for day in range(7)
    )
    return stations.filter("active AND best IS NOT NULL").selectExpr(
        STATION_ID, *_TOP_VARIANT_COLUMNS, f"concat({day_arrays}) AS week"
    )


def count_by_slot(trips: DataFrame, recent: str = IS_RECENT) -> DataFrame:
    """Aggregate ``rides`` and ``active`` per station and hour-of-week slot.

    Counts are additive across batches.
    """
    activity = with_activity(trips, recent).withColumn(
        "slot", hour_of_week("started_at")
    )
    return summarize(
        activity, [STATION_ID, "slot"], rides="sum(rides)", active="bool_or(active)"
    )


def weekly_profiles_from_counts(slot_counts: DataFrame) -> DataFrame:
    """Build each active station's ``week`` array from the output of :func:`count_by_slot`."""
    stations = summarize(
        slot_counts,
        [STATION_ID],
        by_slot=_RIDES_BY_SLOT,
        kept="bool_or(active) AND sum(rides) > 0",
    )
    return stations.filter("kept").selectExpr(STATION_ID, _WEEKLY_PROFILE_EXPR)


def to_wide_profile(weekly_profiles: DataFrame) -> DataFrame:
    """Expand the ``week`` array into one column per hour, from ``Monday_00`` to ``Sunday_23``."""
    slot_fields = ", ".join(
        f"week[{slot}] AS {name}" for slot, name in enumerate(SLOT_COLUMNS)
    )
    return weekly_profiles.selectExpr(
        *STATION_COLUMNS, "total", f"struct({slot_fields}) AS slots"
    ).select(*STATION_COLUMNS, "total", "slots.*")


def from_wide_profile(profile: DataFrame) -> DataFrame:
    """Invert :func:`to_wide_profile`, treating null values as zero rides."""
    week_expr = f"transform(array({', '.join(SLOT_COLUMNS)}), n -> coalesce(CAST(n AS BIGINT), 0L))"
    passthrough_columns = [
        f"`{name}`" for name in profile.columns if name not in SLOT_COLUMNS
    ]
    return profile.selectExpr(*passthrough_columns, f"{week_expr} AS week")


def build_name_history(trips: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history per station id, using each day's most frequent name.

    Window functions run over one row per station and date, regardless of trip volume.
    """
    name_counts = summarize(
        counted(trips),
        [STATION_ID, START_DATE, "start_station_name AS name"],
        rides="count(*)",
    )
    daily_names = summarize(
        name_counts,
        [STATION_ID, "date"],
        name="min(struct(-rides, name)).name",
        rides="sum(rides)",
    )
    date_window = Window.partitionBy(STATION_ID).orderBy("date")
    numbered = daily_names.withColumn(
        "previous", lag("name").over(date_window)
    ).withColumn("period", expr("count_if(name <> previous)").over(date_window))
    periods = summarize(
        numbered,
        [STATION_ID, "period", "name"],
        valid_from="min(date)",
        rides="sum(rides)",
    )
    return periods.selectExpr(
        STATION_ID,
        "valid_from",
        "lead(valid_from) OVER (PARTITION BY start_station_id ORDER BY valid_from) AS valid_to",
        "name AS start_station_name",
        "rides",
    )


def identity_groups(trips: DataFrame, recent: str = IS_RECENT) -> DataFrame:
    """Group station ids into connected components by shared name, keyed by their smallest id.

    Each id is linked only to the smallest id with the same name, so the edge count is linear
    rather than quadratic in the number of ids per name.
    """
    station_names = materialize(
        summarize(
            with_activity(trips, recent),
            [STATION_ID, "start_station_name"],
            rides="sum(rides)",
            active="bool_or(active)",
        )
    )
    names_with_rides = station_names.filter("rides > 0")
    min_ids = summarize(
        names_with_rides, ["start_station_name"], anchor="min(start_station_id)"
    )
    components = connected_components(
        names_with_rides.join(min_ids, "start_station_name"), STATION_ID, "anchor"
    )
    members = materialize(
        summarize(
            station_names, [STATION_ID], rides="sum(rides)", active="bool_or(active)"
        )
        .filter("rides > 0")
        .join(components.withColumnRenamed("node", STATION_ID), STATION_ID, "left")
        .withColumn("group_id", coalesce("root", STATION_ID))
    )
    group_aggs = {
        "group_size": "count(*)",
        "group_rides": "sum(rides)",
        "group_active": "count_if(active) > 0",
    }
    groups = summarize(members, ["group_id"], **group_aggs)
    return members.join(groups, "group_id").select(STATION_ID, "group_id", *group_aggs)


def merged_weekly_profiles(trips: DataFrame, recent: str = IS_RECENT) -> DataFrame:
    """Build weekly profiles for active stations, merging retired ids into their successors.

    The successor is the id with the highest ``recent_rows`` count in the same identity group.
    """
    members = materialize(
        identity_groups(trips, recent).join(
            get_active_station_ids(trips, recent), STATION_ID, "left"
        )
    )
    successors = summarize(
        members.filter("recent_rows > 0"),
        ["group_id"],
        heir=f"min(struct(-recent_rows, {STATION_ID})).{STATION_ID}",
    )
    id_mapping = members.join(successors, "group_id").selectExpr(
        STATION_ID, f"IF(recent_rows > 0, {STATION_ID}, heir) AS owner"
    )
    merged_counts = summarize(
        count_by_slot(trips, recent).join(id_mapping, STATION_ID),
        [f"owner AS {STATION_ID}", "slot"],
        rides="sum(rides)",
        active="bool_or(active)",
    )
    return weekly_profiles_from_counts(merged_counts)
