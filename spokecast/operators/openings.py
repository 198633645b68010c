"""Impact of station openings: net new rides versus cannibalization of neighbouring stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spokecast.functions import geo
from spokecast.operators.counts import START_DATE, STATION_COLUMNS, STATION_ID, counted
from spokecast.operators.frames import summarize, with_overall
from spokecast.operators.stations import select_top_variants
from spokecast.sources.workspace import materialize

# Sentinel station id for system-wide totals. No valid trip has this id.
_SYSTEM_ID_SQL = "''"


def opening_impact(
    trips: DataFrame, days: int = 91, radius_m: float = 500
) -> DataFrame:
    """Compare rides in the ``days`` before and after each station's opening (first trip) date.

    Neighbours are stations within ``radius_m`` metres that had a trip in the before period. The
    baseline assumes that, without the opening, their rides would have followed the ``growth`` of
    all remaining stations. ``net_rides`` is the rides of the new station and its neighbours minus
    that baseline. Both columns are null if no remaining station had a trip in the before period.

    The after period includes the opening date. A station is included only if it has valid
    coordinates and the data covers both periods.
    """
    variants = materialize(
        summarize(counted(trips), [*STATION_COLUMNS, START_DATE], n="count(*)")
    )
    daily_rides = materialize(
        variants.selectExpr(
            f"explode(array({STATION_ID}, {_SYSTEM_ID_SQL})) AS other", "date", "n"
        )
        .groupBy("other", "date")
        .agg(F.sum("n").alias("rides"))
    )
    stations = select_top_variants(summarize(variants, STATION_COLUMNS, total="sum(n)"))
    has_valid_coords = geo.is_valid_coordinate(
        geo.parse_millidegrees("start_lat"), geo.parse_millidegrees("start_lng")
    )
    point = geo.unit_vector("DOUBLE(start_lat)", "DOUBLE(start_lng)").alias("point")
    locations = materialize(stations.filter(has_valid_coords).select(STATION_ID, point))

    openings = (
        summarize(daily_rides, [f"other AS {STATION_ID}"], date="min(date)")
        .transform(with_overall, daily_rides, first="min(date)", last="max(date)")
        .filter(
            f"datediff(date, first) >= {days} AND datediff(last, date) >= {days - 1}"
        )
        .join(locations, STATION_ID)
    )
    system_pairs = openings.selectExpr(STATION_ID, "date", f"{_SYSTEM_ID_SQL} AS other")
    pairs = materialize(
        _find_stations_within_radius(openings, locations, radius_m).unionByName(
            system_pairs
        )
    )
    is_neighbour = f"other <> {_SYSTEM_ID_SQL} AND before > 0"
    ride_totals = summarize(
        pairs.join(
            _count_rides_before_after(daily_rides, pairs, days), ["other", "date"]
        ),
        [STATION_ID, "date AS opened_on"],
        neighbours=f"count_if({is_neighbour})",
        own_rides=f"sum(IF(other = {STATION_ID}, after, 0))",
        near_before=f"sum(IF({is_neighbour}, before, 0))",
        near_after=f"sum(IF({is_neighbour}, after, 0))",
        all_before=f"sum(IF(other = {_SYSTEM_ID_SQL}, before, 0))",
        all_after=f"sum(IF(other = {_SYSTEM_ID_SQL}, after, 0))",
    )
    growth = "try_divide(all_after - own_rides - near_after, all_before - near_before)"
    return (
        ride_totals.withColumn("growth", expr(growth))
        .withColumn("net_rides", expr("own_rides + near_after - near_before * growth"))
        .drop("all_before", "all_after")
    )


def _find_stations_within_radius(
    openings: DataFrame, locations: DataFrame, radius_m: float
) -> DataFrame:
    """Pair each opening with every station (``other``) within the radius, including itself.

    The spatial join uses a 3D grid with cells twice as wide as the radius, so each opening probes
    at most eight cells. Unlike a latitude/longitude grid, it needs no special handling at the
    poles or the antimeridian.
    """
    chord_radius = geo.chord_length(radius_m)
    axes = ("x", "y", "z")
    candidates = locations.selectExpr(
        f"{STATION_ID} AS other",
        "point AS other_point",
        *(f"floor(point.{axis} / {2 * chord_radius}D) AS {axis}" for axis in axes),
    )
    for axis in axes:
        low, high = (
            f"floor((point.{axis} {sign} {chord_radius}D) / {2 * chord_radius}D)"
            for sign in "-+"
        )
        openings = openings.withColumn(axis, expr(f"explode(sequence({low}, {high}))"))
    squared_distance = " + ".join(
        f"pow(point.{axis} - other_point.{axis}, 2)" for axis in axes
    )
    pairs = openings.join(candidates, list(axes)).filter(
        f"sqrt({squared_distance}) <= {chord_radius}D"
    )
    return pairs.select(STATION_ID, "date", "other")


def _count_rides_before_after(
    daily_rides: DataFrame, pairs: DataFrame, days: int
) -> DataFrame:
    """Sum rides over the ``days`` before and after each ``(other, date)`` key in ``pairs``.

    The ``after`` period includes ``date`` itself.
    """
    lookup_rows = pairs.selectExpr("other", "date", "0L AS rides", "true AS is_asked")
    flagged_rides = summarize(
        daily_rides.unionByName(lookup_rows, allowMissingColumns=True),
        ["other", "date"],
        rides="sum(rides)",
        is_asked="bool_or(is_asked)",
    )
    window_sum_prefix = (
        "sum(rides) OVER (PARTITION BY other ORDER BY unix_date(date) RANGE BETWEEN"
    )
    return flagged_rides.selectExpr(
        "*",
        f"coalesce({window_sum_prefix} {days} PRECEDING AND 1 PRECEDING), 0) AS before",
        f"{window_sum_prefix} CURRENT ROW AND {days - 1} FOLLOWING) AS after",
    ).filter("is_asked")
