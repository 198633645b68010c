"""Aggregations for exploratory charts of demand by time, weather and holiday."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from spokecast.functions.clock import SHORT_MONTHS, SHORT_WEEKDAYS, truncate_to_hour
from spokecast.functions.holidays import US_HOLIDAYS, HolidayRules, holiday_name
from spokecast.functions.stats import correlation
from spokecast.operators.calendar import HOLIDAY_TYPE_INDEX, HOLIDAY_TYPES
from spokecast.operators.counts import STATION_ID, counted
from spokecast.operators.frames import (
    summarize,
    with_column_evaluated_once,
    with_overall,
)
from spokecast.operators.trend import daily_totals
from spokecast.operators.weather import MEASURES
from spokecast.sources.tables import create_dataframe
from spokecast.sources.workspace import broadcast_if_small, materialize

# Years with incomplete data, which would distort monthly and yearly sums.
PARTIAL_YEARS = (2025,)


@dataclass(frozen=True)
class _Profile:
    """A demand breakdown by fixed labels; ``index`` is SQL for a row's zero-based label index."""

    name: str
    index: str
    labels: Sequence[str]
    is_mean: bool = False
    whole_years_only: bool = False
    if_absent: float | None = None


_PROFILES = (
    _Profile("weekday", "dow", SHORT_WEEKDAYS),
    _Profile("weekend", "is_weekend", ("Weekday", "Weekend")),
    _Profile("hour", "hour", [str(hour) for hour in range(24)]),
    _Profile("month", "month - 1", SHORT_MONTHS, whole_years_only=True),
    _Profile("holiday", HOLIDAY_TYPE_INDEX, HOLIDAY_TYPES, is_mean=True),
    _Profile(
        "rush",
        "work_rush",
        ("Not Work Rush", "Work Rush"),
        is_mean=True,
        whole_years_only=True,
        if_absent=0.0,
    ),
)


def is_included_year(year: str, exclude_years: Sequence[int] = PARTIAL_YEARS) -> Column:
    """Return a predicate that is true when ``year`` is not in ``exclude_years``."""
    return ~expr(year).isin(list(exclude_years))


def demand_profiles(
    features: DataFrame, exclude_years: Sequence[int] = PARTIAL_YEARS
) -> DataFrame:
    """Aggregate demand by weekday, weekend, hour, month, holiday type, rush hour and year.

    The result is in long format. Holidays and rush hours cover few hours, so those profiles use
    means; the others use sums. The month, rush and year profiles omit ``exclude_years``.
    """
    flagged = features.withColumn("whole_year", is_included_year("year", exclude_years))
    stack_args = ", ".join(
        f"'{p.name}', IF(whole_year OR NOT {p.whole_years_only}, INT({p.index}) + 1, NULL)"
        for p in _PROFILES
    )
    totals = summarize(
        flagged.selectExpr(
            f"stack({len(_PROFILES)}, {stack_args}) AS (profile, position)",
            "hourly_count",
        ),
        ["profile", "position"],
        rides="sum(hourly_count)",
        hours="count(hourly_count)",
    )
    labels = create_dataframe(
        features.sparkSession,
        [
            (p.name, label, position, p.is_mean, p.if_absent)
            for p in _PROFILES
            for position, label in enumerate(p.labels, start=1)
        ],
        "profile STRING, label STRING, position INT, is_mean BOOLEAN, if_absent DOUBLE",
    )
    value_expr = "coalesce(rides / IF(is_mean, hours, 1), if_absent) AS value"
    labelled = labels.join(totals, ["profile", "position"], "left").selectExpr(
        "profile", "label", "position", value_expr
    )
    yearly_totals = summarize(
        flagged.filter("whole_year"), ["year"], rides="sum(hourly_count)"
    )
    indexed_years = yearly_totals.selectExpr(
        "posexplode(array_sort(collect_list(struct(year, rides))))"
    )
    return labelled.union(
        indexed_years.selectExpr(
            "'year'", "STRING(col.year)", "pos + 1", "DOUBLE(col.rides)"
        )
    )


def demand_by_hour_and_weekday(series: DataFrame) -> DataFrame:
    """Pivot rides by hour and day of week, with weekday and weekend sums; empty cells are null."""
    day_filters = {name: f"dow = {dow}" for dow, name in enumerate(SHORT_WEEKDAYS)}
    day_filters |= {"Weekday": "dow < 5", "Weekend": "dow >= 5"}
    return summarize(
        series.withColumn("dow", expr("weekday(CAST(datetime AS DATE))")),
        ["hour(datetime) AS hour"],
        **{
            name: f"sum(IF({cond}, hourly_count, NULL))"
            for name, cond in day_filters.items()
        },
    )


def hexagon_density(table: DataFrame, x: str, y: str, columns: int = 40) -> DataFrame:
    """Count a materialized DataFrame's rows in hexagonal bins over the range of ``x`` and ``y``.

    The bin centres form two rectangular grids offset by half a step, and each point is assigned
    to the nearer of its two candidate centres. ``cell_x`` and ``cell_y`` are in half steps.
    """
    grid_size = {"x": columns, "y": int(columns / 3**0.5)}
    points = table.selectExpr(f"DOUBLE({x}) AS x", f"DOUBLE({y}) AS y").dropna()
    range_exprs = {}
    for axis in grid_size:
        range_exprs |= {
            f"{axis}_low": f"min({axis})",
            f"{axis}_span": f"max({axis}) - min({axis})",
        }
    # Rounding and the tolerance bin boundary points consistently despite floating-point error.
    u, v = (
        f"round(coalesce(try_divide({axis} - {axis}_low, {axis}_span), 0) * {count}, 9)"
        for axis, count in grid_size.items()
    )
    on_first_grid = "pow(u - rint(u), 2) + 3 * pow(v - rint(v), 2) < pow(u - u2, 2) + 3 * pow(v - v2, 2) - 1e-6"
    binned = (
        with_overall(points, points, **range_exprs)
        .selectExpr(*range_exprs, f"{u} AS u", f"{v} AS v")
        .selectExpr(
            "*", f"least(floor(u), {columns - 1}) + 0.5D AS u2", "floor(v) + 0.5D AS v2"
        )
        .selectExpr(
            *range_exprs,
            f"INT(2 * IF({on_first_grid}, rint(u), u2)) AS cell_x",
            f"INT(2 * IF({on_first_grid}, rint(v), v2)) AS cell_y",
        )
    )
    centres = {
        f"center_{axis}": f"min({axis}_low + cell_{axis} / {2 * count} * {axis}_span)"
        for axis, count in grid_size.items()
    }
    return summarize(binned, ["cell_x", "cell_y"], **centres, hours="count(*)")


def demand_correlations(df: DataFrame) -> DataFrame:
    """Correlate demand with each weather measure, per hour of day and overall (``hour = -1``)."""
    stack_args = ", ".join(f"'{name}', {name}" for name in MEASURES)
    unpivoted = df.selectExpr(
        "hourly_count",
        "explode(array(hour(datetime), -1)) AS hour",
        f"stack({len(MEASURES)}, {stack_args}) AS (measure, value)",
    )
    all_groups = create_dataframe(
        df.sparkSession,
        [(name, hour) for name in MEASURES for hour in range(-1, 24)],
        "measure STRING, hour INT",
    )
    return summarize(
        unpivoted.unionByName(all_groups, allowMissingColumns=True),
        ["measure", "hour"],
        hours="count(value)",
        correlation=correlation("value", "hourly_count"),
    )


def holiday_ratios(series: DataFrame, rules: HolidayRules = US_HOLIDAYS) -> DataFrame:
    """Compare each holiday's mean rides with non-holidays one week before and after."""
    days = with_column_evaluated_once(
        daily_totals(series), "holiday", holiday_name("date", rules)
    )
    # Each non-holiday contributes to the baseline of the dates one week before and after it.
    shift_expr = "explode(IF(holiday IS NULL, array(-7, 7), array(0))) AS shift"
    comparisons = summarize(
        days.selectExpr("*", shift_expr),
        ["date_add(date, shift) AS target"],
        holiday="max(holiday)",
        rides="max(IF(shift = 0, daily_total, NULL))",
        usual="avg(IF(shift = 0, NULL, daily_total))",
    )
    return summarize(
        comparisons.dropna(),
        ["holiday"],
        occurrences="count(*)",
        mean_rides="avg(rides)",
        mean_usual="avg(usual)",
        ratio="avg(rides) / avg(usual)",
    )


def weather_sensitivity_by_station(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute each station's mean temperature and share of rides in rain relative to the system.

    The weather is broadcast when small to avoid shuffling the trips.
    """
    rides = counted(trips).select(
        STATION_ID, truncate_to_hour("started_at").alias("datetime")
    )
    station_stats = materialize(
        summarize(
            rides.join(broadcast_if_small(weather), "datetime", "left"),
            [STATION_ID],
            rides="count(*)",
            known_rides="count(precipitation)",
            wet_rides="count_if(precipitation > 0)",
            mean_temperature="avg(temperature_2m)",
        )
    )
    system_fraction = "try_divide(sum(wet_rides), sum(known_rides))"
    return with_overall(
        station_stats, station_stats, system_fraction=system_fraction
    ).selectExpr(
        STATION_ID,
        "rides",
        "known_rides",
        "wet_rides",
        "try_divide(try_divide(wet_rides, known_rides), system_fraction) AS wet_index",
        "mean_temperature",
    )
