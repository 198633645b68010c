"""Build the training table: hourly demand with calendar, holiday, weather and trend features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from spokecast.functions.clock import timestamp_at_hour
from spokecast.functions.holidays import US_HOLIDAYS, HolidayRules
from spokecast.functions.literals import sql_double
from spokecast.operators import trend
from spokecast.operators.calendar import (
    CALENDAR_COLUMNS,
    CYCLIC_COLUMNS,
    HOLIDAY_COLUMNS,
    Calendar,
    with_calendar,
    with_holiday_flag,
)
from spokecast.operators.weather import MEASURES
from spokecast.sources.workspace import broadcast_if_small

LABEL = "hourly_count"
_WEATHER_ALIASES = {
    "temperature_in_celsius": "temperature_2m",
    "precipitation_in_mm": "precipitation",
}
WEATHER_COLUMNS = (*MEASURES, *_WEATHER_ALIASES)
FEATURE_COLUMNS = (
    "datetime",
    "hour",
    LABEL,
    *CALENDAR_COLUMNS[1:],
    *CYCLIC_COLUMNS,
    "date",
    *HOLIDAY_COLUMNS,
    *WEATHER_COLUMNS,
    "trend",
)
MODEL_INPUTS = tuple(
    c for c in FEATURE_COLUMNS if c not in (LABEL, "datetime", "date", "year")
)


def with_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join the weather measures on ``datetime``, which must be unique in ``weather``."""
    return df.join(weather.select("datetime", *MEASURES), "datetime", "left")


@dataclass(frozen=True)
class FeatureState:
    """State fitted on demand data, used to build features from just a timestamp and weather.

    ``days`` holds ``date, day_index, daily_total, trend`` for the observed dates.
    """

    calendar: Calendar
    intercept: float
    slope: float
    days: DataFrame

    @classmethod
    def fit(cls, series: DataFrame, calendar: Calendar | None = None) -> FeatureState:
        """Fit the calendar and the trend to a materialized series."""
        calendar = calendar or Calendar.fit(series)
        days = _indexed_daily_totals(series, calendar)
        coeffs = trend.fit_log_linear_trend(days)
        return cls(
            calendar, *coeffs, days.withColumn("trend", _trend_at("day_index", *coeffs))
        )

    def daily_trend(self) -> DataFrame:
        """Return each observed date's total with the trend coefficients and fitted value."""
        coeff_exprs = (
            f"{sql_double(self.intercept)} AS intercept",
            f"{sql_double(self.slope)} AS slope",
        )
        return self.days.selectExpr(
            "date", "day_index", "daily_total", *coeff_exprs, "trend"
        )

    def observing(self, series: DataFrame) -> FeatureState:
        """Return a copy with the same trend evaluated at each date's first hour in ``series``."""
        trend_col = _trend_at("day_index", self.intercept, self.slope)
        return replace(
            self,
            days=_indexed_daily_totals(series, self.calendar).withColumn(
                "trend", trend_col
            ),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the remaining model inputs to a DataFrame with ``datetime`` and weather measures.

        For unobserved dates, the trend is evaluated at midnight.
        """
        midnight_trend = _trend_at("midnight_index", self.intercept, self.slope)
        return (
            self.calendar.apply(df)
            .selectExpr(
                "*",
                *(f"{measure} AS {name}" for name, measure in _WEATHER_ALIASES.items()),
            )
            .join(self.days.select("date", "trend"), "date", "left")
            .withColumn(
                "midnight_index", self.calendar.day_index("CAST(date AS TIMESTAMP_NTZ)")
            )
            .withColumn("trend", coalesce("trend", midnight_trend))
            .drop("midnight_index")
        )


def _indexed_daily_totals(series: DataFrame, calendar: Calendar) -> DataFrame:
    day_index = calendar.day_index("first_hour").alias("day_index")
    return trend.daily_totals(series).select("date", day_index, "daily_total")


def _trend_at(day_index: str, intercept: float, slope: float) -> Column:
    return expr(f"exp({sql_double(intercept)} + {sql_double(slope)} * {day_index})")


def feature_table(
    series: DataFrame, weather: DataFrame, state: FeatureState | None = None
) -> DataFrame:
    """Build the :data:`FEATURE_COLUMNS` for a materialized series, one row per hour."""
    state = state or FeatureState.fit(series)
    return state.apply(with_weather(series, weather)).select(*FEATURE_COLUMNS)


def series_features(
    counts: DataFrame,
    weather: DataFrame,
    keys: Sequence[str],
    rules: HolidayRules = US_HOLIDAYS,
) -> DataFrame:
    """Build hourly features for multiple series, each with its own origin, daily totals and trend.

    ``counts`` has the ``keys`` that identify a series, ``datetime`` and ``hourly_count``. Rows
    in the same hour are summed, so the input does not need to be pre-aggregated.
    """
    hourly_df = (
        with_holiday_flag(trend.daily_trends_by_series(counts, keys), rules)
        .selectExpr("*", f"posexplode(by_hour) AS (hour, {LABEL})")
        .filter(f"{LABEL} IS NOT NULL")
        .withColumn("datetime", timestamp_at_hour("date", "hour"))
        .withColumn(
            "day_index", expr("INT((unix_date(date) * 24L + hour - origin) DIV 24)")
        )
        .drop("date", "hour")
    )
    series_cols = ("datetime", LABEL, "daily_total", "day_index", "trend")
    features = with_calendar(with_weather(hourly_df, broadcast_if_small(weather)))
    return features.select(*keys, *series_cols, "work_rush", "is_holiday", *MEASURES)
