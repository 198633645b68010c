"""Calendar and holiday features for hourly DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, floor

from spokecast.functions.clock import to_epoch_hour
from spokecast.functions.holidays import US_HOLIDAYS, HolidayRules, holiday_name
from spokecast.functions.literals import sql_string_array
from spokecast.operators.frames import summarize, with_column_evaluated_once

# Commuting hours, Monday to Friday.
RUSH_HOURS = (7, 8, 9, 16, 17)

CALENDAR_COLUMNS = (
    "hour",
    "dow",
    "month",
    "year",
    "day_index",
    "is_weekend",
    "work_rush",
)
CYCLIC_COLUMNS = (
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
)
HOLIDAY_COLUMNS = ("is_holiday", "is_near_holiday", "holiday_code")
HOLIDAY_TYPES = ("Holiday", "Near Holiday", "Non-Holiday")
HOLIDAY_TYPE_INDEX = (
    "CASE WHEN is_holiday = 1 THEN 0 WHEN is_near_holiday = 1 THEN 1 ELSE 2 END"
)

_TRIG_FUNCTIONS = ("sin", "cos")
_ANGLES = {
    "hour": "2 * pi() * hour / 24",
    "dow": "2 * pi() * dow / 7",
    "month": "2 * pi() * (month - 1) / 12",
}


def with_calendar(df: DataFrame, rush_hours: Sequence[int] = RUSH_HOURS) -> DataFrame:
    """Add the components of ``datetime``, weekend and rush-hour flags, and cyclic encodings."""
    is_rush_hour = " OR ".join(f"hour = {hour}" for hour in rush_hours) or "false"
    cyclic_exprs = [
        f"{fn}({angle}) AS {part}_{fn}"
        for part, angle in _ANGLES.items()
        for fn in _TRIG_FUNCTIONS
    ]
    return df.selectExpr(
        "*",
        "CAST(datetime AS DATE) AS date",
        "hour(datetime) AS hour",
        "weekday(CAST(datetime AS DATE)) AS dow",
        "month(datetime) AS month",
        "year(datetime) AS year",
    ).selectExpr(
        "*",
        "INT(dow >= 5) AS is_weekend",
        f"INT(dow < 5 AND ({is_rush_hour})) AS work_rush",
        *cyclic_exprs,
    )


def with_holiday_flag(df: DataFrame, rules: HolidayRules = US_HOLIDAYS) -> DataFrame:
    """Add ``is_holiday``, the only holiday column that depends on ``date`` alone."""
    # A non-nullable input avoids null checks, keeping the generated code small enough to JIT.
    non_null_df = df.withColumn("day", expr("coalesce(date, DATE '1970-01-01')"))
    is_holiday = expr("date IS NOT NULL") & holiday_name("day", rules).isNotNull()
    return non_null_df.withColumn("is_holiday", is_holiday.cast("int")).drop("day")


def holiday_dates(
    df: DataFrame, rules: HolidayRules = US_HOLIDAYS, pad_years: int = 0
) -> DataFrame:
    """Return ``date, holiday`` for each full year within ``pad_years`` of any ``datetime``."""
    year_exprs = ", ".join(
        f"year + {offset}" for offset in range(-pad_years, pad_years + 1)
    )
    years = df.selectExpr("year(datetime) AS year").selectExpr(
        f"explode(array({year_exprs})) AS year"
    )
    dates = years.distinct().selectExpr(
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS date"
    )
    return with_column_evaluated_once(
        dates, "holiday", holiday_name("date", rules)
    ).dropna()


@dataclass(frozen=True)
class Calendar:
    """Calendar state fitted on a series, used to encode later data consistently.

    ``origin_hour`` and ``last_hour`` are epoch hours. A holiday's code is its index in
    ``holidays``.
    """

    origin_hour: int
    last_hour: int
    years: Sequence[int]
    holidays: Sequence[str]
    rules: HolidayRules
    rush_hours: Sequence[int]

    @classmethod
    def fit(
        cls,
        series: DataFrame,
        rules: HolidayRules = US_HOLIDAYS,
        rush_hours: Sequence[int] = RUSH_HOURS,
    ) -> Calendar:
        """Collect the time range, years and holidays of a series in a single aggregation."""
        summary = summarize(
            series.withColumns(
                {
                    "hour_no": to_epoch_hour("datetime"),
                    "date": expr("CAST(datetime AS DATE)"),
                }
            ).withColumn("holiday", holiday_name("date", rules)),
            [],
            origin_hour="coalesce(min(hour_no), 0)",
            last_hour="coalesce(max(hour_no), 0)",
            years="array_sort(collect_set(year(date)))",
            holidays="array_sort(collect_set(holiday))",
        )
        return cls(
            **summary.first().asDict(), rules=dict(rules), rush_hours=list(rush_hours)
        )

    def day_index(self, timestamp: str) -> Column:
        """Count whole 24-hour periods since the origin, incrementing at its hour of day."""
        return floor((to_epoch_hour(timestamp) - self.origin_hour) / 24).cast("int")

    def apply(self, df: DataFrame) -> DataFrame:
        """Add calendar, cyclic and holiday columns to a materialized input with ``datetime``."""
        code_expr = f"INT(coalesce(array_position({sql_string_array(self.holidays)}, holiday), 0)) - 1"
        return (
            with_calendar(df, self.rush_hours)
            .withColumn("day_index", self.day_index("datetime"))
            .join(self._dates_near_holidays(df), "date", "left")
            .selectExpr(
                "*",
                "INT(holiday IS NOT NULL) AS is_holiday",
                "INT(holidays_near IS NOT NULL) AS is_near_holiday",
                f"{code_expr} AS holiday_code",
            )
            .drop("holiday", "holidays_near")
        )

    def _dates_near_holidays(self, df: DataFrame) -> DataFrame:
        """Return one row per date within a day of a holiday, making a range join an equi-join.

        Within the fitted range, an adjacent date is included only if the holiday's year was fitted.
        """
        fitted_years = f"CAST(array({', '.join(map(str, self.years))}) AS ARRAY<INT>)"
        fitted_range = f"{self.origin_hour // 24} AND {self.last_hour // 24}"
        is_included = (
            f"shift = 0 OR array_contains({fitted_years}, year(date))"
            f" OR unix_date(date) + shift NOT BETWEEN {fitted_range}"
        )
        holidays = holiday_dates(df, self.rules, pad_years=1)
        return summarize(
            holidays.selectExpr("*", "explode(array(-1, 0, 1)) AS shift").filter(
                is_included
            ),
            ["date_add(date, shift) AS date"],
            holiday="max(IF(shift = 0, holiday, NULL))",
            holidays_near="count(*)",
        )
