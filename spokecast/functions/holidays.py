"""Holiday rules as SQL date predicates, and an expression that maps dates to holiday names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from spokecast.functions.literals import sql_string

MONDAY, THURSDAY, SUNDAY = 0, 3, 6

# Maps holiday names to SQL predicate templates, where ``{date}`` is the date to check.
HolidayRules = Mapping[str, str]


def fixed_date(month: int, day: int) -> str:
    """Build a rule that matches the same month and day every year."""
    return f"month({{date}}) = {month} AND day({{date}}) = {day}"


def periodic(month: int, day: int, first_year: int, every: int) -> str:
    """Build a rule that matches a fixed date at ``every``-year intervals from ``first_year``."""
    elapsed = f"(year({{date}}) - {first_year})"
    return f"{fixed_date(month, day)} AND {elapsed} >= 0 AND {elapsed} % {every} = 0"


def nth_weekday(month: int, weekday: int, nth: int) -> str:
    """Build a rule that matches the nth occurrence of a weekday in a month."""
    in_week = f"(day({{date}}) + 6) DIV 7 = {nth}"
    return f"month({{date}}) = {month} AND weekday({{date}}) = {weekday} AND {in_week}"


def last_weekday(month: int, weekday: int) -> str:
    """Build a rule that matches the last occurrence of a weekday in a month."""
    in_week = "datediff(last_day({date}), {date}) < 7"
    return f"month({{date}}) = {month} AND weekday({{date}}) = {weekday} AND {in_week}"


def easter_sunday() -> str:
    """Build a rule that matches the Sunday after the Paschal full moon.

    Uses Lichtenberg's form (1997) of Gauss's Easter algorithm.
    """
    century = "(year({date}) DIV 100)"
    cycle = "(year({date}) % 19)"
    seed = f"pmod(19 * {cycle} + 15 + (3 * {century} + 3) DIV 4 - (8 * {century} + 13) DIV 25, 30)"
    full_moon = f"({seed} - ({seed} + {cycle} DIV 11) DIV 29)"
    days_since_equinox = "datediff({date}, make_date(year({date}), 3, 21))"
    return f"weekday({{date}}) = {SUNDAY} AND {days_since_equinox} - {full_moon} BETWEEN 1 AND 7"


# US holidays that affect ridership. Weekend holidays are not shifted to an observed weekday.
# When two fall on the same date, the one listed first takes precedence.
US_HOLIDAYS: HolidayRules = {
    "New Year's Day": fixed_date(1, 1),
    "Juneteenth": fixed_date(6, 19),
    "Independence Day": fixed_date(7, 4),
    "Veterans Day": fixed_date(11, 11),
    "Christmas Day": fixed_date(12, 25),
    "Inauguration Day": periodic(1, 20, first_year=2017, every=4),
    "Martin Luther King Jr. Day": nth_weekday(1, MONDAY, 3),
    "Washington's Birthday": nth_weekday(2, MONDAY, 3),
    "Memorial Day": last_weekday(5, MONDAY),
    "Labor Day": nth_weekday(9, MONDAY, 1),
    "Columbus Day": nth_weekday(10, MONDAY, 2),
    "Thanksgiving Day": nth_weekday(11, THURSDAY, 4),
    "Easter": easter_sunday(),
    "Halloween": fixed_date(10, 31),
}


def holiday_name(date: str, rules: HolidayRules = US_HOLIDAYS) -> Column:
    """Return the name of the first holiday that matches a date, or null if none does."""
    branches = " ".join(
        f"WHEN {rule.format(date=date)} THEN {sql_string(name)}"
        for name, rule in rules.items()
    )
    return expr(f"CASE {branches} END" if rules else "CAST(NULL AS STRING)")
