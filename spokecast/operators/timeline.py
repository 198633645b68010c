"""Running sums and gap filling for hourly series, without a single-partition window.

Windows are partitioned by calendar year, and per-year aggregates carry values across partitions.
Inputs must have one row per ``datetime``. They are read twice, so pass a materialized DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokecast.functions.clock import from_epoch_hour, to_epoch_hour
from spokecast.operators.frames import spread, summarize, with_overall

_YEAR_WINDOW = "OVER (PARTITION BY year(datetime) ORDER BY datetime)"
_HOURS_PER_CHUNK = 8760


def with_running_sums(series: DataFrame, **exprs: str) -> DataFrame:
    """Add an inclusive running sum, ordered by ``datetime``, for each named integer expression."""
    yearly_totals = summarize(
        series,
        ["year(datetime) AS year"],
        **{name: f"sum({expr})" for name, expr in exprs.items()},
    )
    year_to_date_sums = {
        name: F.expr(f"sum({expr}) {_YEAR_WINDOW}") for name, expr in exprs.items()
    }
    prior_years = "filter(year_sums, y -> y.year < year(datetime))"
    running_sums = {
        name: F.expr(f"aggregate({prior_years}, {name}, (s, y) -> s + y.{name})")
        for name in exprs
    }
    return (
        series.withColumns(year_to_date_sums)
        .transform(with_overall, yearly_totals, year_sums="collect_list(struct(*))")
        .withColumns(running_sums)
        .drop("year_sums")
    )


def find_gaps(series: DataFrame) -> DataFrame:
    """Return the gaps in a series as inclusive epoch-hour ranges ``first_no, last_no``."""
    year_starts = summarize(series, ["year(datetime) AS year"], opening="min(datetime)")
    next_year_start = "array_min(filter(openings, opening -> opening > datetime))"
    return (
        series.selectExpr("datetime", f"lead(datetime) {_YEAR_WINDOW} AS following")
        .transform(with_overall, year_starts, openings="collect_list(opening)")
        .withColumn("following", F.expr(f"coalesce(following, {next_year_start})"))
        .select(to_epoch_hour("datetime") + 1, to_epoch_hour("following") - 1)
        .toDF("first_no", "last_no")
        .filter("first_no <= last_no")
    )


def explode_hour_ranges(ranges: DataFrame) -> DataFrame:
    """Explode ranges into one row per ``datetime``, splitting long ranges across tasks."""
    chunks = ranges.withColumn(
        "chunk", F.expr(f"explode(sequence(first_no, last_no, {_HOURS_PER_CHUNK}))")
    )
    epoch_hours = (
        f"explode(sequence(chunk, least(chunk + {_HOURS_PER_CHUNK - 1}, last_no)))"
    )
    return (
        spread(chunks, "chunk")
        .withColumn("hour_no", F.expr(epoch_hours))
        .withColumn("datetime", from_epoch_hour("hour_no"))
        .drop("chunk", "hour_no")
    )


def fill_missing_hours(series: DataFrame) -> DataFrame:
    """Zero-fill missing hours. ``idle_hours`` is the gap length, or 0 for existing rows."""
    missing_hours = explode_hour_ranges(find_gaps(series)).selectExpr(
        "datetime", "0L AS hourly_count", "last_no - first_no + 1 AS idle_hours"
    )
    return series.selectExpr(
        "datetime", "hourly_count", "0L AS idle_hours"
    ).unionByName(missing_hours)
