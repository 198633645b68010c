"""Exponential growth trends, fitted by least-squares regression on log daily totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokecast.functions.stats import log_total
from spokecast.operators.counts import counted
from spokecast.operators.frames import summarize


def linear_fit_aggregates(x: str, y: str, window: str = "") -> dict[str, str]:
    """Return SQL aggregates to fit ``mean_y + slope * (x - mean_x)``; constant x gives slope 0."""
    return {
        "slope": f"coalesce(regr_slope({y}, {x}) {window}, 0D)",
        "mean_x": f"avg({x}) {window}",
        "mean_y": f"avg({y}) {window}",
    }


def daily_totals(series: DataFrame) -> DataFrame:
    """Return the ``daily_total`` and earliest timestamp (``first_hour``) for each ``date``."""
    return summarize(
        series,
        ["CAST(datetime AS DATE) AS date"],
        daily_total="sum(hourly_count)",
        first_hour="min(datetime)",
    )


def with_daily_total(series: DataFrame) -> DataFrame:
    """Add ``date`` and that date's ``daily_total`` to each hourly row."""
    with_date = series.selectExpr("*", "CAST(datetime AS DATE) AS date")
    return with_date.selectExpr(
        "*", "sum(hourly_count) OVER (PARTITION BY date) AS daily_total"
    )


def fit_log_linear_trend(daily_counts: DataFrame) -> tuple[float, float]:
    """Regress ln(``daily_total``) on ``day_index`` and return ``(intercept, slope)``.

    Both are 0 if the input is empty.
    """
    points = daily_counts.withColumn("y", log_total("daily_total"))
    fit = summarize(points, [], **linear_fit_aggregates("day_index", "y"))
    return tuple(
        fit.selectExpr("coalesce(mean_y - slope * mean_x, 0D)", "slope").first()
    )


def daily_trends_by_series(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``daily_total``, ``trend`` and the 24 ``by_hour`` counts per series and ``date``.

    ``keys`` identify a series, and ``origin`` is its first epoch hour. ``counts`` may have multiple
    rows per hour. Window functions run over one row per series and date, regardless of volume.
    """
    if not keys:
        raise ValueError(
            "Name the columns that identify a series; FeatureState fits a single one"
        )
    hourly_sums = ", ".join(
        f"sum(IF(hour = {hour}, hourly_count, NULL))" for hour in range(24)
    )
    daily_counts = summarize(
        counts.selectExpr(
            "*", "CAST(datetime AS DATE) AS date", "hour(datetime) AS hour"
        ),
        [*keys, "date"],
        by_hour=f"array({hourly_sums})",
        daily_total="sum(hourly_count)",
        opening="unix_date(date) * 24L + min(hour)",
    )
    series_window = f"OVER (PARTITION BY {', '.join(keys)})"
    fit_aggs = linear_fit_aggregates("x", "y", series_window)
    return (
        daily_counts.withColumn("origin", F.expr(f"min(opening) {series_window}"))
        .withColumns(
            {"x": F.expr("(opening - origin) DIV 24"), "y": log_total("daily_total")}
        )
        .selectExpr("*", *(f"{expr} AS {name}" for name, expr in fit_aggs.items()))
        .withColumn("trend", F.expr("exp(mean_y + slope * (x - mean_x))"))
        .select(*keys, "date", "by_hour", "daily_total", "origin", "trend")
    )


def fit_growth_trends(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a log-linear trend per ``keys`` group, against calendar days since its first date."""
    daily_rides = summarize(
        counted(trips),
        [*keys, "unix_date(CAST(started_at AS DATE)) AS x"],
        rides="count(*)",
    )
    fits = summarize(
        daily_rides.withColumn("y", log_total("rides")),
        keys,
        first_x="min(x)",
        last_x="max(x)",
        days="count(*)",
        **linear_fit_aggregates("x", "y"),
    )
    return fits.selectExpr(
        *keys,
        "date_from_unix_date(first_x) AS first_date",
        "days",
        "mean_y + slope * (first_x - mean_x) AS intercept",
        "slope",
        "exp(mean_y + slope * (last_x - mean_x)) AS last_trend",
    )
