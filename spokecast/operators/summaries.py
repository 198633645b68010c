"""Distinct counts, quantiles and heavy hitters computed from compact trip aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokecast.operators.counts import STATION_ID, counted, hourly_counts
from spokecast.operators.frames import summarize


def monthly_sketches(trips: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Compute monthly trip counts and HyperLogLog sketches of station ids and ride ids.

    By default a sketch takes about 8 kB and has a standard error of 0.8%.
    """
    return summarize(
        counted(trips),
        ["trunc(CAST(started_at AS DATE), 'month') AS month"],
        counted_trips="count(*)",
        station_sketch=f"hll_sketch_agg({STATION_ID}, {log2_buckets})",
        ride_sketch=f"hll_sketch_agg(ride_id, {log2_buckets})",
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge :func:`monthly_sketches` into monthly, yearly and overall (``all``) estimates."""
    year = "format_string('%04d', year(month))"
    month = "format_string('%04d-%02d', year(month), month(month))"
    return summarize(
        sketches.selectExpr("*", f"explode(array({month}, {year}, 'all')) AS period"),
        ["period"],
        counted_trips="sum(counted_trips)",
        stations="hll_sketch_estimate(hll_union_agg(station_sketch))",
        rides="hll_sketch_estimate(hll_union_agg(ride_sketch))",
    )


def departure_quantiles(trips: DataFrame) -> DataFrame:
    """Compute each station's p50, p90, p99 and peak hourly departures, excluding empty hours.

    Hourly counts have low cardinality, so their histogram is smaller than a quantile sketch
    and gives exact results.
    """
    histogram = summarize(
        hourly_counts(trips, [STATION_ID]),
        [STATION_ID, "hourly_count"],
        hours="count(*)",
    )
    cumulative = histogram.selectExpr(
        "*",
        f"sum(hours) OVER (PARTITION BY {STATION_ID} ORDER BY hourly_count) AS at_or_below",
        f"sum(hours) OVER (PARTITION BY {STATION_ID}) AS all_hours",
    )
    percentile_aggs = {
        f"p{percent}": f"min(IF(100 * at_or_below >= {percent} * all_hours, hourly_count, NULL))"
        for percent in (50, 90, 99)
    }
    return summarize(
        cumulative,
        [STATION_ID],
        hours="sum(hours)",
        peak="max(hourly_count)",
        **percentile_aggs,
    )


def busiest_stations(trips: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the stations that account for at least ``min_percent`` of a year's rides.

    Partial aggregation holds only one count per station and year in each task, so exact counting
    is as cheap as a frequent-items sketch.
    """
    station_totals = summarize(
        counted(trips), ["year(started_at) AS year", STATION_ID], rides="count(*)"
    )
    yearly_totals = summarize(station_totals, ["year"], year_rides="sum(rides)")
    return (
        station_totals.join(yearly_totals, "year")
        .filter(f"100 * rides >= {min_percent} * year_rides")
        .select("year", STATION_ID, "year_rides", "rides")
    )
