"""Allocate system-wide forecasts to stations by their share of each hour of the week (slot).

*Totals* have one row per ``datetime`` with its ``total_pred``. *Shares* have 168 rows per
station, so joining the two on the hour of the week yields one row per station and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from spokecast.functions.clock import WEEKDAYS, label_at, hour_of_week, weekday_name
from spokecast.functions.literals import sql_string, sql_string_array
from spokecast.functions.stats import previous_year_value, is_finite
from spokecast.operators.counts import STATION_ID, counted
from spokecast.operators.frames import get_latest_by_key, spread, summarize
from spokecast.sources.workspace import broadcast_if_small, materialize

FORECAST_ORDER = ("issued_at", "forecast_id")
STATION_FORECAST_COLUMNS = (STATION_ID, "station_name", "datetime", "station_pred")

_DOW_LABELS = tuple(name.lower() for name in WEEKDAYS)


def compute_slot_shares(weekly_counts: DataFrame) -> DataFrame:
    """Compute ``rides`` and ``share`` per station and ``slot`` from materialized weekly counts.

    A slot's shares sum to 1, or are all 0 if the slot has no rides.
    """
    name_cols = (
        ["start_station_name AS station_name"]
        if "start_station_name" in weekly_counts.columns
        else []
    )
    unpivot = "posexplode(week) AS (slot, rides)"
    slot_totals = summarize(
        weekly_counts.selectExpr(unpivot), ["slot"], slot_rides="sum(rides)"
    )
    station_slots = spread(weekly_counts, STATION_ID).selectExpr(
        STATION_ID, *name_cols, unpivot
    )
    # Safe to broadcast: one row per hour of the week (168 rows).
    return station_slots.join(broadcast(slot_totals), "slot").selectExpr(
        *station_slots.columns, "coalesce(try_divide(rides, slot_rides), 0) AS share"
    )


def label_slots(shares: DataFrame) -> DataFrame:
    """Convert shares to the published format, replacing ``slot`` with a weekday name and hour."""
    label_cols = [
        label_at("slot DIV 24", _DOW_LABELS).alias("dow"),
        expr("slot % 24 AS hour"),
    ]
    slot_idx = shares.columns.index("slot")
    return shares.select(
        *shares.columns[:slot_idx], *label_cols, *shares.columns[slot_idx + 1 :]
    )


def parse_slot_labels(shares: DataFrame) -> DataFrame:
    """Convert ``dow`` and ``hour`` back to ``slot``; the inverse of :func:`label_slots`."""
    slot_expr = (
        f"INT(array_position({sql_string_array(_DOW_LABELS)}, dow) - 1) * 24 + hour"
    )
    return shares.withColumn("slot", expr(slot_expr)).drop("dow", "hour")


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the finite forecasts in a log as totals, with the ``FORECAST_ORDER`` columns."""
    return forecasts.filter(is_finite("predicted")).selectExpr(
        "forecast_hour AS datetime", *FORECAST_ORDER, "predicted AS total_pred"
    )


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest finite forecast for each hour in a forecast log."""
    return get_latest_by_key(
        filter_valid_forecasts(forecasts), ["datetime"], FORECAST_ORDER
    ).drop(*FORECAST_ORDER)


def allocate(totals: DataFrame, shares: DataFrame, compact: bool = True) -> DataFrame:
    """``station_pred = total_pred * share`` for every hour and station; nothing is clipped.

    The hours go to the shares, so the result is produced where the stations already are and is
    never shuffled. ``compact`` produces it slot by slot, with equal shares side by side. Stations
    then repeat their neighbour's hours, totals and often predictions, which Parquet stores in a
    fraction of the space. A caller that only sums the rows per station can do without that.
    """
    if compact:
        # Materialize the shares because Spark eliminates a sort that directly precedes a join.
        shares = materialize(shares.sortWithinPartitions("slot", "share"))
    hourly_totals = broadcast_if_small(
        totals.withColumn("slot", hour_of_week("datetime"))
    )
    return shares.join(hourly_totals, "slot").withColumn(
        "station_pred", expr("total_pred * share")
    )


def with_predicted_share(station_forecasts: DataFrame) -> DataFrame:
    """Add the hourly sum ``total_pred`` and each row's ``pred_share`` (null if the sum is 0).

    Accepts any DataFrame with ``datetime`` and ``station_pred``. Only the hourly sums are
    shuffled, whereas a window function would shuffle and sort every row.
    """
    hourly_totals = summarize(
        station_forecasts, ["datetime"], total_pred="sum(station_pred)"
    )
    return (
        station_forecasts.drop("total_pred")
        .join(broadcast_if_small(hourly_totals), "datetime", "left")
        .withColumn("pred_share", expr("try_divide(station_pred, total_pred)"))
    )


def weekday_shares(totals: DataFrame, shares: DataFrame) -> DataFrame:
    """Compute the mean predicted share per station name for each weekday that has forecasts.

    In an hour with a non-zero total, a station's predicted share equals its slot share.
    Weighting the shares by hours per slot therefore avoids computing the full allocation.
    """
    totals_with_slot = totals.withColumn("slot", hour_of_week("datetime"))
    hour_counts = summarize(
        totals_with_slot, ["slot"], hours="count_if(total_pred <> 0)"
    )
    slot_activity = summarize(shares, ["slot"], is_ridden="max(share) > 0")
    weights = hour_counts.join(slot_activity, "slot").selectExpr(
        "slot", "IF(is_ridden, hours, 0) AS hours"
    )
    # Safe to broadcast: one weight per hour of the week (168 rows).
    mean_shares = summarize(
        shares.join(broadcast(weights), "slot"),
        ["station_name", "INT(slot DIV 24) AS dow"],
        forecasts="sum(hours)",
        mean_share="try_divide(sum(hours * share), sum(hours))",
    )
    return mean_shares.select(
        "station_name",
        "dow",
        weekday_name("dow").alias("weekday"),
        "forecasts",
        "mean_share",
    )


def sample_by_name(df: DataFrame, count: int = 2, seed: int = 42) -> DataFrame:
    """Return the rows for ``count`` station names, sampled deterministically by a seeded hash."""
    sort_key = expr(f"md5(concat({sql_string(str(seed))}, station_name))")
    sampled_names = (
        df.select("station_name")
        .distinct()
        .orderBy(sort_key, "station_name")
        .limit(count)
    )
    return df.join(broadcast_if_small(sampled_names), "station_name", "left_semi")


def yearly_share_drift(trips: DataFrame) -> DataFrame:
    """Compute the year-over-year total variation distance of station shares for each slot.

    The distance is 1 minus the overlap of the two years' shares. Only stations with rides in
    both years contribute to the overlap.
    """
    valid_trips = counted(trips).withColumn("slot", hour_of_week("started_at"))
    counts = materialize(
        summarize(
            valid_trips,
            [STATION_ID, "slot", "year(started_at) AS year"],
            rides="count(*)",
        )
    )
    totals = _with_prior_rides(
        summarize(counts, ["slot", "year"], rides="sum(rides)"), "slot"
    )
    station_counts = _with_prior_rides(counts, STATION_ID, "slot").selectExpr(
        "slot", "year", "rides AS own", "prior_rides AS prior_own"
    )
    overlaps = summarize(
        station_counts.join(totals, ["slot", "year"]),
        ["slot", "year"],
        overlap="sum(least(own / rides, prior_own / prior_rides))",
    )
    return totals.join(overlaps, ["slot", "year"], "left").selectExpr(
        "year",
        "INT(slot DIV 24) AS dow",
        "slot % 24 AS hour",
        "rides",
        "prior_rides",
        "greatest(1 - coalesce(overlap, 0), 0) AS drift",
    )


def _with_prior_rides(yearly_counts: DataFrame, *keys: str) -> DataFrame:
    counts_with_prior = yearly_counts.withColumn(
        "prior_rides", previous_year_value("rides", keys)
    )
    return counts_with_prior.filter("prior_rides IS NOT NULL")
