"""Backtests that need no trained model: naive baselines and station allocation in isolation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, when

from spokecast.functions import stats
from spokecast.functions.clock import to_epoch_hour, hour_of_week
from spokecast.operators.counts import STATION_ID
from spokecast.operators.frames import summarize, with_overall
from spokecast.operators.splits import Fold
from spokecast.operators.stations import IS_RECENT, with_activity
from spokecast.sources.workspace import materialize, materialize_lookup

# Station-level backtests train on trips before this date and are evaluated on the rest.
BACKTEST_CUTOFF = dt.date(2025, 1, 1)


def with_training_mean(split: DataFrame) -> DataFrame:
    """Add ``baseline``, the mean demand of the training hours, to a materialized split."""
    return with_overall(
        split, split.filter("NOT is_test"), baseline="avg(hourly_count)"
    )


def mean_baseline_scores(split: DataFrame) -> DataFrame:
    """Return one row of metrics for the training-mean baseline on the hold-out hours."""
    error = "held_out - baseline"
    return summarize(
        with_training_mean(split).withColumn(
            "held_out", expr("IF(is_test, hourly_count, NULL)")
        ),
        [],
        train_hours="count_if(NOT is_test)",
        test_hours="count_if(is_test)",
        train_mean="max(baseline)",
        mae=stats.mae(error),
        rmse=stats.rmse(error),
        r2=stats.r_squared(error, "held_out"),
    )


def score_naive_baselines(series: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Score the overall mean, hour-of-week mean and weekly seasonal naive baselines per fold."""
    fold_structs = ", ".join(
        f"struct({f.fold}, {f.test_start}L, {f.test_end}L)" for f in folds
    )
    folds_type = "ARRAY<STRUCT<fold INT, test_start BIGINT, test_end BIGINT>>"
    fold_hours = series.select(
        "hourly_count",
        to_epoch_hour("datetime").alias("hour_no"),
        hour_of_week("datetime").alias("slot"),
        expr(f"inline(CAST(array({fold_structs}) AS {folds_type}))"),
    )
    training = fold_hours.filter("hour_no < test_start")
    slot_stats = summarize(
        training,
        ["fold", "slot"],
        slot_mean="avg(hourly_count)",
        last_seen="max_by(hourly_count, hour_no)",
    )
    fold_means = summarize(training, ["fold"], mean="avg(hourly_count)")
    unpivot_methods = """stack(3,
        'mean', mean,
        'weekday_hour_mean', coalesce(slot_mean, mean),
        'last_seen', coalesce(last_seen, mean)
    ) AS (method, predicted)"""
    # Safe to broadcast: per fold, at most 168 rows of slot statistics and one overall mean.
    predictions = (
        fold_hours.filter("hour_no BETWEEN test_start AND test_end")
        .join(broadcast(slot_stats), ["fold", "slot"], "left")
        .join(broadcast(fold_means), "fold")
        .selectExpr("fold", "hourly_count", unpivot_methods)
    )
    error = "hourly_count - predicted"
    return summarize(
        predictions, ["fold", "method"], mae=stats.mae(error), rmse=stats.rmse(error)
    )


def score_allocation(
    trips: DataFrame, cutoff: dt.date = BACKTEST_CUTOFF, recency_filter: str = IS_RECENT
) -> DataFrame:
    """Allocate actual hourly totals from ``cutoff`` on by earlier shares, and score each station.

    ``mae`` uses hour-of-week shares and ``flat_mae`` one share per station. When a station has
    no trips its error equals its allocation, so only station-hours with trips are processed,
    using the identity ``|actual - allocated| = actual + allocated - 2 * min(actual, allocated)``.
    """
    is_test = expr(f"started_at >= TIMESTAMP_NTZ '{cutoff}'")
    activity = with_activity(trips, recency_filter).withColumns(
        {
            "slot": hour_of_week("started_at"),
            "test_hour": when(is_test, to_epoch_hour("started_at")),
        }
    )
    counts = materialize(
        summarize(
            activity,
            [STATION_ID, "slot", "test_hour"],
            rides="sum(rides)",
            active="bool_or(active)",
        )
    )
    stations = materialize_lookup(_flat_shares(counts))
    test_counts = counts.filter("rides > 0 AND test_hour IS NOT NULL")
    totals = materialize_lookup(
        summarize(test_counts, ["slot", "test_hour"], total="sum(rides)")
    )
    shares = _pre_cutoff_shares(counts, stations.join_side, totals.table)

    overlaps = (
        test_counts.join(stations.join_side, STATION_ID)
        .join(totals.join_side, ["slot", "test_hour"])
        .join(shares, [STATION_ID, "slot"], "left")
        .selectExpr(
            STATION_ID,
            "rides AS actual",
            "least(rides, total * coalesce(share, 0)) AS met",
            "least(rides, total * flat_share) AS flat_met",
        )
    )
    error_terms = overlaps.unionByName(
        shares.selectExpr(STATION_ID, "share * slot_total AS allocated"),
        allowMissingColumns=True,
    ).unionByName(stations.table, allowMissingColumns=True)
    sum_cols = ("actual", "allocated", "met", "flat_met", "flat_share")
    sums = summarize(
        error_terms,
        [STATION_ID],
        **{name: f"coalesce(sum({name}), 0)" for name in sum_cols},
    )
    num_hours, total_rides = totals.table.selectExpr(
        "count(*)", "coalesce(sum(total), 0)"
    ).first()

    def build_mae_expr(allocated: str, overlap: str) -> str:
        return f"try_divide(greatest(actual + {allocated} - 2 * {overlap}, 0), {num_hours})"

    return sums.filter(lit(num_hours > 0)).selectExpr(
        STATION_ID,
        "actual AS actual_rides",
        "allocated AS allocated_rides",
        build_mae_expr("allocated", "met") + " AS mae",
        build_mae_expr(f"flat_share * {total_rides}", "flat_met") + " AS flat_mae",
    )


def _flat_shares(counts: DataFrame) -> DataFrame:
    """Compute each station's share of pre-cutoff rides among active stations that have rides."""
    stations = summarize(
        counts,
        [STATION_ID],
        kept="bool_or(active) AND sum(rides) > 0",
        earlier="sum(IF(test_hour IS NULL, rides, 0))",
    ).filter("kept")
    return with_overall(stations, stations, all_earlier="sum(earlier)").selectExpr(
        STATION_ID, "coalesce(try_divide(earlier, all_earlier), 0) AS flat_share"
    )


def _pre_cutoff_shares(
    counts: DataFrame, stations: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compute the non-zero pre-cutoff shares, with each slot's total rides in the test period."""
    train_counts = counts.filter("rides > 0 AND test_hour IS NULL").join(
        stations, STATION_ID, "left_semi"
    )
    slot_totals = summarize(
        train_counts.unionByName(totals, allowMissingColumns=True),
        ["slot"],
        slot_rides="sum(rides)",
        slot_total="sum(total)",
    )
    # Safe to broadcast: one row per hour of the week (at most 168).
    return train_counts.join(broadcast(slot_totals), "slot").selectExpr(
        STATION_ID, "slot", "rides / slot_rides AS share", "slot_total"
    )
