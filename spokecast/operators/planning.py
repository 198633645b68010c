"""Operational analytics for station staffing, maintenance scheduling and bike rebalancing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, struct

from spokecast.functions.clock import (
    HOURS_PER_WEEK,
    from_epoch_hour,
    to_epoch_hour,
    hour_of_week,
)
from spokecast.functions.geo import is_valid_coordinate, parse_millidegrees
from spokecast.functions.stats import previous_year_value
from spokecast.operators.counts import START_DATE, STATION_ID, counted
from spokecast.operators.exploration import PARTIAL_YEARS, is_included_year
from spokecast.operators.frames import (
    spread,
    summarize,
    with_column_evaluated_once,
    with_overall,
)
from spokecast.operators.timeline import with_running_sums
from spokecast.sources.workspace import broadcast_if_small, materialize

_INCREASE_EXPR = "total_pred * share - earlier_pred * earlier_share"
_INCREASE_DECIMALS = 6


def _array_sum_sql(array: str) -> str:
    return f"aggregate({array}, 0L, (total, n) -> total + n)"


def peak_slots(weekly_profiles: DataFrame, count: int = 3) -> DataFrame:
    """Return each station's busiest hour-of-week slots, breaking ties by the earlier slot."""
    slots = "transform(week, (n, slot) -> named_struct('negated', -n, 'slot', slot))"
    top_slots = f"slice(sort_array({slots}), 1, {count})"
    return (
        weekly_profiles.selectExpr(
            STATION_ID, "week", f"{_array_sum_sql('week')} AS week_rides"
        )
        .selectExpr(
            STATION_ID, "week_rides", f"posexplode({top_slots}) AS (place, peak)"
        )
        .filter("peak.negated < 0")
        .selectExpr(
            STATION_ID,
            "place + 1 AS rank",
            "INT(peak.slot DIV 24) AS dow",
            "peak.slot % 24 AS hour",
            "-peak.negated AS rides",
            "-peak.negated / week_rides AS week_fraction",
        )
    )


def find_lowest_demand_windows(weekly_profiles: DataFrame, hours: int = 4) -> DataFrame:
    """Return each station's window of ``hours`` consecutive hours with the fewest rides.

    Ties are broken by the earliest start. A window may wrap from Sunday to Monday.
    """
    window_sum = " + ".join(f"two_weeks[start + {offset}]" for offset in range(hours))
    windows = f"transform(week, (_, start) -> named_struct('rides', {window_sum}, 'start', start))"
    return (
        weekly_profiles.withColumn("two_weeks", concat("week", "week"))
        .withColumn("quietest", expr(f"array_min({windows})"))
        .selectExpr(
            STATION_ID,
            "INT(quietest.start DIV 24) AS start_dow",
            "quietest.start % 24 AS start_hour",
            "quietest.rides AS window_rides",
            f"{_array_sum_sql('two_weeks')} DIV 2 AS total_rides",
        )
    )


def _top_n_per_group(
    df: DataFrame, partition_by: str, order_by: str, count: int
) -> DataFrame:
    """Return the top ``count`` rows per group. Spark applies the limit before the shuffle too."""
    rank = expr(f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})")
    return df.withColumn("rank", rank).filter(f"rank <= {count}")


def top_demand_increases(
    totals: DataFrame, shares: DataFrame, count: int = 10
) -> DataFrame:
    """Return each hour's top stations by hour-over-hour increase in forecast departures.

    To avoid sorting every station-hour, rows are pruned with a lower bound: the minimum increase
    among any ``count`` stations cannot exceed that of the true top ``count``. Using the stations
    whose share grows most in the slot keeps the bound tight. Every station is still checked
    against the bound, so the result is exact.
    """
    lagged_totals = materialize(_with_previous_hour(materialize(totals)))
    lagged_shares = materialize(_with_previous_slot(shares))
    top_share_gains = _top_n_per_group(
        lagged_shares, "slot", f"share - earlier_share DESC, {STATION_ID}", count
    )
    lower_bounds = summarize(
        lagged_totals.join(top_share_gains, "slot"),
        lagged_totals.columns,
        floor=f"greatest(min({_INCREASE_EXPR}) - 2e-{_INCREASE_DECIMALS}, 0)",
    )
    increases = (
        spread(lagged_shares, STATION_ID)
        .join(broadcast_if_small(lower_bounds), "slot")
        .selectExpr(
            "*", "total_pred * share AS station_pred", f"{_INCREASE_EXPR} AS rise"
        )
        .filter("rise >= floor")
    )
    rounded = with_column_evaluated_once(
        increases, "rounded", F.round("rise", _INCREASE_DECIMALS)
    )
    ranked = _top_n_per_group(
        rounded.filter("rounded > 0"), "datetime", f"rounded DESC, {STATION_ID}", count
    )
    return ranked.select("datetime", "rank", STATION_ID, "station_pred", "rise")


def _with_previous_hour(totals: DataFrame) -> DataFrame:
    previous_totals = totals.selectExpr(
        "datetime + INTERVAL 1 HOUR AS datetime", "total_pred AS earlier_pred"
    )
    return totals.join(previous_totals, "datetime").withColumn(
        "slot", hour_of_week("datetime")
    )


def _with_previous_slot(shares: DataFrame) -> DataFrame:
    window = f"PARTITION BY {STATION_ID} ORDER BY slot"
    last_slot_share = f"lead(share, {HOURS_PER_WEEK - 1}) OVER ({window})"
    previous_share = (
        f"coalesce(lag(share) OVER ({window}), {last_slot_share}) AS earlier_share"
    )
    return shares.selectExpr(STATION_ID, "slot", "share", previous_share)


def detect_demand_spikes(
    trips: DataFrame, lookback_weeks: int = 4, min_rides: int = 5, factor: float = 3
) -> DataFrame:
    """Return station-hours with at least ``min_rides`` rides and ``factor`` times their baseline.

    The baseline, ``usual``, is the mean for the same hour of the week over the preceding
    ``lookback_weeks``, counting hours without trips as 0. A station needs at least that much
    history to be reported.
    """
    hourly_rides = summarize(
        counted(trips).withColumn("hour_no", to_epoch_hour("started_at")),
        [STATION_ID, "hour_no"],
        rides="count(*)",
    )
    baseline_window = (
        f"OVER (PARTITION BY {STATION_ID}, pmod(hour_no, {HOURS_PER_WEEK}) ORDER BY hour_no"
        f" RANGE BETWEEN {lookback_weeks * HOURS_PER_WEEK} PRECEDING AND 1 PRECEDING)"
    )
    # Referencing ``rides`` lets both branches reuse one shuffle, so trips are scanned only once.
    openings = summarize(
        hourly_rides, [STATION_ID], opening="min(IF(rides > 0, hour_no, NULL))"
    )
    return (
        hourly_rides.withColumn(
            "usual",
            expr(f"coalesce(sum(rides) {baseline_window}, 0) / {lookback_weeks}"),
        )
        .filter(f"rides >= {min_rides} AND rides >= {factor} * usual")
        .join(openings, STATION_ID)
        .filter(f"hour_no - opening >= {lookback_weeks * HOURS_PER_WEEK}")
        .select(
            STATION_ID, from_epoch_hour("hour_no").alias("datetime"), "rides", "usual"
        )
    )


def detect_station_outages(trips: DataFrame, min_surprisal: float = 20) -> DataFrame:
    """Find date ranges in which a station had no trips while the other stations were busy.

    A gap is reported if its probability of occurring by chance is at most ``exp(-min_surprisal)``.
    This excludes normal gaps at low-volume stations as well as system-wide closures.
    ``is_ongoing`` is true if the outage extends to the last date in the data. ``expected_rides``
    is the other stations' rides during the outage, scaled by the ratio of the station's rides to
    theirs outside its reported outages.
    """
    daily_rides = materialize(
        summarize(counted(trips), [STATION_ID, START_DATE], rides="count(*)")
    )
    system_totals = summarize(
        daily_rides, ["CAST(date AS TIMESTAMP_NTZ) AS datetime"], total="sum(rides)"
    )
    running_totals = with_running_sums(system_totals, through="total").selectExpr(
        "CAST(datetime AS DATE) AS date", "through - total AS before", "through"
    )
    system_stats = with_overall(
        running_totals, daily_rides, last_date="max(date)", all_rides="sum(rides)"
    )
    station_window, date_window = (
        f"OVER (PARTITION BY {STATION_ID}{order})" for order in ("", " ORDER BY date")
    )
    gaps = daily_rides.join(broadcast_if_small(system_stats), "date").selectExpr(
        STATION_ID,
        "date_add(date, 1) AS silent_from",
        f"coalesce(date_sub(lead(date) {date_window}, 1), last_date) AS silent_to",
        f"lead(date) {date_window} IS NULL AS is_ongoing",
        f"coalesce(lead(before) {date_window}, all_rides) - through AS others_in_gap",
        f"sum(rides) {station_window} AS own",
        f"all_rides - min(before) {station_window} AS since_opening",
    )
    outages = gaps.filter(
        f"-own * ln(1 - others_in_gap / since_opening) >= {min_surprisal}"
    )
    ratio = (
        f"try_divide(own, since_opening - own - sum(others_in_gap) {station_window})"
    )
    return outages.selectExpr(
        *gaps.columns[:4], f"others_in_gap * {ratio} AS expected_rides"
    )


def area_growth(
    trips: DataFrame, exclude_years: Sequence[int] = PARTIAL_YEARS
) -> DataFrame:
    """Compute yearly rides, station counts and year-over-year growth per 0.01-degree grid cell.

    Trips are pre-aggregated by their raw coordinate strings to avoid parsing them for every trip.
    """
    location_counts = summarize(
        counted(trips).filter(is_included_year("year(started_at)", exclude_years)),
        ["start_lat", "start_lng", STATION_ID, "year(started_at) AS year"],
        rides="count(*)",
    )
    point = struct(
        parse_millidegrees("start_lat").alias("lat"),
        parse_millidegrees("start_lng").alias("lng"),
    )
    valid_locations = with_column_evaluated_once(location_counts, "at", point).filter(
        is_valid_coordinate(col("at.lat"), col("at.lng"))
    )
    cells = summarize(
        valid_locations,
        [
            "INT(floor(at.lat / 10)) AS cell_lat",
            "INT(floor(at.lng / 10)) AS cell_lng",
            "year",
        ],
        rides="sum(rides)",
        stations=f"count(DISTINCT {STATION_ID})",
    )
    previous_year_rides = previous_year_value("rides", ["cell_lat", "cell_lng"])
    return cells.withColumn("growth", col("rides") / previous_year_rides)
