"""Station plans and forecast scores, updated incrementally as forecasts and trips arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from spokecast.functions import stats
from spokecast.functions.clock import to_epoch_hour
from spokecast.functions.literals import build_range_predicate
from spokecast.operators import allocation, counts, diagnostics
from spokecast.operators.counts import STATION_ID
from spokecast.operators.frames import get_latest_by_key, spread, summarize
from spokecast.sources import folders
from spokecast.sources.tables import write_table
from spokecast.sources.upserts import KeyedTable, period_partition_expr, hourly_table
from spokecast.sources.workspace import (
    broadcast_if_small,
    materialize,
    materialize_lookup,
)
from spokecast.streaming.live_table import LiveTable, foreach_batch

_DATE_EXPR = "CAST(datetime AS DATE) AS date"


def _latest_forecasts(forecasts: DataFrame) -> DataFrame:
    return get_latest_by_key(forecasts, ["datetime"], allocation.FORECAST_ORDER)


def live_daily_plan(
    forecasts: DataFrame, shares: DataFrame, output_dir: str, period: str = "week"
) -> LiveTable:
    """Maintain ``expected_rides`` per station and date, using the latest forecast for each hour.

    Each micro-batch recomputes only the dates it contains forecasts for.
    """
    spark = forecasts.sparkSession
    weights = spread(
        materialize(shares.select(STATION_ID, "slot", "share")), STATION_ID
    )
    forecast_table = hourly_table(
        spark,
        f"{output_dir}/current",
        "issued_at TIMESTAMP_NTZ, forecast_id BIGINT, total_pred DOUBLE",
    )
    schema = f"{STATION_ID} STRING, date DATE, hours BIGINT, expected_rides DOUBLE"
    plan_table = KeyedTable(
        spark,
        output_dir,
        schema,
        period_partition_expr("date", period),
        [STATION_ID, "date"],
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        updates_df = materialize(_latest_forecasts(batch_df))
        forecast_table.merge(
            batch_id,
            updates_df,
            lambda existing, updates: _latest_forecasts(existing.unionByName(updates)),
        )
        current_forecasts = forecast_table.read().selectExpr(
            "datetime", "total_pred", _DATE_EXPR
        )
        affected_forecasts = current_forecasts.join(
            updates_df.selectExpr(_DATE_EXPR), "date", "left_semi"
        )
        daily_totals = summarize(
            allocation.allocate(affected_forecasts, weights, compact=False),
            plan_table.keys,
            hours="count(*)",
            expected_rides="sum(station_pred)",
        )
        plan_table.upsert(batch_id, daily_totals)

    valid_forecasts = allocation.filter_valid_forecasts(forecasts)
    return LiveTable(
        plan_table.read, [foreach_batch(valid_forecasts, output_dir, process_batch)]
    )


def live_run_scores(
    trips: DataFrame, forecasts: DataFrame, output_dir: str
) -> LiveTable:
    """Maintain the MAE and bias of each run in a static forecast log as trips arrive.

    Each micro-batch fully rescores the runs that forecast an affected hour, replacing any scores
    based on partial counts. The log is copied to ``output_dir`` once, sorted by time, so a batch
    reads only the time ranges those runs cover.
    """
    spark = trips.sparkSession
    log_path = f"{output_dir}/log"
    if not folders.is_complete(spark, log_path):
        deduplicated_df = diagnostics.deduplicate_forecasts(forecasts, ["run_id"]).drop(
            "forecast_id"
        )
        run_window = "OVER (PARTITION BY run_id)"
        forecasts_with_bounds = _with_hour_number(deduplicated_df).selectExpr(
            "*",
            f"min(hour_no) {run_window} AS first",
            f"max(hour_no) {run_window} AS last",
        )
        write_table(forecasts_with_bounds.orderBy("hour_no"), log_path)
    forecast_log = spark.read.parquet(log_path)
    demand_table = hourly_table(spark, f"{output_dir}/demand", "hourly_count BIGINT")
    schema = "run_id BIGINT, forecasts BIGINT, mae DOUBLE, bias DOUBLE, first_hour TIMESTAMP_NTZ"
    scores_table = KeyedTable(
        spark,
        output_dir,
        schema,
        period_partition_expr("first_hour", "quarter"),
        ["run_id"],
    )

    def prune_forecast_log(hours: DataFrame) -> DataFrame:
        epoch_hours = hours.agg(collect_set("hour_no")).first()[0]
        return forecast_log.filter(build_range_predicate("hour_no", epoch_hours))

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        batch_demand = materialize_lookup(counts.demand_series(batch_df))
        demand_table.add(batch_id, batch_demand.table)
        candidate_forecasts = prune_forecast_log(_with_hour_number(batch_demand.table))
        affected_forecasts = candidate_forecasts.join(
            batch_demand.join_side, "datetime", "left_semi"
        )
        affected_runs = materialize_lookup(
            affected_forecasts.select("run_id", "first", "last").distinct()
        )
        run_bounds = affected_runs.table.select("first", "last").distinct()
        forecasts_in_range = prune_forecast_log(
            run_bounds.selectExpr("explode(sequence(first, last)) AS hour_no")
        )
        run_forecasts = forecasts_in_range.join(
            affected_runs.join_side, "run_id", "left_semi"
        )
        scores_table.upsert(batch_id, _score_runs(run_forecasts, demand_table.read()))

    return LiveTable(
        lambda: scores_table.read().drop("first_hour"),
        [foreach_batch(trips, output_dir, process_batch)],
    )


def _with_hour_number(df: DataFrame) -> DataFrame:
    return df.withColumn("hour_no", to_epoch_hour("datetime"))


def _score_runs(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute the MAE and bias of each run against actual demand.

    ``first_hour`` includes unscored forecasts so that a run's partition never changes.
    """
    residual = "hourly_count - predicted"
    return summarize(
        forecasts.join(broadcast_if_small(actuals), "datetime", "left"),
        ["run_id"],
        forecasts="count(hourly_count)",
        mae=stats.mae(residual),
        bias=f"avg({residual})",
        first_hour="min(datetime)",
    ).filter("forecasts > 0")
