"""Demand tables updated incrementally from a trip stream or a polled directory of trip files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from spokecast.functions.clock import to_epoch_hour, truncate_to_hour
from spokecast.operators import allocation, counts, stations, trip_files
from spokecast.operators.counts import STATION_ID
from spokecast.operators.trip_files import DEFAULT_FORMAT, TripFormat
from spokecast.session import run_concurrently
from spokecast.sources.upserts import (
    KeyedTable,
    DeduplicationStore,
    VersionedTable,
    period_partition_expr,
    hourly_table,
)
from spokecast.sources.workspace import materialize
from spokecast.streaming.live_table import (
    LiveTable,
    foreach_batch,
    foreach_update,
    foreach_trigger,
    write_rejected_batch,
)


def live_hourly_totals(trips_df: DataFrame, output_dir: str) -> LiveTable:
    """Maintain the ``total`` trips per hour. Late trips update their hour, however old."""
    table = hourly_table(trips_df.sparkSession, output_dir, "total BIGINT")
    totals_df = counts.demand_series(trips_df).withColumnRenamed(
        "hourly_count", "total"
    )
    return LiveTable(table.read, [foreach_update(totals_df, output_dir, table.upsert)])


def live_station_rides(
    trips_df: DataFrame, output_dir: str, period: str = "day"
) -> LiveTable:
    """Maintain the deduplicated ``rides`` count per station and hour.

    Invalid rows and rows over a day late are written to ``rejected`` with a reason. Each batch is
    deduplicated only against rides in the same hours and rewrites only their ``period`` partitions.
    """
    spark = trips_df.sparkSession
    dedup_store = DeduplicationStore(
        spark,
        f"{output_dir}/seen",
        f"ride_id BIGINT, started_at TIMESTAMP_NTZ, {STATION_ID} STRING",
        period_partition_expr("started_at", period),
        to_epoch_hour("started_at"),
    )
    table = KeyedTable(
        spark,
        output_dir,
        f"{STATION_ID} STRING, datetime TIMESTAMP_NTZ, rides BIGINT",
        period_partition_expr("datetime", period),
        [STATION_ID, "datetime"],
    )

    def count_new_rides(batch_id: int, valid_df: DataFrame) -> None:
        new_rides_df = dedup_store.admit(
            batch_id, valid_df.select("ride_id", "started_at", STATION_ID)
        )
        with_hour_df = new_rides_df.withColumn(
            "datetime", truncate_to_hour("started_at")
        )
        table.add(
            batch_id, with_hour_df.selectExpr(*table.keys, "1L AS rides"), cache=False
        )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        run_concurrently(
            spark,
            [
                lambda: write_rejected_batch(
                    batch_df.filter("reason IS NOT NULL"), output_dir, batch_id
                ),
                lambda: count_new_rides(batch_id, batch_df.filter("reason IS NULL")),
            ],
        )

    reason = coalesce(counts.drop_reason(), expr(f"IF({counts.IS_LATE}, 'late', NULL)"))
    return LiveTable(
        table.read,
        [
            foreach_batch(
                trips_df.withColumn("reason", reason), output_dir, process_batch
            )
        ],
    )


def live_station_shares(
    trips_df: DataFrame, output_dir: str, recent_condition: str = stations.IS_RECENT
) -> LiveTable:
    """Recompute the active stations' weekday-hour shares from stored counts after each batch.

    Inactive stations are counted too, so their history is available if they become active.
    Readers see the shares from the last completed batch while the next version is being written.
    """
    spark = trips_df.sparkSession
    counts_table = KeyedTable(
        spark,
        f"{output_dir}/tallies",
        f"{STATION_ID} STRING, slot INT, rides BIGINT, active BIGINT",
        "coalesce(slot DIV 24, 7)",
        [STATION_ID, "slot"],
    )
    schema = f"{STATION_ID} STRING, dow STRING, hour INT, rides BIGINT, share DOUBLE"
    shares_table = VersionedTable(spark, output_dir, schema)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        batch_counts_df = stations.count_by_slot(batch_df, recent_condition)
        counts_table.add(
            batch_id, batch_counts_df.withColumn("active", col("active").cast("long"))
        )
        cumulative_df = counts_table.read().withColumn("active", col("active") > 0)
        profiles_df = materialize(stations.weekly_profiles_from_counts(cumulative_df))
        shares_table.replace(
            batch_id,
            allocation.label_slots(allocation.compute_slot_shares(profiles_df)),
        )

    return LiveTable(
        shares_table.read, [foreach_batch(trips_df, output_dir, process_batch)]
    )


def live_daily_rides_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    trip_format: TripFormat = DEFAULT_FORMAT,
    period: str = "month",
) -> LiveTable:
    """Maintain ``rides`` per station and date from CSV files added atomically under ``input_dir``.

    Each path is ingested once. Skipped files are recorded in ``rejected`` with their status.
    Spark's file source ignores empty files and names that start with ``_``, so each batch lists
    the directory itself and records the new paths before reading them.
    """
    schema = f"{STATION_ID} STRING, date DATE, rides BIGINT"
    table = KeyedTable(
        spark,
        output_dir,
        schema,
        period_partition_expr("date", period),
        [STATION_ID, "date"],
    )
    dedup_store = DeduplicationStore(
        spark, f"{output_dir}/taken", "file_path STRING", partition="0"
    )

    def ingest_new_files(batch_id: int) -> None:
        all_files = trip_files.list_trip_files(spark, input_dir)
        new_paths_df = dedup_store.admit(
            batch_id, all_files.listing.select("file_path")
        )
        new_files = replace(
            all_files,
            listing=materialize(all_files.listing.join(new_paths_df, "file_path")),
        )
        if new_files.listing.isEmpty():
            return
        aggregated = trip_files.fold(
            new_files, [STATION_ID, counts.START_DATE], trip_format
        )
        skipped_df = aggregated.statuses.filter("status <> 'ok'").select(
            *trip_files.STATUS_COLUMNS
        )
        rides_df = trip_files.merge_file_counts(aggregated.counts, table.keys).drop(
            "files"
        )
        writes = [
            lambda: write_rejected_batch(skipped_df, output_dir, batch_id),
            lambda: table.add(batch_id, rides_df),
        ]
        run_concurrently(spark, writes)

    return LiveTable(table.read, [foreach_trigger(spark, output_dir, ingest_new_files)])
