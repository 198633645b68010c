"""Utilities for running the streaming queries that update a persisted table."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokecast.sources.tables import write_table
from spokecast.sources.workspace import materialize, scratch

# Called with a micro-batch's ID and rows. Must be idempotent, as the last batch may be replayed.
BatchHandler = Callable[[int, DataFrame], None]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PARTITIONS = 8


@dataclass(frozen=True)
class LiveTable:
    """A persisted table, accessed through ``read()``, and the stream writers that update it."""

    read: Callable[[], DataFrame]
    flows: Sequence[DataStreamWriter]

    def start(self, **trigger: Any) -> list[StreamingQuery]:
        """Start or resume the queries with a trigger such as ``processingTime="1 minute"``."""
        return [writer.trigger(**trigger).start() for writer in self.flows]

    def catch_up(self) -> None:
        """Process all input that has arrived since the last run, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def foreach_batch(
    stream_df: DataFrame,
    output_dir: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` on each micro-batch with a fresh scratch directory."""
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(spark):
            handler(batch_id, batch_df)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{output_dir}/checkpoint")


def foreach_trigger(
    spark: SparkSession, output_dir: str, handler: Callable[[int], None]
) -> DataStreamWriter:
    """Call ``handler`` with the batch ID on each trigger so it can poll for its own input."""
    trigger_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return foreach_batch(trigger_df, output_dir, lambda batch_id, _: handler(batch_id))


def foreach_update(
    aggregate_df: DataFrame, output_dir: str, handler: BatchHandler
) -> DataStreamWriter:
    """Call ``handler`` with the updated rows of a low-cardinality, time-keyed aggregation."""

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        # Evaluating the batch commits its state. Materialize it so this happens exactly once,
        # even if the handler reads the batch twice or skips it as already processed.
        handler(batch_id, materialize(batch_df))

    return foreach_batch(
        _limit_state_partitions(aggregate_df), output_dir, process_batch, "update"
    )


def _limit_state_partitions(stream_df: DataFrame) -> DataFrame:
    """Rebind the stream to a new session with the same config but capped shuffle partitions.

    A query keeps one state store per shuffle partition, fixed when it first starts. A partition
    count sized for trip data would create thousands of state stores for a small aggregation.
    """
    spark = stream_df.sparkSession
    stream_session = stream_df.sparkSession.newSession()
    for key, value in spark.conf.getAll.items() - stream_session.conf.getAll.items():
        stream_session._jconf.setConfString(key, value)
    num_partitions = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), _STATE_STORE_PARTITIONS
    )
    stream_session.conf.set(_SHUFFLE_PARTITIONS_KEY, num_partitions)
    view_name = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return stream_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def write_rejected_batch(rows: DataFrame, output_dir: str, batch_id: int) -> None:
    """Write a batch's rejected rows to ``rejected``. A replay overwrites the same partition."""
    write_table(rows, f"{output_dir}/rejected/batch={batch_id}")


def write_rejected_stream(rows: DataFrame, output_dir: str) -> DataStreamWriter:
    """Write to ``rejected`` in a separate query, for use when no handler sees the raw rows."""
    return rows.writeStream.format("parquet").options(
        path=f"{output_dir}/rejected",
        checkpointLocation=f"{output_dir}/rejected_checkpoint",
    )
