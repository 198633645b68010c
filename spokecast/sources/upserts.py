"""Partitioned Parquet tables with exactly-once writes, tracked by batch ID.

A batch rewrites only the partitions that contain its rows. Writes are idempotent, so a batch can
be safely replayed after a failure at any point. Each table must have a single writer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from spokecast.functions.literals import build_range_predicate
from spokecast.operators.frames import summarize
from spokecast.sources import folders
from spokecast.sources.tables import create_dataframe, write_table
from spokecast.sources.workspace import cached

_ROWS_PER_SALT_BUCKET = 250_000


def period_partition_expr(time: str, period: str) -> str:
    """Return a SQL partition expression that truncates ``time`` to ``period``.

    ``period`` must be ``year``, ``quarter``, ``month``, ``week`` or ``day``.
    """
    if period not in ("year", "quarter", "month", "week", "day"):
        raise ValueError(f"Tables cannot be partitioned by {period!r}")
    date_expr = f"CAST({time} AS DATE)"
    return date_expr if period == "day" else f"trunc({date_expr}, '{period}')"


def _salted_shuffle_key(
    partition: str, keys: Sequence[str], max_partition_rows: int
) -> Column:
    """Build a shuffle key from the partition value, salted to split large partitions."""
    num_salt_buckets = max(1, math.ceil(max_partition_rows / _ROWS_PER_SALT_BUCKET))
    return F.hash(expr(partition), pmod(F.hash(*keys), lit(num_salt_buckets)))


@dataclass(frozen=True)
class KeyedTable:
    """A table that is unique on ``keys``, where a key always maps to the same partition.

    Rows of ``schema`` are sorted by key and stored under ``<folder>/rows/part=<value>``, with the
    value computed by the SQL expression ``partition``. Partition overwrites are not atomic, so the
    new data is fully staged first. Retrying a staged batch repeats only the overwrite.
    """

    spark: SparkSession
    folder: str
    schema: str
    partition: str
    keys: Sequence[str]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the full table, or only the partitions in ``parts``."""
        base_path = f"{self.folder}/rows"
        partition_dirs = self._stored_folders(parts)
        if not partition_dirs:
            return create_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        return reader.parquet(
            *(f"{base_path}/{name}" for name in sorted(partition_dirs))
        ).drop("part")

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Replace rows with matching keys and insert rows with new keys."""

        def upsert_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(
                updates_df, list(self.keys), "left_anti"
            ).unionByName(updates_df)

        self.merge(batch_id, rows, upsert_rows)

    def add(self, batch_id: int, counts: DataFrame, cache: bool = True) -> None:
        """Increment the counts for matching keys and insert rows with new keys."""
        sum_exprs = [
            F.sum(name).alias(name) for name in counts.columns if name not in self.keys
        ]

        def sum_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(updates_df).groupBy(*self.keys).agg(*sum_exprs)
            )

        self.merge(batch_id, counts, sum_counts, cache)

    def insert(
        self, batch_id: int, new_rows: DataFrame, parts: Collection[str]
    ) -> None:
        """Insert ``new_rows`` into the partitions in ``parts``.

        Pass only rows that are not yet in the table, including when retrying a failed batch.
        If none of the partitions exist, no data is at risk and staging is skipped.
        """
        if self._is_staged(batch_id) or self._stored_folders(parts):
            self.merge(batch_id, new_rows, DataFrame.unionByName)
        elif not self._is_merged(batch_id) and parts:
            self._commit(batch_id, new_rows.withColumn("part", expr(self.partition)))

    def merge(
        self,
        batch_id: int,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        cache: bool = True,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing rows, rows)``.

        ``rows`` is evaluated twice. ``cache`` can be disabled if it is read directly from files.
        """
        if self._is_merged(batch_id):
            return
        staging_dir = f"{self.folder}/staged"
        if not self._is_staged(batch_id):
            with cached(rows) if cache else nullcontext():
                affected_partitions = summarize(
                    rows, [f"{self.partition} AS part"], size="count(*)"
                ).dropna()
                partition_sizes = dict(
                    affected_partitions.selectExpr("STRING(part)", "size").collect()
                )
                if not partition_sizes:
                    return
                partition_columns = {
                    "batch": lit(batch_id),
                    "part": expr(self.partition),
                }
                merged_df = merge_fn(self.read(partition_sizes), rows).withColumns(
                    partition_columns
                )
                salted_df = merged_df.withColumn(
                    "slice",
                    _salted_shuffle_key(
                        "part", self.keys, max(partition_sizes.values())
                    ),
                )
                write_table(
                    salted_df.hint("rebalance", "slice").drop("slice"),
                    staging_dir,
                    list(partition_columns),
                )
        reader = self.spark.read.schema(f"{self.schema}, part STRING")
        self._commit(batch_id, reader.parquet(f"{staging_dir}/batch={batch_id}"))

    def _stored_folders(self, parts: Collection[str] | None) -> set[str]:
        names = folders.list_child_names(self.spark, f"{self.folder}/rows")
        partition_dirs = {name for name in names if name.startswith("part=")}
        return (
            partition_dirs
            if parts is None
            else partition_dirs & {f"part={part}" for part in parts}
        )

    def _is_staged(self, batch_id: int) -> bool:
        staging_dir = f"{self.folder}/staged"
        batch_dir = f"{staging_dir}/batch={batch_id}"
        return folders.is_complete(self.spark, staging_dir) and folders.exists(
            self.spark, batch_dir
        )

    def _commit(self, batch_id: int, replacement_df: DataFrame) -> None:
        self._replace_partitions(replacement_df)
        metadata = {"batch": batch_id, "partition": self.partition}
        folders.write_note(self.spark, f"{self.folder}/merged.json", metadata)

    def _replace_partitions(self, rows: DataFrame) -> None:
        writer = rows.sortWithinPartitions("part", *self.keys).write.partitionBy("part")
        overwrite_writer = writer.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        overwrite_writer.parquet(f"{self.folder}/rows")

    def _is_merged(self, batch_id: int) -> bool:
        """Return whether this batch is already committed.

        Raise if the partitioning has changed or the batch precedes the last commit, since either
        could write duplicate rows.
        """
        last_commit = folders.read_metadata(self.spark, f"{self.folder}/merged.json")
        if last_commit is None:
            return False
        if last_commit["partition"] != self.partition:
            raise ValueError(
                f"{self.folder} is already partitioned by {last_commit['partition']}"
            )
        if last_commit["batch"] > batch_id:
            raise ValueError(
                f"{self.folder} is past batch {batch_id}; was its checkpoint lost?"
            )
        return last_commit["batch"] == batch_id


def hourly_table(spark: SparkSession, folder: str, columns: str) -> KeyedTable:
    """Return a table of ``columns`` keyed by ``datetime`` and partitioned by year."""
    schema = f"datetime TIMESTAMP_NTZ, {columns}"
    return KeyedTable(
        spark, folder, schema, period_partition_expr("datetime", "year"), ["datetime"]
    )


@dataclass(frozen=True)
class DeduplicationStore:
    """A store of every distinct row of ``schema``, with the batch in which it first appeared.

    Deduplicates a stream exactly, however late a duplicate arrives, with no in-memory state
    between batches. ``cell`` is a numeric clustering key finer than ``partition``, such as the
    hour. Files are sorted by it, and a batch reads only the key values it contains. Each partition
    has a fixed number of buckets (``lanes``), which batches rewrite round-robin to avoid
    accumulating small files.
    """

    spark: SparkSession
    folder: str
    schema: str
    partition: str
    cell: Column | int = 0
    lanes: int = 16

    def admit(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Store and return the distinct rows not seen in any earlier batch."""
        batch_bucket = batch_id % self.lanes
        keys = ["cell", *rows.columns]
        schema = f"{self.schema}, cell BIGINT, first_batch BIGINT"
        partition_expr = f"concat({self.partition}, '-', first_batch % {self.lanes})"
        table = KeyedTable(self.spark, self.folder, schema, partition_expr, keys)

        batch_df = rows.withColumn("cell", lit(self.cell).cast("long"))
        partition_sizes, cell_values = self._extent(batch_df)
        existing_df = table.read(
            [
                f"{part}-{bucket}"
                for part in partition_sizes
                for bucket in range(self.lanes)
            ]
        )
        seen_df = existing_df.filter(build_range_predicate("cell", cell_values))
        combined_df = batch_df.select(*keys, lit(False).alias("is_known")).union(
            seen_df.select(*keys, lit(True))
        )
        # Duplicates share a salted key, so one shuffle handles both deduplication and file layout.
        shuffle_key = _salted_shuffle_key(
            self.partition, keys, max(partition_sizes.values(), default=0)
        )
        salted_df = combined_df.withColumn("slice", shuffle_key).repartition("slice")
        deduplicated_df = summarize(
            salted_df, ["slice", *keys], is_known="bool_or(is_known)"
        )
        first_batch = lit(batch_id).cast("long").alias("first_batch")
        target_partitions = [f"{part}-{batch_bucket}" for part in partition_sizes]
        table.insert(
            batch_id,
            deduplicated_df.filter("NOT is_known").select(*keys, first_batch),
            target_partitions,
        )
        return (
            table.read(target_partitions)
            .filter(f"first_batch = {batch_id}")
            .select(*rows.columns)
        )

    def _extent(self, batch_df: DataFrame) -> tuple[dict[str, int], list[int]]:
        """Return a batch's row count per partition and the ``cell`` values it contains."""
        cell_counts = summarize(
            batch_df, [f"{self.partition} AS part", "cell"], size="count(*)"
        )
        partition_stats = summarize(
            cell_counts, ["STRING(part)"], size="sum(size)", cells="collect_list(cell)"
        )
        stats_rows = partition_stats.dropna().collect()
        return {part: size for part, size, _ in stats_rows}, [
            c for row in stats_rows for c in row["cells"]
        ]


@dataclass(frozen=True)
class VersionedTable:
    """A table that each batch fully replaces while the previous version remains readable.

    Writes alternate between two directories. A directory's commit metadata is invalidated before
    the write and rewritten afterwards, so the latest commit always points to a complete table.
    """

    spark: SparkSession
    folder: str
    schema: str

    def read(self) -> DataFrame:
        """Return the latest committed version, or an empty DataFrame if there is none."""
        active_slot = self._current_side()
        if active_slot is None:
            return create_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder}/versions/{active_slot}"
        )

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Write a new version, then switch to it."""
        path = f"{self.folder}/versions/{'b' if self._current_side() == 'a' else 'a'}"
        folders.write_note(self.spark, f"{path}.json", None)
        write_table(rows, path)
        folders.write_note(self.spark, f"{path}.json", {"batch": batch_id})

    def _current_side(self) -> str | None:
        metadata_by_slot = {
            slot: folders.read_metadata(
                self.spark, f"{self.folder}/versions/{slot}.json"
            )
            for slot in "ab"
        }
        committed_batches = {
            slot: metadata["batch"]
            for slot, metadata in metadata_by_slot.items()
            if metadata
        }
        return max(committed_batches, key=committed_batches.get, default=None)
