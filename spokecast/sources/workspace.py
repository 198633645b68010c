"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A result that several steps read is written there once. That cuts its lineage, spares further
scans of the raw data, and outlives the executor that computed it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from spokecast.sources import folders

BROADCAST_LIMIT_SETTING = "spark.spokecast.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_application_folders: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    spark_context = spark.sparkContext
    checkpoint_dir = spark_context.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not spark_context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = _register_exit_cleanup(
            spark, f"file:{tempfile.mkdtemp(prefix='spokecast-')}"
        )
    if not checkpoint_dir:
        spark_context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def _register_exit_cleanup(spark: SparkSession, temp_dir: str) -> str:
    filesystem, hadoop_path = folders.resolve_hadoop_path(spark, temp_dir)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return temp_dir


def _get_application_folder(spark: SparkSession) -> str:
    root = shared_folder(spark)
    if root not in _application_folders:
        _application_folders[root] = _register_exit_cleanup(
            spark, f"{root}/spokecast-{uuid.uuid4().hex}"
        )
    return _application_folders[root]


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the enclosing :func:`scratch` or the application exits."""
    return f"{_scratch_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a temporary directory and delete it on exit."""
    scratch_dir = new_temp_path(spark, "scratch")
    token = _scratch_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        filesystem, hadoop_path = folders.resolve_hadoop_path(spark, scratch_dir)
        filesystem.delete(hadoop_path, True)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a table within a ``with`` block, keeping its lineage to recompute lost partitions."""
    if table.is_cached:
        yield table
        return
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def _write_and_reload(table: DataFrame, **options: str) -> tuple[DataFrame, str]:
    path = new_temp_path(table.sparkSession, "table")
    table.write.options(**options).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path), path


def materialize(table: DataFrame) -> DataFrame:
    """Write a table to temporary Parquet files and return a DataFrame that reads them."""
    return _write_and_reload(table)[0]


@dataclass(frozen=True)
class MaterializedLookup:
    """A materialized lookup ``table`` and the number of broadcast-sized ``parts`` it requires."""

    table: DataFrame
    parts: int

    @property
    def join_side(self) -> DataFrame:
        """The table with a join hint: broadcast if it fits the limit, otherwise sort-merge."""
        return broadcast(self.table) if self.parts == 1 else self.table.hint("merge")


def materialize_lookup(table: DataFrame) -> MaterializedLookup:
    """Materialize the lookup side of a join and measure whether it can be broadcast.

    Compression and dictionary encoding are disabled so the size on disk approximates the size in
    memory. A table over the limit is shuffled, and adaptive query execution handles skewed keys.
    """
    spark = table.sparkSession
    lookup_df, path = _write_and_reload(
        table, **{"compression": "none", "parquet.enable.dictionary": "false"}
    )
    broadcast_limit = int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return MaterializedLookup(
        lookup_df, folders.size_in_bytes(spark, path) // (broadcast_limit + 1) + 1
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Return the hinted join side of :func:`materialize_lookup`, for a table used only in joins."""
    return materialize_lookup(table).join_side
