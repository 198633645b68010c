"""Raw source table schemas, and I/O for the Parquet tables shared between pipeline stages."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokecast.session import run_concurrently
from spokecast.sources import folders

# By default a file stream skips files over a week older than its newest, which can drop late files.
STREAM_SOURCE_OPTIONS = {"maxFileAge": "36500d"}

# Overwrite all partitions and write a _SUCCESS marker, regardless of cluster defaults.
_FULL_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


@dataclass(frozen=True)
class SourceTable:
    """A raw input table, stored as ``<name>.parquet`` in a data directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def watch(self, spark: SparkSession, source_dir: str, **options: str) -> DataFrame:
        """Stream the table's Parquet files as they arrive anywhere under ``source_dir``."""
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.options(**{**STREAM_SOURCE_OPTIONS, **options}).parquet(
            source_dir
        )


TRIPS = SourceTable(
    "trips",
    "ride_id BIGINT, started_at TIMESTAMP_NTZ, start_station_id STRING, start_station_name STRING,"
    " start_lat STRING, start_lng STRING, source_file STRING, received_at TIMESTAMP_NTZ",
)
TRIP_CSV_LINES = SourceTable(
    "trip_csv_lines",
    "file_path STRING, line_no BIGINT, line_text STRING, landed_at TIMESTAMP_NTZ",
)
HOURLY_FORECASTS = SourceTable(
    "hourly_forecasts",
    "forecast_id BIGINT, run_id BIGINT, model_name STRING, issued_at TIMESTAMP_NTZ,"
    " forecast_hour TIMESTAMP_NTZ, predicted DOUBLE",
)
WEATHER_RESPONSES = SourceTable(
    "weather_responses",
    "response_id BIGINT, start_date DATE, end_date DATE, fetched_at TIMESTAMP_NTZ,"
    " http_status INT, body_text STRING",
)
WEATHER_READINGS = SourceTable(
    "weather_readings",
    "reading_id BIGINT, reading_time STRING, temperature__ DOUBLE, precipitation DOUBLE,"
    " weathercode INT, received_at TIMESTAMP_NTZ",
)


class MissingColumnsError(ValueError):
    """Raised when a stored table is missing required columns."""


class IncompleteTableError(RuntimeError):
    """Raised when a stored table is only partially written."""


def require_columns(
    table: DataFrame, required_columns: Iterable[str], source_name: str
) -> None:
    """Fail fast if required columns are missing, listing all of them in the error."""
    actual_columns = set(table.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{source_name} lacks the columns {', '.join(missing_columns)}"
        )


def read_table(
    spark: SparkSession,
    path: str,
    required_columns: Iterable[str],
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet table, rename legacy columns, and check for required columns."""
    if folders.exists(spark, f"{path}/_temporary") and not folders.is_complete(
        spark, path
    ):
        raise IncompleteTableError(
            f"{path} is still being written, or its writer stopped"
        )
    table = spark.read.parquet(path)
    for old_name, new_name in (column_mapping or {}).items():
        if old_name in table.columns and new_name not in table.columns:
            table = table.withColumnRenamed(old_name, new_name)
    require_columns(table, required_columns, path)
    return table


def write_table(
    table: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire Parquet table at a path and return a DataFrame that reads it."""
    table.write.mode("overwrite").options(**_FULL_OVERWRITE_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)
    reloaded_df = table.sparkSession.read.schema(table.schema).parquet(path)
    return reloaded_df.select(*table.columns) if partition_by else reloaded_df


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write tables concurrently, each to ``<output_dir>/<name>``."""
    writes = [
        partial(write_table, table, f"{output_dir}/{name}")
        for name, table in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes), strict=True))


def write_sorted_file(
    table: DataFrame, path: str, order_by: Sequence[str]
) -> DataFrame:
    """Like :func:`write_table`, but write a single sorted file.

    Intended for small tables whose row count is bounded by the date range.
    """
    return write_table(table.repartition(1).sortWithinPartitions(*order_by), path)


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model metrics.

    The rows are transferred through Arrow, so reading them does not start a Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
