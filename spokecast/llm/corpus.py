"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from spokecast.llm import arrays
from spokecast.sources.workspace import materialize

ROW_KEY = ["doc_key", "text_key"]
MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_with_row_key(documents: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``ROW_KEY`` and ``columns``. The non-null key distinguishes texts that share an id."""
    doc_key = coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("doc_key")
    return documents.select(doc_key, xxhash64("text").alias("text_key"), *columns)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared workspace and clean up its shuffle files.

    By default, Spark keeps shuffle files until garbage collection triggers their removal.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, True)
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` in small batches. The first column must be text."""

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        batches = arrays.text_slices(columns[0])
        return pa.concat_arrays(
            [func(*(column[batch] for column in columns)) for batch in batches]
        )

    return arrow_udf(apply_in_batches, return_type)


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Return a deterministic random sample limited to ``max_rows`` and ``max_bytes``.

    The result has ``draw`` (the sampling hash), ``text`` and the 0/1 labels. Documents with a null
    id, a null in any label, or a text over a tenth of ``max_bytes`` are excluded. Duplicate labels
    resolve to their maximum. Null text is treated as an empty string.
    """
    label_aggs = [
        (F.max(col(name).cast("int")) > 0).cast("int").alias(name)
        for name in label_cols
    ]
    valid_labels = labels.groupBy("doc_id").agg(*label_aggs).dropna()
    matched_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = (
        matched_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    eligible_texts = texts.filter(octet_length("text") <= max_bytes // 10)
    joined = eligible_texts.join(broadcast(sampled_labels), "doc_id")
    sample = store(joined.groupBy("draw", *label_cols).agg(F.max("text").alias("text")))

    sizes = (
        sample.select("draw", octet_length("text").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    cutoff = np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_bytes, "right")
    if cutoff == len(sizes):
        return sample
    return sample.filter(col("draw") < sizes["draw"][cutoff].as_py())
