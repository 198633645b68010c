"""Split a corpus into size-balanced shards using sample-based range partitioning.

Records are sorted by text hash and then by id, which randomizes their order and keeps duplicate
texts adjacent. Splitters (range boundaries) are quantiles of a sample weighted by record size.
Exact range sizes are then computed over all records, and oversized ranges are resampled and split
again. Each shard consists of consecutive whole ranges, and per-task work is bounded by one range.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, row_number

from spokecast.llm import arrays
from spokecast.llm.corpus import unique_column_name, store
from spokecast.operators.frames import summarize
from spokecast.sources.tables import create_dataframe

RECORD_OVERHEAD = 16

_RECORD_SIZE_SQL = (
    f"CAST(coalesce(octet_length(text), 0) AS BIGINT) + {RECORD_OVERHEAD}"
)
_SORT_KEY_SQL = "concat(lpad(hex(xxhash64(text)), 16, '0'), lpad(coalesce(hex(doc_id), ''), 16, '0'))"
_TEXT_PART, _WHOLE_KEY = "S16", "S32"
_RANGES_PER_SHARD = 32
_PARTS_PER_SPLIT = 64
_SAMPLES_PER_PART = 8


@dataclass(frozen=True)
class ShardPlan:
    """Sorted range boundaries (``splitters``), with the shard and first slot of each range."""

    splitters: np.ndarray
    shards: np.ndarray
    first_slots: np.ndarray

    def assign(self, documents: DataFrame) -> DataFrame:
        """Add or overwrite ``size``, ``shard`` and ``slot`` on the documents used for this plan.

        Slots are consecutive from 0 within each shard. Duplicate rows each get their own slot.
        """
        key_col, range_col, first_slot_col = (
            unique_column_name(documents, name)
            for name in ("key", "range", "first_slot")
        )
        range_lookup = create_dataframe(
            documents.sparkSession,
            zip(range(len(self.shards)), self.shards, self.first_slots, strict=True),
            f"{range_col} INT, shard INT, {first_slot_col} BIGINT",
        )
        keyed_docs = documents.withColumns(
            {key_col: expr(_SORT_KEY_SQL), "size": expr(_RECORD_SIZE_SQL)}
        ).drop("shard")
        docs_with_range = keyed_docs.withColumn(
            range_col, _range_index(self.splitters, col(key_col))
        )
        slot = (
            col(first_slot_col)
            + row_number().over(Window.partitionBy(range_col).orderBy(key_col))
            - 1
        )
        sharded_docs = docs_with_range.join(
            broadcast(range_lookup), range_col
        ).withColumn("slot", slot)
        return sharded_docs.drop(key_col, range_col, first_slot_col)


def assign_shards(documents: DataFrame, num_shards: int) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns to the documents; see :func:`plan_shards`."""
    return plan_shards(documents, num_shards).assign(documents)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write one new directory per shard, with each file sorted by slot and no extra shuffle."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def plan_shards(
    documents: DataFrame,
    num_shards: int,
    tolerance: float = 0.005,
    range_bytes: int = 512 << 20,
) -> ShardPlan:
    """Choose splitters that produce ``num_shards`` shards of approximately equal byte size.

    A record's size is its UTF-8 length (0 if null) plus ``RECORD_OVERHEAD``. Shard sizes deviate
    from the mean by at most ``tolerance`` times the mean or the largest record size, whichever is
    greater. Duplicate texts share a shard unless their total size exceeds that margin. Rows with
    the same id and text always share a shard and count as one record for the margin. Small inputs
    may leave some shards empty.

    The driver holds a few keys per range, where a range is 1/32 of a shard or ``range_bytes``.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    key_stats = store(
        summarize(
            documents,
            [f"{_SORT_KEY_SQL} AS key"],
            rows="count(*)",
            size=f"sum({_RECORD_SIZE_SQL})",
        )
    )
    splitters = np.array([], _WHOLE_KEY)
    range_stats = _compute_range_stats(key_stats, splitters)
    total_bytes = int(range_stats["size"].sum())
    margin = max(tolerance * total_bytes / num_shards, range_stats["largest"].max())
    split_counts = np.array(
        [
            (
                max(_RANGES_PER_SHARD * num_shards, 2 * total_bytes // range_bytes)
                if total_bytes
                else 0
            )
        ]
    )
    attempt = 0
    while split_counts.any():
        attempt += 1
        splitters = np.union1d(
            splitters,
            _split_ranges(key_stats, splitters, range_stats, split_counts, attempt),
        )
        range_stats = _compute_range_stats(key_stats, splitters)
        split_counts = _PARTS_PER_SPLIT * _find_oversized_ranges(
            range_stats, num_shards, tolerance, margin, range_bytes
        )

    sizes = range_stats["size"].to_numpy()
    row_offsets = arrays.sizes_to_offsets(range_stats["rows"].to_numpy())[:-1]
    midpoints = (np.cumsum(sizes) - sizes / 2) / max(total_bytes, 1)
    shard_ids = np.minimum(midpoints * num_shards, num_shards - 1).astype(int)
    first_slots = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    return ShardPlan(splitters, shard_ids, first_slots)


def _range_index(splitters: np.ndarray, key: Column) -> Column:
    def find_range_indices(keys: pa.Array) -> pa.Array:
        indices = np.searchsorted(
            splitters, arrays.text_bytes(keys)[0].view(_WHOLE_KEY), "right"
        )
        return pa.array(indices, pa.int32())

    return arrow_udf(find_range_indices, "INT")(key).alias("range")


def _compute_range_stats(key_stats: DataFrame, splitters: np.ndarray) -> pd.DataFrame:
    """Return one row of exact statistics per range, in range order."""
    range_stats = summarize(
        key_stats.select("*", _range_index(splitters, col("key"))),
        ["range"],
        rows="sum(rows)",
        size="sum(size)",
        largest="max(size DIV rows)",
        texts_differ="CAST(left(min(key), 16) < left(max(key), 16) AS INT)",
        keys_differ="CAST(min(key) < max(key) AS INT)",
    )
    stats_by_range = range_stats.toArrow().to_pandas().set_index("range")
    return stats_by_range.reindex(range(len(splitters) + 1), fill_value=0)


def _find_oversized_ranges(
    range_stats: pd.DataFrame,
    num_shards: int,
    tolerance: float,
    margin: float,
    range_bytes: int,
) -> np.ndarray:
    """Flag splittable ranges that exceed ``range_bytes`` or the size limit at a shard boundary."""
    sizes = range_stats["size"].to_numpy()
    shard_bytes = sizes.sum() / num_shards
    edges = arrays.sizes_to_offsets(sizes) / shard_bytes
    crosses_boundary = np.floor(edges[:-1]) + 1 < np.minimum(edges[1:], num_shards)
    size_limits = np.where(range_stats["texts_differ"], tolerance * shard_bytes, margin)
    is_oversized = (sizes > range_bytes) | (crosses_boundary & (sizes > size_limits))
    return is_oversized & (range_stats["keys_differ"].to_numpy() > 0)


def _split_ranges(
    key_stats: DataFrame,
    splitters: np.ndarray,
    range_stats: pd.DataFrame,
    split_counts: np.ndarray,
    attempt: int,
) -> np.ndarray:
    """Sample new splitters that divide each range into about ``split_counts`` equal-sized parts."""
    ranges_to_split = np.flatnonzero(split_counts)
    rates_per_byte = (
        _SAMPLES_PER_PART
        * split_counts[ranges_to_split]
        / range_stats["size"].to_numpy()[ranges_to_split]
    )
    rate_lookup = create_dataframe(
        key_stats.sparkSession,
        zip(ranges_to_split, rates_per_byte, strict=True),
        "range INT, rate DOUBLE",
    )
    keys_with_range = key_stats.select("*", _range_index(splitters, col("key")))
    sampled_keys = keys_with_range.join(broadcast(rate_lookup), "range").where(
        f"xxhash64(key, {attempt}) / power(2, 64) + 0.5 < size * rate"
    )
    weighted_keys = sampled_keys.selectExpr(
        "key", "range", "greatest(size * rate, 1) AS weight"
    )
    sample = weighted_keys.toArrow().sort_by("key")
    range_ids = sample["range"].to_numpy()
    weights = sample["weight"].to_numpy()
    at_quantile = arrays.change_mask(
        np.cumsum(weights) // _SAMPLES_PER_PART
    ) | arrays.change_mask(range_ids)
    quantile_keys = np.array(sample["key"].filter(at_quantile).to_pylist(), _WHOLE_KEY)

    # In ranges with several texts, split before and after the text hash to keep duplicates together.
    texts_differ = range_stats["texts_differ"].to_numpy()[range_ids[at_quantile]] > 0
    text_hashes = quantile_keys[texts_differ].astype(_TEXT_PART)
    return np.concatenate(
        [quantile_keys[~texts_differ], text_hashes, np.strings.add(text_hashes, b"~")]
    )
