"""Exact substring deduplication across a corpus using suffix arrays.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). Suffixes that
share their first ``length`` bytes, their *window*, are adjacent in a suffix array. The full array
does not fit on one machine, so suffixes are partitioned into blocks that co-locate equal windows:

1. A window's *anchor* is its minimizer (lowest-hash substring), so equal windows have equal
   anchors. Consecutive windows usually share an anchor and are shuffled as one *segment* of text.
2. Anchors are counted. Windows whose anchor occurs only once are unique and skip the shuffle.
3. The remaining segments are partitioned into blocks by anchor. Each block's suffix array is built
   one bucket at a time, and in each run of equal windows all but the earliest are repeats.
4. Skewed anchors are salted across several blocks. The earliest windows from each of those blocks
   go through another pass, which uses longer anchors to separate them.

Anchors only control partitioning; repeats are detected by comparing bytes. For exact duplicate
documents only the first is sorted, since it already contains every window of the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from spokecast.llm import arrays
from spokecast.llm.corpus import ROW_KEY, select_with_row_key, store, make_text_udf
from spokecast.llm.suffix_array import SuffixSorter
from spokecast.operators.frames import summarize

# A piece is a byte range of a document: the full text at first, an unresolved part in later passes.
_PIECE_KEY = [*ROW_KEY, "offset"]
_PIECE_SCHEMA = "doc_key BIGINT, text_key BIGINT, offset BIGINT"
_STRIDE = 1 << 15
_BUCKET_SUFFIXES = 1 << 15


def remove_repeats(
    documents: DataFrame, length: int = 100, block_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that has an earlier occurrence.

    Occurrences are ordered by document id, then by start offset. Substrings may overlap, never
    cross documents, and are matched against the original input. Returns one row per input row:
    ``doc_id``, ``n_bytes``, the maximal ``removed`` spans of UTF-8 bytes, the ``kept`` bytes, and
    those bytes decoded as ``text``, where a partially removed character becomes U+FFFD.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as
    one document and get the same result; different texts with the same id are ordered by hash.
    """
    if length < 1 or block_bytes < 32 * length:
        raise ValueError(
            "length must be positive, and block_bytes at least 32 times as large"
        )
    data = coalesce(col("text").cast("binary"), lit(b"")).alias("data")
    keyed_docs = select_with_row_key(
        documents, "doc_id", lit(0).cast("long").alias("offset"), data
    )
    repeated_spans = _find_repeated_spans(
        keyed_docs.drop("doc_id"), length, block_bytes
    )
    spans_by_doc = summarize(
        repeated_spans, ROW_KEY, spans="collect_list(struct(offset AS start, end))"
    )
    remove_spans_udf = make_text_udf(
        _remove_spans, f"removed {arrays.SPANS_TYPE}, kept BINARY"
    )
    results = keyed_docs.join(store(spans_by_doc), ROW_KEY, "left").withColumn(
        "result", remove_spans_udf("data", "spans")
    )
    return results.selectExpr(
        "doc_id",
        "CAST(length(data) AS BIGINT) AS n_bytes",
        "result.*",
        "make_valid_utf8(CAST(result.kept AS STRING)) AS text",
    )


def _find_repeated_spans(pieces: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """Return byte spans ``[offset, end)`` that together cover all repeated windows."""
    duplicate_spans = _find_duplicate_text_spans(pieces, length)
    span_dfs = [duplicate_spans]
    for anchor_length in chain(
        [length // 3 or 1, 5 * length // 6 or 1], repeat(length)
    ):
        pass_results = _sort_pass(
            pieces, length, anchor_length, block_bytes, leave_out=duplicate_spans
        )
        span_dfs.append(
            pass_results.filter("is_repeat").select(*duplicate_spans.columns)
        )
        pieces = pass_results.filter("NOT is_repeat").select(*_PIECE_KEY, "data")
        if pieces.isEmpty():
            break
    return reduce(DataFrame.unionByName, span_dfs)


def _find_duplicate_text_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return a full-text span for each duplicate of an earlier text of at least ``length`` bytes."""
    digests = store(
        texts.filter(F.length("data") >= length).selectExpr(
            *_PIECE_KEY,
            "CAST(length(data) AS BIGINT) AS end",
            "unhex(sha2(data, 256)) AS digest",
        )
    )
    groups = summarize(digests, ["digest"], first="min(doc_key)", last="max(doc_key)")
    duplicates = digests.join(store(groups.filter("first < last")), "digest").filter(
        "doc_key > first"
    )
    return store(duplicates.select(*_PIECE_KEY, "end"))


def _sort_pass(
    pieces: DataFrame,
    length: int,
    anchor_length: int,
    block_bytes: int,
    leave_out: DataFrame,
) -> DataFrame:
    """Run one suffix-sorting pass, returning repeated spans and pieces with unresolved windows."""
    segments = pieces.mapInArrow(
        partial(_find_segments, length=length, anchor_length=anchor_length),
        f"{_PIECE_SCHEMA}, anchor BIGINT, start BIGINT, size BIGINT, occurrences BIGINT",
    )
    anchor_stats = summarize(
        segments,
        ["anchor"],
        is_shared="sum(occurrences) > 1",
        parts=f"ceil(sum(size) / {block_bytes // 8})",
    )
    shared_segments = segments.drop("occurrences").join(
        store(anchor_stats.filter("is_shared")), "anchor"
    )
    salted_key_sql = (
        "xxhash64(anchor, pmod(xxhash64(doc_key, text_key, offset + start), parts))"
    )
    segments_sql = f"collect_set(struct(start, size, {salted_key_sql} AS route, parts > 1 AS is_split))"
    segments_by_piece = summarize(
        shared_segments, _PIECE_KEY, segments=segments_sql, size="sum(size)"
    )
    candidates = store(segments_by_piece.join(leave_out, _PIECE_KEY, "left_anti"))
    num_blocks = math.ceil(
        (candidates.agg(F.sum("size")).first()[0] or 1) / block_bytes
    )
    candidate_pieces = pieces.join(candidates.drop("size"), _PIECE_KEY).dropDuplicates(
        _PIECE_KEY
    )
    block_segments = candidate_pieces.mapInArrow(
        partial(_copy_segments, blocks=num_blocks),
        f"{_PIECE_SCHEMA}, data BINARY, block BIGINT, is_split BOOLEAN",
    )
    results = block_segments.groupBy("block").applyInArrow(
        lambda block: _find_block_repeats(block, length),
        f"{_PIECE_SCHEMA}, end BIGINT, is_repeat BOOLEAN, data BINARY",
    )
    return store(results)


def _piece_keys(
    pieces: pa.RecordBatch, rows: np.ndarray, shift: np.ndarray | int = 0
) -> dict:
    """Return the key columns of the given rows, with ``shift`` added to their offsets."""
    keys = {name: pieces[name].to_numpy()[rows] for name in _PIECE_KEY}
    return {**keys, "offset": keys["offset"] + shift}


def _find_segments(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Group each piece's consecutive windows by anchor and count the anchor's occurrences."""
    for batch in batches:
        data, offsets = arrays.text_bytes(batch["data"])
        window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
        stride_counts = -(-window_counts // _STRIDE)
        rows = arrays.sizes_to_row_indices(stride_counts)
        starts = offsets[rows] + _STRIDE * arrays.ranges(
            np.zeros_like(stride_counts), stride_counts
        )
        ends = np.minimum(starts + _STRIDE, (offsets[:-1] + window_counts)[rows])
        for chunk in arrays.slice_by_size(np.diff(starts, append=len(data)), _STRIDE):
            chunk_offset = starts[chunk.start]
            text = data[chunk_offset : ends[chunk.stop - 1] + length - 1]
            anchor_run_starts, anchors = _find_anchor_runs(text, length, anchor_length)
            boundaries = np.unique(
                np.concatenate(
                    [anchor_run_starts + chunk_offset, starts[chunk], ends[chunk]]
                )
            )
            stride_ids = (
                chunk.start
                + np.searchsorted(starts[chunk], boundaries[:-1], "right")
                - 1
            )
            in_bounds = boundaries[:-1] < ends[stride_ids]
            stride_ids = stride_ids[in_bounds]
            run_starts = boundaries[:-1][in_bounds]
            run_sizes = np.diff(boundaries)[in_bounds]
            run_anchors = anchors[
                np.searchsorted(anchor_run_starts, run_starts - chunk_offset, "right")
                - 1
            ]
            # Periodic text repeats the same anchor every few bytes, so merge those adjacent runs.
            first_runs = np.flatnonzero(
                arrays.change_mask(run_anchors) | arrays.change_mask(stride_ids)
            )
            segment_rows = rows[stride_ids[first_runs]]
            yield pa.record_batch(
                {
                    **_piece_keys(batch, segment_rows),
                    "anchor": run_anchors[first_runs].view(np.int64),
                    "start": run_starts[first_runs] - offsets[segment_rows],
                    "size": np.add.reduceat(run_sizes, first_runs) + length - 1,
                    "occurrences": np.diff(first_runs, append=len(run_starts)),
                }
            )


def _find_anchor_runs(
    text: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the anchor hash at each."""
    hashes = arrays.window_hashes(text, anchor_length)
    position_mask = np.uint64(2**32 - 1)
    packed_keys = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    min_keys = arrays.sliding_min(packed_keys, length - anchor_length + 1)
    run_starts = np.flatnonzero(arrays.change_mask(min_keys))
    return run_starts, hashes[min_keys[run_starts] & position_mask]


def _copy_segments(
    batches: Iterator[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of each piece's segments and assign each segment to a block."""
    for batch in batches:
        data, offsets = arrays.text_bytes(batch["data"])
        rows = arrays.sizes_to_row_indices(arrays.list_sizes(batch["segments"]))
        starts, sizes, salted_keys, is_split = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["segments"].flatten().flatten()
        )
        for chunk in arrays.slice_by_size(sizes, arrays.BATCH_BYTES):
            yield pa.record_batch(
                {
                    **_piece_keys(batch, rows[chunk], starts[chunk]),
                    "data": _extract_byte_ranges(
                        data, offsets[rows[chunk]] + starts[chunk], sizes[chunk]
                    ),
                    "block": salted_keys[chunk] % blocks,
                    "is_split": is_split[chunk],
                }
            )


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return arrays.binary_array(
        data[arrays.ranges(starts, sizes)], arrays.sizes_to_offsets(sizes)
    )


def _find_block_repeats(block: pa.Table, length: int) -> pa.Table:
    """Return a block's repeated spans, plus salted anchors' earliest windows for the next pass."""
    sorted_block = block.sort_by([(name, "ascending") for name in _PIECE_KEY])
    [segments] = sorted_block.combine_chunks().to_batches()
    text, offsets = arrays.text_bytes(segments["data"])
    is_window_start = arrays.coverage_mask(
        offsets[:-1], offsets[1:] - length + 1, len(text)
    )
    is_earliest = _flag_earliest_windows(text, np.flatnonzero(is_window_start), length)
    is_split = np.repeat(
        segments["is_split"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )

    def build_span_table(mask: np.ndarray, is_repeat: bool) -> pa.Table:
        rows, starts, ends = arrays.find_true_runs(mask, offsets)
        keys = _piece_keys(segments, rows, starts - offsets[rows])
        sizes = ends - starts + length - 1
        return pa.table(
            {
                **keys,
                "end": keys["offset"] + sizes,
                "is_repeat": np.full(len(rows), is_repeat),
                "data": _extract_byte_ranges(
                    text, starts, np.zeros_like(sizes) if is_repeat else sizes
                ),
            }
        )

    return pa.concat_tables(
        [
            build_span_table(is_window_start & ~is_earliest, True),
            build_span_table(is_earliest & is_split, False),
        ]
    )


def _flag_earliest_windows(
    text: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Flag the smallest start offset in each run of equal windows in the suffix array."""
    windows = arrays.sliding_byte_view(text, f"S{length}")
    is_earliest = np.zeros(len(text), bool)
    carryover = starts[:0]
    for bucket in SuffixSorter(text).sorted_buckets(starts, _BUCKET_SUFFIXES):
        suffixes = np.concatenate([carryover, bucket])
        run_starts = np.flatnonzero(arrays.string_change_mask(windows[suffixes]))
        min_offsets = np.minimum.reduceat(suffixes, run_starts)
        is_earliest[min_offsets[:-1]] = True
        carryover = min_offsets[-1:]
    is_earliest[carryover] = True
    return is_earliest


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = arrays.text_bytes(texts)
    is_removed = arrays.spans_to_mask(spans, offsets)
    return arrays.struct_array(
        removed=arrays.mask_to_spans(is_removed, offsets),
        kept=arrays.remove_masked_bytes(data, offsets, is_removed),
    )
