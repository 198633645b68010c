"""Detect benchmark contamination in training text and remove the affected spans or documents.

Benchmark windows (word n-grams) are indexed in a broadcast hash set. Every document window is
hashed and looked up, and each hit is verified by comparing the words. The corpus is not
shuffled. A benchmark above the broadcast limit is split into shards, with one scan per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from spokecast.llm import arrays
from spokecast.llm.corpus import ROW_KEY, select_with_row_key, store, make_text_udf
from spokecast.llm.words import TokenizedBatch
from spokecast.operators.frames import summarize, with_column_evaluated_once

WINDOW_WORDS = 10
# Maximum bytes of benchmark text per broadcast; the hash set is about six times as large.
BROADCAST_BYTES = 16 << 20

_HITS_SCHEMA = (
    f"n_words BIGINT, n_hit BIGINT, word_spans {arrays.SPANS_TYPE}, byte_spans {arrays.SPANS_TYPE},"
    " items ARRAY<STRING>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, hit spans and sorted ``items`` per input row.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive
    words of an item (see :mod:`~spokecast.llm.words`); a shorter item forms a single window. A
    document word is a hit if it falls within any occurrence of a window. ``word_spans`` and
    ``byte_spans`` are the maximal runs of hits, and ``items`` lists the ids, as strings, of the
    items with a matching window.

    Null text has no words, and an item without words has no windows. Items that share an id count
    as one item; an item with a null id produces hits but is not listed. Rows are evaluated
    independently, so ids may be null or duplicated.
    """
    scanned = _scan_documents(
        documents.select("doc_id", "text"), benchmark, window_words, broadcast_bytes
    )
    return scanned.select("row.doc_id", "hits.*")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows with no :func:`find_contamination` hits, preserving all columns."""
    scanned = _scan_documents(documents, benchmark, window_words, broadcast_bytes)
    return scanned.filter("hits.n_hit = 0").select("row.*")


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove contaminated spans from ``text``, preserving all rows, columns and nulls."""
    scanned = _scan_documents(documents, benchmark, window_words, broadcast_bytes)
    cleaned_text = make_text_udf(_remove_spans, "BINARY")(
        "row.text", "hits.byte_spans"
    ).cast("string")
    text = when(col("row.text").isNotNull(), cleaned_text)
    return scanned.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> DataFrame:
    """Return each input ``row`` with its ``hits``. The last shard's scan merges in earlier hits."""
    rows = select_with_row_key(documents, struct("*").alias("row"))
    unannotated = rows.selectExpr(
        "*",
        f"CAST(NULL AS {arrays.SPANS_TYPE}) AS spans",
        "CAST(NULL AS ARRAY<STRING>) AS items",
    )
    *earlier_shards, last_shard = _split_benchmark(benchmark, broadcast_bytes)
    shard_hits = []
    for shard in earlier_shards:
        windows = _broadcast_windows(shard, window_words)
        hits = with_column_evaluated_once(
            unannotated, "hits", _hits_column(windows)
        ).filter("hits.n_hit > 0")
        shard_hits.append(
            store(hits.select(*ROW_KEY, "hits.word_spans", "hits.items").distinct())
        )
        windows.destroy()
    annotated = unannotated
    if shard_hits:
        prior_hits = summarize(
            reduce(DataFrame.unionByName, shard_hits),
            ROW_KEY,
            spans="flatten(collect_list(word_spans))",
            items="flatten(collect_list(items))",
        )
        annotated = rows.join(prior_hits, ROW_KEY, "left")
    return with_column_evaluated_once(
        annotated, "hits", _hits_column(_broadcast_windows(last_shard, window_words))
    )


def _split_benchmark(benchmark: DataFrame, broadcast_bytes: int) -> list[DataFrame]:
    """Hash-partition the benchmark into shards that each fit the limit or hold a single row."""
    items = store(
        benchmark.selectExpr("CAST(item_id AS STRING) AS item_id", "text").distinct()
    )
    num_shards = 1
    while True:
        shard_expr = f"pmod(xxhash64(item_id, text), {num_shards})"
        size_expr = (
            "IF(count(*) > 1, sum(octet_length(concat_ws(' ', item_id, text))), 0)"
        )
        max_shard_bytes = (
            summarize(items, [shard_expr], size=size_expr).agg(F.max("size")).first()[0]
            or 0
        )
        if max_shard_bytes <= broadcast_bytes:
            shard_ids = sorted(
                row[0] for row in items.selectExpr(shard_expr).distinct().collect()
            )
            return [
                items.filter(f"{shard_expr} = {shard_id}")
                for shard_id in shard_ids or [0]
            ]
        num_shards = math.ceil(1.1 * num_shards * max_shard_bytes / broadcast_bytes)


def _broadcast_windows(items: DataFrame, window_words: int) -> Broadcast:
    """Broadcast the window index: per width, sorted hashes and a bitmap to reject most misses."""
    table = items.toArrow()
    words = TokenizedBatch.of(table["text"].combine_chunks())
    word_hashes, by_width = words.hashes(), {}
    widths = np.minimum(words.counts, window_words)
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        starts = arrays.ranges(
            words.firsts[:-1][has_width], words.counts[has_width] - width + 1
        )
        hashes = arrays.window_hashes(word_hashes, width)[starts]
        shift = 64 - max(len(hashes).bit_length() + 3, 18)
        bitmap = np.zeros(1 << (64 - shift), bool)
        bitmap[hashes >> shift] = True
        order = np.argsort(hashes)
        by_width[width] = (hashes[order], starts[order].astype(np.int32), bitmap, shift)
    windows = SimpleNamespace(
        by_width=by_width, words=vars(words), item_ids=table["item_id"].to_pylist()
    )
    return items.sparkSession.sparkContext.broadcast(windows)


def _hits_column(windows: Broadcast) -> Column:
    return make_text_udf(partial(_mark_hits, windows), _HITS_SCHEMA)(
        "row.text", "spans", "items"
    )


def _find_window_matches(
    windows: SimpleNamespace, words: TokenizedBatch
) -> Iterator[tuple[int, int, frozenset]]:
    """Yield the start word index, width and item ids of each verified benchmark window match."""
    word_hashes = words.hashes()
    item_words = TokenizedBatch(**windows.words)
    for width, (item_hashes, item_starts, bitmap, shift) in windows.by_width.items():
        starts = words.window_starts(width)
        hashes = arrays.window_hashes(word_hashes, width)[starts]
        is_candidate = bitmap[(hashes >> shift).view(np.int64)]
        starts = starts[is_candidate]
        hashes = hashes[is_candidate]
        lows = np.searchsorted(item_hashes, hashes)
        highs = np.searchsorted(item_hashes, hashes, "right")
        ids_by_phrase: dict[bytes, frozenset] = {}
        for start, low, high in np.column_stack([starts, lows, highs])[
            lows < highs
        ].tolist():
            phrase = words.phrase(start, width)
            if phrase not in ids_by_phrase:
                candidate_starts = item_starts[low:high]
                match_starts = [
                    pos
                    for pos in candidate_starts
                    if item_words.phrase(pos, width) == phrase
                ]
                rows = np.searchsorted(item_words.firsts, match_starts, "right") - 1
                ids_by_phrase[phrase] = frozenset(windows.item_ids[row] for row in rows)
            if ids_by_phrase[phrase]:
                yield start, width, ids_by_phrase[phrase]


def _mark_hits(
    windows: Broadcast, texts: pa.Array, spans: pa.Array, items: pa.Array
) -> pa.Array:
    """Merge one shard's hits with the word ``spans`` and ``items`` from earlier shards."""
    words = TokenizedBatch.of(texts)
    word_to_row = arrays.sizes_to_row_indices(words.counts)
    is_hit = arrays.spans_to_mask(spans, words.firsts)
    item_sets = [{frozenset(prior_ids or ())} for prior_ids in items.to_pylist()]
    for start, width, item_ids in _find_window_matches(windows.value, words):
        is_hit[start : start + width] = True
        item_sets[word_to_row[start]].add(item_ids)

    rows, starts, ends = arrays.find_true_runs(is_hit, words.firsts)
    text_offsets = arrays.text_bytes(texts)[1][rows]
    byte_spans = arrays.struct_array(
        start=words.origins[starts] - text_offsets,
        end=words.origins[ends - 1] + words.sizes[ends - 1] - text_offsets,
    )
    sorted_item_ids = [sorted(frozenset().union(*sets) - {None}) for sets in item_sets]
    return arrays.struct_array(
        n_words=words.counts,
        n_hit=np.bincount(word_to_row[is_hit], minlength=len(texts)),
        word_spans=arrays.mask_to_spans(is_hit, words.firsts),
        byte_spans=arrays.list_array(rows, byte_spans, len(texts)),
        items=pa.array(sorted_item_ids, pa.list_(pa.string())),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = arrays.text_bytes(texts)
    return arrays.remove_masked_bytes(
        data, offsets, arrays.spans_to_mask(spans, offsets)
    )
