"""Search the LSH forest in tiles of bounded size.

Texts are partitioned into blocks that co-locate neighbours. A *tile* is one block, or a pair of
blocks restricted to the texts in their shared subtrees. Each candidate pair belongs to exactly one
tile, so links are counted once. A tile outputs one row per text, never per pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from spokecast.llm import arrays
from spokecast.llm.corpus import store
from spokecast.llm.lsh_forest import LABEL_DTYPE, JoinSettings, ShingleSets, Tries
from spokecast.llm.words import TokenizedBatch
from spokecast.operators.frames import summarize


def search_tiles(
    texts: DataFrame, subtrees: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find similar texts and return one row per tile and linked text.

    Each row has the text's component ``root``, its number of ``links`` and its ``best`` similarity.
    """
    blocks = _assign_blocks(texts, subtrees, settings)
    blocks_by_node = store(
        summarize(subtrees.join(blocks, "text_no"), ["node"], met="collect_set(block)")
    )
    candidate_blocks = summarize(
        subtrees.join(blocks_by_node, "node"),
        ["text_no"],
        met="array_distinct(flatten(collect_set(met)))",
    )
    texts_with_blocks = candidate_blocks.join(blocks, "text_no").join(texts, "text_no")
    tile_rows = texts_with_blocks.withColumn("met", explode("met")).selectExpr(
        "least(block, met) AS low",
        "greatest(block, met) AS high",
        "block",
        "text_no",
        "copies",
        "paths",
        "text",
    )
    # Tile sizes are skewed. Range partitioning balances rows across tasks, whereas hash
    # partitioning can put several large tiles in one partition.
    tiles = tile_rows.repartitionByRange("low", "high").groupBy("low", "high")
    tile_results = tiles.applyInArrow(
        lambda tile: _aggregate_links(tile, *_find_tile_links(tile, settings)),
        "text_no BIGINT, root BIGINT, links BIGINT, best DOUBLE",
    )
    return store(tile_results)


def _assign_blocks(
    texts: DataFrame, subtrees: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Assign each text to a block, returning ``text_no, block``.

    Any assignment yields the same links; a good one shuffles each text only once. Texts are
    grouped by ``home``, the minimum ``text_no`` within two hops through shared subtrees. Small
    groups share blocks, while a large group is salted across dedicated blocks.
    """
    one_hop_min = summarize(subtrees, ["text_no"], home="min(leader)")
    node_min = store(
        summarize(subtrees.join(one_hop_min, "text_no"), ["node"], home="min(home)")
    )
    text_groups = summarize(
        subtrees.join(node_min, "node"), ["text_no"], home="min(home)"
    )
    load_expr = (
        f"greatest(1D / {settings.block_texts}, size / {settings.block_bytes}) AS load"
    )
    text_loads = store(
        text_groups.join(texts.selectExpr("text_no", load_expr), "text_no")
    )
    num_shared_blocks = math.ceil(text_loads.agg(F.sum("load")).first()[0] or 1)
    group_loads = store(summarize(text_loads, ["home"], total="sum(load)"))
    block_expr = (
        "IF(total > 0.125, xxhash64(home, pmod(xxhash64(text_no), ceil(total))),"
        f" pmod(xxhash64(home), {num_shared_blocks})) AS block"
    )
    return store(text_loads.join(group_loads, "home").selectExpr("text_no", block_expr))


def _find_tile_links(tile: pa.Table, settings: JoinSettings) -> list[np.ndarray]:
    """Return both row indices and the similarity of each link between the low and high blocks."""
    forest = settings.forest
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    labels = arrays.text_bytes(tile["paths"].combine_chunks())[0].view(LABEL_DTYPE)
    tries = Tries(labels.reshape(-1, forest.trees, forest.depth))
    shingle_sets = ShingleSets(
        TokenizedBatch.of(tile["text"].combine_chunks()), settings.shingle_words
    )

    sizes = shingle_sets.sizes[left][:, None], shingle_sets.sizes[right]
    is_pending = np.minimum(*sizes) / np.maximum(*sizes) >= settings.threshold
    if tile["low"][0] == tile["high"][0]:
        is_pending = np.triu(is_pending, 1)
    matches = []
    for prefix_length in settings.prefixes():
        rows, columns = np.nonzero(
            is_pending & tries.matches(left, right, prefix_length)
        )
        is_pending[rows, columns] = False
        similarity = shingle_sets.jaccard(left[rows], right[columns])
        is_match = similarity >= settings.threshold
        matches.append(
            (left[rows[is_match]], right[columns[is_match]], similarity[is_match])
        )
        if not is_pending.any():
            break
    return [np.concatenate(parts) for parts in zip(*matches, strict=True)]


def _aggregate_links(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, similarity: np.ndarray
) -> pa.Table:
    """Aggregate a tile's links into one row per linked text."""
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    link_counts = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    max_similarity = np.zeros(len(tile))
    roots = np.arange(len(tile))
    np.maximum.at(max_similarity, src, np.tile(similarity, 2))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    text_ids = tile["text_no"].to_numpy()
    result = pa.table(
        {
            "text_no": text_ids,
            "root": text_ids[roots],
            "links": link_counts,
            "best": max_similarity,
        }
    )
    return result.filter(link_counts > 0)
