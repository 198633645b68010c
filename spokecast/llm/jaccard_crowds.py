"""Prune skewed subtrees of the LSH forest without losing any similarity links.

Boilerplate and templates put large numbers of texts under one node, where pairwise comparison
would take quadratic time. A shingle is *exclusive* if it occurs in only one candidate. Counting
shingles takes linear time and handles the two common causes of skew:

* A text with too many exclusive shingles cannot reach the threshold with any other. This covers
  texts that only share a passage.
* *Equivalent texts* differ only in exclusive shingles and have the same number of them. Any other
  text is equally similar to each, so one can represent the group. This covers templated texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col

from spokecast.llm import arrays
from spokecast.llm.corpus import store, make_text_udf
from spokecast.llm.lsh_forest import JoinSettings, shingle_hashes
from spokecast.llm.words import TokenizedBatch
from spokecast.operators.frames import summarize


def find_representatives(candidates: DataFrame, settings: JoinSettings) -> DataFrame:
    """Map each candidate to its representative, ``stand_in`` (null if it cannot match any text).

    ``all_copies`` counts the rows of all equivalent texts, including the candidate itself, and
    ``twin_jaccard`` is the Jaccard similarity between any two of those texts.
    """
    shingle_udf = make_text_udf(
        lambda texts: _hash_shingles(texts, settings.shingle_words), "ARRAY<BIGINT>"
    )
    distinct_shingles = array_distinct(shingle_udf("text")).alias("shingles")
    shingle_sets = store(candidates.select("text_no", "copies", distinct_shingles))

    exploded = shingle_sets.selectExpr("text_no", "explode(shingles) AS shingle")
    shingle_counts = summarize(
        exploded, ["shingle"], text_no="min(text_no)", holders="count(*)"
    )
    exclusive_stats = summarize(
        shingle_counts.filter("holders = 1"),
        ["text_no"],
        own="count(*)",
        own_print="bit_xor(shingle)",
    )
    profiles = store(
        shingle_sets.join(exclusive_stats, "text_no", "left").selectExpr(
            "text_no",
            "copies",
            "size(shingles) AS total",
            "size(shingles) - coalesce(own, 0) AS shared",
            "aggregate(shingles, coalesce(own_print, 0L), (a, b) -> a ^ b) AS shared_print",
        )
    )
    group_keys = ["total", "shared", "shared_print"]
    eligible = profiles.filter(col("shared") / col("total") >= settings.threshold)
    groups = store(
        summarize(
            eligible, group_keys, stand_in="min(text_no)", all_copies="sum(copies)"
        )
    )
    representatives = profiles.join(groups, group_keys, "left").selectExpr(
        "text_no",
        "stand_in",
        "all_copies",
        "shared / (2 * total - shared) AS twin_jaccard",
    )
    return store(representatives)


def _hash_shingles(texts: pa.Array, width: int) -> pa.Array:
    hashes, counts = shingle_hashes(TokenizedBatch.of(texts), width)
    values = pa.array(arrays.mix64(hashes).view(np.int64))
    return arrays.list_array(arrays.sizes_to_row_indices(counts), values, len(texts))
