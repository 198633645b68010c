"""Self-join a corpus on the Jaccard similarity of word shingles, using an LSH forest.

1. Exact duplicates (texts with the same words) are counted and collapsed into one text.
2. The tries are truncated at the shortest prefix the search may need. A text that shares no
   subtree with another has no candidate matches, so its content is never shuffled.
3. Skewed subtrees are pruned; see :mod:`~spokecast.llm.jaccard_crowds`.
4. The remaining texts are searched in tiles; see :mod:`~spokecast.llm.jaccard_tiles`. Each tile
   sorts its tries and matches full paths first. It shortens the prefix until the target recall is
   reached or no unchecked pairs remain, and verifies each match against the actual shingles.
5. The connected components of all tiles are merged into clusters.

Near-duplicates that share edits in many different combinations are not pruned. Counting their
links takes a quadratic number of comparisons, spread over a quadratic number of tiles.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    struct,
    when,
)

from spokecast.llm import arrays
from spokecast.llm.corpus import (
    MAX_ID,
    ROW_KEY,
    select_with_row_key,
    store,
    make_text_udf,
)
from spokecast.llm.jaccard_crowds import find_representatives
from spokecast.llm.jaccard_tiles import search_tiles
from spokecast.llm.lsh_forest import LABEL_DTYPE, JoinSettings
from spokecast.llm.words import TokenizedBatch
from spokecast.operators.components import connected_components
from spokecast.operators.frames import summarize

DEFAULT_SETTINGS = JoinSettings()


def find_duplicate_clusters(
    documents: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``best_jaccard`` per input row.

    ``n_links`` counts the other rows that meet the similarity threshold, including duplicate texts
    and repeated rows; ``best_jaccard`` is null if there are none. A cluster is a connected
    component of these links, and ``class_id`` is its minimum id (null if it has no ids).

    Texts are tokenized by :mod:`~spokecast.llm.words`. A text shorter than a shingle forms a single
    shingle. A text without words matches only identical texts, and null text matches nothing.
    """
    return _assign_clusters(documents, settings).selectExpr(
        "doc_id",
        f"nullif(first.doc_key, {MAX_ID}) AS class_id",
        "n_links",
        "best_jaccard",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep the lowest-id row of each :func:`find_duplicate_clusters` cluster, with all columns."""
    clusters = _assign_clusters(documents, settings)
    canonical_keys = store(
        clusters.filter("first = struct(doc_key, text_key)").select(*ROW_KEY)
    )
    rows = select_with_row_key(documents, struct("*").alias("row")).dropDuplicates(
        ROW_KEY
    )
    return rows.join(canonical_keys.distinct(), ROW_KEY, "left_semi").select("row.*")


def _assign_clusters(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row's key and link statistics, with its cluster's minimum key as ``first``."""
    signature_udf = make_text_udf(
        lambda texts: _compute_signatures(texts, settings),
        "digest BINARY, paths BINARY",
    )
    with_size = select_with_row_key(
        documents, "doc_id", octet_length("text").alias("size"), "text"
    )
    with_signature = with_size.withColumn("sketch", signature_udf("text"))
    rows = store(with_signature.select(*ROW_KEY, "doc_id", "size", "sketch.*"))
    deduplicated = summarize(
        rows.filter("size IS NOT NULL"),
        ["digest"],
        copies="count(*)",
        first="min(struct(doc_key, text_key, size, paths))",
    )
    numbered = deduplicated.selectExpr(
        "monotonically_increasing_id() AS text_no", "*", "first.*"
    )
    texts = store(numbered.drop("first"))

    members = store(_find_linked_texts(documents, texts, settings))
    clustered = members.join(
        store(summarize(members, ["root"], first="min(own)")), "root"
    )
    return rows.join(clustered, "digest", "left").selectExpr(
        *ROW_KEY,
        "doc_id",
        "coalesce(first, struct(doc_key, text_key)) AS first",
        "coalesce(n_links, 0) AS n_links",
        "best_jaccard",
    )


def _find_linked_texts(
    documents: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return distinct texts that have an exact or near duplicate, with their cluster's ``root``."""
    subtrees = _find_shared_subtrees(texts, settings)
    candidate_metadata = texts.drop("digest").join(subtrees, "text_no", "left_semi")
    candidates = store(
        select_with_row_key(documents, "text")
        .join(candidate_metadata, ROW_KEY)
        .dropDuplicates(ROW_KEY)
    )
    representatives = find_representatives(candidates, settings)
    pruned_texts = representatives.filter("stand_in IS DISTINCT FROM text_no")
    weighted_candidates = candidates.join(representatives, "text_no", "left")
    tile_results = search_tiles(
        weighted_candidates.withColumn("copies", coalesce("all_copies", "copies")),
        store(subtrees.join(pruned_texts, "text_no", "left_anti")),
        settings,
    )

    roots = connected_components(tile_results, "text_no", "root").toDF(
        "searched", "root"
    )
    link_stats = summarize(
        tile_results, ["text_no AS searched"], links="sum(links)", best="max(best)"
    )
    group_meets_threshold = col("twin_jaccard") >= settings.threshold
    intra_group_links = when(
        group_meets_threshold, col("all_copies") - col("copies")
    ).otherwise(0)
    return (
        texts.join(representatives, "text_no", "left")
        .withColumns(
            {"searched": coalesce("stand_in", "text_no"), "to_twins": intra_group_links}
        )
        .join(store(link_stats.join(roots, "searched", "left")), "searched", "left")
        .selectExpr(
            "digest",
            "IF(to_twins > 0 OR links > 0, coalesce(root, searched), text_no) AS root",
            "struct(doc_key, text_key) AS own",
            "copies - 1 + to_twins + coalesce(links, 0) AS n_links",
            "IF(copies > 1, 1D, greatest(best, IF(to_twins > 0, twin_jaccard, NULL))) best_jaccard",
        )
        .filter("n_links > 0")
    )


def _compute_signatures(texts: pa.Array, settings: JoinSettings) -> pa.Array:
    """Compute a digest and LSH paths from each text's words.

    A text without words gets a digest of its raw bytes and no paths.
    """
    words = TokenizedBatch.of(texts)
    digests = [
        (
            hashlib.sha256(words.phrase(start, count) or text.as_buffer()).digest()[:16]
            if text.is_valid
            else None
        )
        for text, start, count in zip(texts, words.firsts, words.counts, strict=False)
    ]
    paths = settings.forest.paths(words, settings.shingle_words)
    has_words = words.counts > 0
    return arrays.struct_array(
        digest=pa.array(digests, pa.binary()),
        paths=arrays.binary_array(
            paths[has_words], arrays.sizes_to_offsets(has_words * paths[0].nbytes)
        ),
    )


def _find_shared_subtrees(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``text_no, node, leader`` for subtrees that contain multiple texts.

    ``leader`` is the minimum ``text_no`` in the subtree.
    """
    path_bytes = settings.forest.depth * LABEL_DTYPE.itemsize
    prefix_bytes = settings.prefixes()[-1] * LABEL_DTYPE.itemsize
    tree_ids = explode(sequence(lit(0), lit(settings.forest.trees - 1)))
    text_trees = texts.filter("length(paths) > 0").withColumn("tree", tree_ids)
    node_expr = f"xxhash64(tree, substr(paths, tree * {path_bytes} + 1, {prefix_bytes})) AS node"
    text_nodes = text_trees.selectExpr("text_no", node_expr)
    node_stats = summarize(
        text_nodes, ["node"], leader="min(text_no)", is_shared="count(*) > 1"
    )
    return store(
        text_nodes.join(store(node_stats.filter("is_shared").drop("is_shared")), "node")
    )
