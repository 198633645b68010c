"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is assigned to a leaf. Leaves are packed
into *cells* of bounded size; an oversized leaf spans several. Each query traverses the tree in
best-bin-first order and is routed, in blocks, to the cells of the leaves it visits. The number of
leaves to visit is calibrated against brute-force results for a sample of queries, increasing
until recall meets the target with a margin. Unclustered vectors need a large share of the leaves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    mode,
    row_number,
    size,
    xxhash64,
)

from spokecast.llm import arrays
from spokecast.llm.corpus import store
from spokecast.llm.kmeans_tree import KMeansTree, l2_normalize
from spokecast.operators.frames import spread, summarize
from spokecast.sources.workspace import broadcast_if_small

_QUERY_BLOCK = 2048
_ROUTE_SCHEMA = "vec_id BIGINT, vector ARRAY<DOUBLE>, cell BIGINT, leaves ARRAY<INT>"
# Rounding error in a matrix product depends on element position, so all scores within this
# tolerance of the k-th best are recomputed.
_EPSILON = 1e-9


@dataclass(frozen=True)
class IndexLayout:
    """The k-means tree, the row count per leaf, and the row capacity of a cell."""

    tree: KMeansTree
    leaf_rows: np.ndarray
    cell_rows: int

    def visit(self, query: np.ndarray, min_leaves: int, rows: int) -> np.ndarray:
        """Return the first ``min_leaves`` non-empty leaves, or more to cover ``rows`` rows."""
        visited, row_count = [], 0
        for leaf in self.tree.best_bins_first(query):
            if self.leaf_rows[leaf]:
                visited.append(leaf)
                row_count += self.leaf_rows[leaf]
            if len(visited) >= min_leaves and row_count >= rows:
                break
        return np.array(visited, np.int32)


@dataclass(frozen=True)
class Calibration:
    """Leaves visited per query, total non-empty leaves, and recall on the sampled queries."""

    visits: int
    leaves: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """The indexed ``rows`` (``vec_id, vector, leaf, cell``) and their layout."""

    rows: DataFrame
    layout: IndexLayout

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.95,
        sample_size: int = 400,
    ) -> Calibration:
        """Increase leaf visits until mean recall exceeds ``target_recall`` by one standard error.

        Recall is measured against exact results for up to ``sample_size`` queries.
        """
        num_leaves = np.count_nonzero(self.layout.leaf_rows)
        sample = store(
            self._usable(queries).orderBy(xxhash64("vec_id")).limit(sample_size)
        )
        ground_truth = self._search(sample, k, num_leaves)
        neighbour_leaves = ground_truth.groupBy(col("query_id").alias("vec_id")).agg(
            collect_list("leaf")
        )
        leaf_ranks = []
        for _, vector, true_leaves in sample.join(neighbour_leaves, "vec_id").collect():
            visited = self.layout.visit(
                l2_normalize(np.array([vector]))[0], num_leaves, 0
            ).tolist()
            leaf_ranks.append(np.array([visited.index(leaf) for leaf in true_leaves]))
        visits = 1
        while True:
            recalls = np.array(
                [np.mean(ranks < visits) for ranks in leaf_ranks] or [1.0]
            )
            if (
                recalls.mean() - recalls.std() / math.sqrt(len(recalls))
                >= target_recall
                or visits >= num_leaves
            ):
                return Calibration(visits, num_leaves, float(recalls.mean()))
            visits = min(math.ceil(1.05 * visits), num_leaves)

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for the top ``k`` rows in each query's leaves.

        ``queries`` has ``vec_id`` and ``embedding``, validated as in :func:`build_index`. Each
        query excludes the row with its own id, and visits extra leaves until it has ``k`` rows or
        exhausts the index. Scores are exact double-precision cosine similarities, and ties go to
        the smaller id.
        """
        return self._search(store(self._usable(queries)), k, visits).drop("leaf")

    def _usable(self, queries: DataFrame) -> DataFrame:
        return _deduplicate_vectors_of_dimension(
            _filter_valid_vectors(queries), self.layout.tree.centres.shape[1]
        )

    def _search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        route = partial(_route_queries, layout=self.layout, visits=visits, rows=k + 1)
        routed = store(spread(queries, "vec_id").mapInArrow(route, _ROUTE_SCHEMA))
        # Replicate each cell once per block of queries routed to it; skip cells with no queries.
        block_counts = summarize(
            routed, ["cell"], blocks=f"ceil(count(*) / {_QUERY_BLOCK})"
        )
        block_lookup = broadcast_if_small(block_counts)
        salt_expr = "pmod(xxhash64(vec_id), blocks)"
        all_salts_expr = "explode(sequence(0, blocks - 1))"
        salted_queries = (
            routed.join(block_lookup, "cell")
            .withColumn("block", expr(salt_expr))
            .drop("blocks")
        )
        replicated = self.rows.join(block_lookup, "cell").withColumn(
            "block", expr(all_salts_expr)
        )
        candidates = replicated.drop("blocks")
        cogrouped = salted_queries.groupBy("cell", "block").cogroup(
            candidates.groupBy("cell", "block")
        )
        cell_neighbours = cogrouped.applyInArrow(
            lambda block, cell: _find_nearest_in_cell(block, cell, k),
            "query_id BIGINT, vec_id BIGINT, score DOUBLE, leaf INT",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = cell_neighbours.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(f"rank <= {k}").select(
            "query_id", "rank", "vec_id", "score", "leaf"
        )


def build_index(
    embeddings: DataFrame,
    branching: int = 32,
    leaf_rows: int = 32,
    sample_values: int = 1 << 21,
    cell_rows: int = 2048,
) -> VectorIndex:
    """Build an index, fitting the tree on a sample of at most ``sample_values`` vector components.

    Rows are dropped if ``vec_id`` is null, or if ``embedding`` is null, is zero, has a null or
    non-finite component, or does not have the most common dimension. Duplicate ids keep the
    lexicographically smallest vector. Searching an empty index returns no results.
    """
    valid_vectors = _filter_valid_vectors(embeddings)
    width = valid_vectors.agg(mode(size("vector"), deterministic=True)).first()[0] or 1
    vectors = _deduplicate_vectors_of_dimension(valid_vectors, width)
    sample_table = (
        vectors.orderBy(xxhash64("vec_id"))
        .limit(max(sample_values // width, 1))
        .toArrow()
    )
    sample = (
        l2_normalize(_to_matrix(sample_table["vector"]))
        if len(sample_table)
        else np.ones((1, width))
    )
    tree = KMeansTree.fit(sample, branching, leaf_rows)

    def assign_leaves(batch: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(_to_matrix(batch)))

    assigned = store(
        vectors.withColumn("leaf", arrow_udf(assign_leaves, "INT")("vector"))
    )
    leaf_counts = assigned.groupBy("leaf").count().toArrow()
    sizes = np.zeros(len(tree.centres), np.int64)
    sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
    leaf_ranges = pa.table(
        {
            "leaf": np.arange(len(sizes)),
            "start": arrays.sizes_to_offsets(sizes)[:-1],
            "size": sizes,
        }
    )
    with_ranges = assigned.join(
        broadcast(embeddings.sparkSession.createDataFrame(leaf_ranges)), "leaf"
    )
    cell_expr = f"(start + pmod(xxhash64(vec_id), size)) DIV {cell_rows} AS cell"
    return VectorIndex(
        with_ranges.selectExpr(*assigned.columns, cell_expr),
        IndexLayout(tree, sizes, cell_rows),
    )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a non-zero vector.

    The squared norm check also rejects null, NaN and infinite components.
    """
    vectors = embeddings.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + x * x)"
    return vectors.filter(
        f"vec_id IS NOT NULL AND {squared_norm} BETWEEN 1E-300 AND 1E300"
    )


def _deduplicate_vectors_of_dimension(vectors: DataFrame, width: int) -> DataFrame:
    matching_vectors = vectors.filter(size("vector") == width)
    return matching_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _route_queries(
    batches: Iterator[pa.RecordBatch], layout: IndexLayout, visits: int, rows: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and cell, listing the leaves to search in that cell."""
    offsets = arrays.sizes_to_offsets(layout.leaf_rows)
    first_cells = offsets[:-1] // layout.cell_rows
    cells_per_leaf = (offsets[1:] - 1) // layout.cell_rows - first_cells + 1
    for batch in batches:
        for row_idx, query in enumerate(l2_normalize(_to_matrix(batch["vector"]))):
            leaves = np.sort(layout.visit(query, visits, rows))
            cells = arrays.ranges(first_cells[leaves], cells_per_leaf[leaves])
            cells, cell_idx = np.unique(cells, return_inverse=True)
            leaves_by_cell = arrays.list_array(
                cell_idx, pa.array(leaves.repeat(cells_per_leaf[leaves])), len(cells)
            )
            replicated = batch.take(np.full(len(cells), row_idx))
            yield replicated.append_column("cell", pa.array(cells)).append_column(
                "leaves", leaves_by_cell
            )


def _find_nearest_in_cell(block: pa.Table, cell: pa.Table, k: int) -> pa.Table:
    """Find each query's ``k`` nearest neighbours among the cell's rows in its visited leaves."""
    query_ids = block["vec_id"].to_numpy()
    vector_ids = cell["vec_id"].to_numpy()
    leaves = cell["leaf"].to_numpy()
    query_idx = vector_idx = np.array([], int)
    scores = np.array([])
    if len(block) and len(cell):
        queries = _to_matrix(block["vector"])
        vectors = _to_matrix(cell["vector"])
        approx_scores = _score_visited_leaves(
            l2_normalize(queries), block["leaves"], l2_normalize(vectors), leaves
        )
        approx_scores[query_ids[:, None] == vector_ids] = -np.inf
        kth_idx = max(len(cell) - k, 0)
        kth_scores = np.partition(approx_scores, kth_idx, axis=1)[:, [kth_idx]]
        query_idx, vector_idx = np.nonzero(approx_scores > kth_scores - _EPSILON)
        scores = _cosine_similarities(queries, vectors, query_idx, vector_idx)
    order = np.lexsort([vector_ids[vector_idx], -scores, query_idx])
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": vector_ids[vector_idx[top_k]],
            "score": scores[top_k],
            "leaf": leaves[vector_idx[top_k]],
        }
    )


def _score_visited_leaves(
    queries: np.ndarray,
    visited: pa.ChunkedArray,
    vectors: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Compute each query's dot products with rows in its visited leaves; others score ``-inf``."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    visit_query_idx = arrays.sizes_to_row_indices(arrays.list_sizes(visited))
    visited_leaves = pc.list_flatten(visited).to_numpy()
    for leaf in np.unique(visited_leaves):
        query_idx = visit_query_idx[visited_leaves == leaf]
        vector_idx = np.flatnonzero(leaves == leaf)
        scores[np.ix_(query_idx, vector_idx)] = (
            queries[query_idx] @ vectors[vector_idx].T
        )
    return scores


def _cosine_similarities(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_idx: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute cosine similarity per pair, summing in component order so equal vectors tie exactly."""
    dot_products = np.zeros(len(query_idx))
    for left, right in zip(queries.T, vectors.T, strict=True):
        dot_products += left[query_idx] * right[vector_idx]
    norms = [
        np.sqrt(np.cumsum(matrix**2, axis=1)[:, -1]) for matrix in (queries, vectors)
    ]
    return dot_products / (norms[0][query_idx] * norms[1][vector_idx])
