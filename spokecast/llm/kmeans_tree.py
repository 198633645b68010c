"""A hierarchical k-means tree over unit vectors, with best-bin-first search.

See Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A tree stored in breadth-first order. Node ``n``'s children start at ``first_children[n]``."""

    centres: np.ndarray
    first_children: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_rows: int, seed: int = 0
    ) -> KMeansTree:
        """Split a sample until each leaf has at most ``leaf_rows`` rows or only identical rows."""
        rng = np.random.default_rng(seed)
        centres = [sample.mean(axis=0)]
        first_children = []
        queue = deque([np.arange(len(sample))])
        while queue:
            members = queue.popleft()
            first_children.append(len(centres))
            num_clusters = min(branching, -(-len(members) // leaf_rows))
            child_centres = (
                _spherical_kmeans(sample[members], num_clusters, rng)
                if num_clusters > 1
                else []
            )
            if len(child_centres) > 1:
                nearest = (sample[members] @ child_centres.T).argmax(axis=1)
                centres.extend(child_centres)
                queue.extend(
                    members[nearest == child] for child in range(len(child_centres))
                )
        return cls(np.array(centres), np.array([*first_children, len(centres)]))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, members = stack.pop()
            start, end = self.first_children[node : node + 2]
            if start == end:
                leaves[members] = node
                continue
            nearest = start + (vectors[members] @ self.centres[start:end].T).argmax(
                axis=1
            )
            stack.extend(
                (child, members[nearest == child]) for child in np.unique(nearest)
            )
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent adds unexplored branches to a priority queue; the nearest is explored next.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while (start := self.first_children[node]) < (
                end := self.first_children[node + 1]
            ):
                distances = (1 - self.centres[start:end] @ query).tolist()
                (_, node), *unexplored = sorted(
                    zip(distances, range(start, end), strict=True)
                )
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield node


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _spherical_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return unit centres of up to ``num_clusters`` non-empty clusters, seeded with k-means++."""
    seeds = []
    min_distances = np.full(len(points), 2.0)
    while len(seeds) < num_clusters and min_distances.max() > 1e-9:
        seeds.append(
            points[rng.choice(len(points), p=min_distances / min_distances.sum())]
        )
        min_distances = np.clip(1 - points @ seeds[-1], 0, min_distances)
    centres = np.array(seeds)
    for _ in range(_LLOYD_STEPS):
        nearest = (points @ centres.T).argmax(axis=1)
        centres = l2_normalize((nearest == np.unique(nearest)[:, None]) @ points)
    return centres[np.unique((points @ centres.T).argmax(axis=1))]
