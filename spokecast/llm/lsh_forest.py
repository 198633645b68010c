"""MinHash signatures of word shingles, and an LSH forest of prefix tries built from them.

See Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005).
Each tree encodes a text as a path of MinHash labels. Two texts with Jaccard similarity ``s`` share
the first ``d`` labels of a path with probability ``s ** d``. Each trie is represented by its sorted
paths, so every node corresponds to a contiguous range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from spokecast.llm import arrays
from spokecast.llm.words import TokenizedBatch

LABEL_DTYPE = np.dtype(">u2")


@dataclass(frozen=True)
class ForestShape:
    """LSH forest parameters: the number of ``trees`` and the ``depth`` of their paths."""

    trees: int = 40
    depth: int = 8
    seed: int = 0

    def recall(self, similarity: float, prefix_length: int) -> float:
        """Return the probability that two texts share a prefix of this length in any tree."""
        return 1 - (1 - similarity**prefix_length) ** self.trees

    def prefixes(self, threshold: float, target_recall: float) -> Iterator[int]:
        """Yield decreasing prefix lengths until recall at ``threshold`` meets ``target_recall``."""
        for prefix_length in range(self.depth, 0, -1):
            yield prefix_length
            if self.recall(threshold, prefix_length) >= target_recall:
                return
        raise ValueError(
            f"{self.trees} trees cannot reach recall {target_recall} at {threshold}"
        )

    def paths(self, words: TokenizedBatch, width: int) -> np.ndarray:
        """Compute MinHash labels, indexed by text, tree and level."""
        hashes, counts = shingle_hashes(words, width)
        shingles = (hashes >> 32).astype(np.uint32) | 1
        offsets = arrays.sizes_to_offsets(counts)[:-1]
        rng = np.random.default_rng(self.seed)
        factors = rng.integers(2**32, size=self.trees * self.depth, dtype=np.uint32) | 1
        minhashes = np.stack(
            [np.minimum.reduceat(shingles * factor, offsets) for factor in factors]
        )
        labels = arrays.mix64(minhashes.T.astype(np.uint64)).astype(
            LABEL_DTYPE, order="C"
        )
        return labels.reshape(-1, self.trees, self.depth)


@dataclass(frozen=True)
class JoinSettings:
    """Settings for a similarity join on shingles of ``shingle_words`` consecutive words.

    Texts match if their Jaccard similarity is at least ``threshold``. ``recall`` is the minimum
    probability of finding a pair exactly at the threshold; it is higher for more similar pairs.
    A block holds about ``block_texts`` texts or ``block_bytes`` bytes, whichever is smaller.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999999
    forest: ForestShape = ForestShape()
    block_texts: int = 512
    block_bytes: int = 2 << 20

    def prefixes(self) -> list[int]:
        """Return the prefix lengths to search, longest first."""
        return list(self.forest.prefixes(self.threshold, self.recall))


class Tries:
    """Prefix tries for a batch of texts, represented by the sorted paths of each tree."""

    def __init__(self, paths: np.ndarray) -> None:
        sort_keys = paths.view(f"S{paths.shape[2] * LABEL_DTYPE.itemsize}")[:, :, 0]
        self._order = np.argsort(sort_keys, axis=0)
        sorted_paths = np.take_along_axis(paths, self._order[:, :, None], axis=0)
        self._common_prefix = np.zeros(self._order.shape, int)
        self._common_prefix[1:] = np.cumprod(
            sorted_paths[1:] == sorted_paths[:-1], axis=2
        ).sum(axis=2)

    def matches(
        self, left: np.ndarray, right: np.ndarray, prefix_length: int
    ) -> np.ndarray:
        """Return a left-by-right mask of pairs sharing a prefix of this length in any tree."""
        node_ids = np.empty(self._order.shape, np.int32)
        np.put_along_axis(
            node_ids,
            self._order,
            np.cumsum(self._common_prefix < prefix_length, 0),
            axis=0,
        )
        match_mask = np.zeros((len(left), len(right)), bool)
        for tree_nodes in node_ids.T:
            match_mask |= tree_nodes[left][:, None] == tree_nodes[right]
        return match_mask


class ShingleSets:
    """Exact shingle sets for a batch of texts, as bitsets over shingles found in multiple texts."""

    def __init__(self, words: TokenizedBatch, width: int) -> None:
        values, starts, counts = _pad_short_texts(words, words.codes() + 1, width)
        codes = values[starts].astype(np.int64)
        for offset in range(1, width):
            codes = pd.factorize((codes << 32) | values[starts + offset])[0]
        packed_pairs = np.sort((codes << 32) | arrays.sizes_to_row_indices(counts))
        packed_pairs = packed_pairs[arrays.change_mask(packed_pairs)]
        codes = packed_pairs >> 32
        text_indices = packed_pairs & (2**32 - 1)
        self.sizes = np.bincount(text_indices)

        is_shared = np.bincount(codes)[codes] > 1
        bit_indices = np.cumsum(arrays.change_mask(codes[is_shared]))
        self._bits = np.zeros(
            (len(counts), bit_indices.max(initial=0) // 64 + 1), np.uint64
        )
        bit_masks = np.uint64(1) << (bit_indices % 64).astype(np.uint64)
        np.bitwise_or.at(
            self._bits, (text_indices[is_shared], bit_indices // 64), bit_masks
        )

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the Jaccard similarity of each pair. A text must not be paired with itself."""
        intersection = np.zeros(len(left), np.int64)
        chunk_size = max(1, (1 << 16) // self._bits.shape[1])
        for start in range(0, len(left), chunk_size):
            chunk = slice(start, start + chunk_size)
            intersection[chunk] = np.bitwise_count(
                self._bits[left[chunk]] & self._bits[right[chunk]]
            ).sum(1)
        return intersection / (self.sizes[left] + self.sizes[right] - intersection)


def shingle_hashes(words: TokenizedBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order, and the shingle count per text (at least one)."""
    values, starts, counts = _pad_short_texts(words, words.hashes(), width)
    return arrays.window_hashes(values, width)[starts], counts


def _pad_short_texts(
    words: TokenizedBatch, values: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad texts to ``width`` words; return the values, shingle offsets and shingle counts."""
    lengths = np.maximum(words.counts, width)
    padded = np.insert(values, np.repeat(words.firsts[1:], lengths - words.counts), 0)
    counts = lengths - width + 1
    return padded, arrays.ranges(arrays.sizes_to_offsets(lengths)[:-1], counts), counts
