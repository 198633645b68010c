"""Blockwise suffix sorting with a difference cover.

See Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). A sample of the
suffixes is ranked first. For any two positions, a common shift of less than one period maps both
to sampled positions. Two suffixes that share their first ``PERIOD`` bytes can therefore be compared
with two rank lookups, regardless of the length of their common prefix. Suffixes are then sorted
one bucket at a time, so only that bucket's sort keys are held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from spokecast.llm import arrays

PERIOD = 64
# A difference cover: every remainder modulo the period is the difference of two of these.
DIFFERENCE_COVER = (1, 2, 3, 6, 15, 17, 35, 43, 60)

_IN_COVER = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_IN_COVER) - 1
_SHIFTED_IN_COVER = _IN_COVER[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
_COMMON_SHIFT = (_SHIFTED_IN_COVER[:, None] & _SHIFTED_IN_COVER[None]).argmax(axis=2)
_PREFIX_HASH_MULTIPLIERS = (
    arrays.mix64(np.arange(1, PERIOD // 8 + 1, dtype=np.uint64)) | 1
)


def _sample_index(positions: np.ndarray) -> np.ndarray:
    """Map sampled text positions to their indices in the difference cover sample."""
    return (
        positions // PERIOD * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions & (PERIOD - 1)]
    )


# Per pair of remainders: the first one's sample index after the common shift, relative to its period.
_SHIFTED_SAMPLE_INDEX = _sample_index(
    np.arange(PERIOD)[:, None] + _COMMON_SHIFT
).ravel()


def _tie_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Flag the elements of a sorted array whose group has more than one member."""
    return ~(is_group_start & np.append(is_group_start[1:], True))


def _argsort_high_bits(keys: np.ndarray) -> np.ndarray:
    """Argsort 64-bit keys by their high 32 bits; sorting packed keys is faster than np.argsort."""
    packed_keys = keys >> 32 << 32 | np.arange(len(keys), dtype=np.uint64)
    return np.sort(packed_keys).view(np.int64) & (2**32 - 1)


def _argsort_strings(prefixes: np.ndarray) -> np.ndarray:
    """Argsort by the first eight bytes as integers, breaking ties by string comparison."""
    leading_words = prefixes.view(">u8")[:: PERIOD // 8].astype(np.uint64)
    order = np.argsort(leading_words)
    tied = np.flatnonzero(_tie_mask(arrays.change_mask(leading_words[order])))
    order[tied] = order[tied][np.argsort(prefixes.take(order[tied]), kind="stable")]
    return order


class SuffixSorter:
    """Sorts the suffixes of a byte string. If one is a prefix of another, the shorter sorts first."""

    def __init__(self, text: np.ndarray) -> None:
        padded = np.pad(text, (0, PERIOD))
        self._text, self._size = text, len(text)
        self._heads = arrays.sliding_byte_view(padded, f"S{PERIOD}")
        self._eights = arrays.sliding_byte_view(padded, ">u8")
        # Ranks past the end of the text are negative and decreasing, so shorter suffixes sort first.
        self._ranks = -1 - np.arange(
            (self._size // PERIOD + 2) * len(DIFFERENCE_COVER), dtype=np.int32
        )
        self._random = np.random.default_rng(0)
        self._rank_sample()

    def sorted_buckets(
        self, starts: np.ndarray, bucket_size: int
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of distinct ``starts`` in buckets of at most ``bucket_size``."""
        pending = [starts] if len(starts) else []
        while pending:
            bucket = pending.pop()
            if len(bucket) <= bucket_size:
                yield self._sort(bucket)
                continue
            sample = self._sort(
                self._random.choice(bucket, min(len(bucket), 31), replace=False)
            )
            is_before = self._precede(bucket, sample[len(sample) // 2])
            pending += [bucket.compress(~is_before), bucket.compress(is_before)]

    def _rank_sample(self) -> None:
        """Rank sampled suffixes by prefix doubling; shifts by whole periods stay in the sample."""
        sample = np.add.outer(
            np.arange(0, self._size, PERIOD), DIFFERENCE_COVER
        ).ravel()
        order, is_group_start = self._sort_heads(sample[sample < self._size])
        indices, depth = np.arange(len(order)), PERIOD
        while len(order):
            ranks = np.maximum.accumulate(np.where(is_group_start, indices, 0))
            self._ranks[_sample_index(order)] = ranks
            tied = _tie_mask(is_group_start)
            order, indices = order[tied], indices[tied]
            next_ranks = self._ranks.take(_sample_index(order + depth), mode="clip")
            keys = (ranks[tied] << 33) + np.where(
                order + depth < self._size, next_ranks, -order
            )
            key_order = np.argsort(keys)
            order = order[key_order]
            is_group_start = arrays.change_mask(keys[key_order])
            depth = 2 * depth

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes that share their first ``PERIOD`` bytes, returning -1, 0 or 1."""
        left_mod = left & (PERIOD - 1)
        right_mod = right & (PERIOD - 1)
        left = (
            left // PERIOD * len(DIFFERENCE_COVER)
            + _SHIFTED_SAMPLE_INDEX[left_mod * PERIOD + right_mod]
        )
        right = (
            right // PERIOD * len(DIFFERENCE_COVER)
            + _SHIFTED_SAMPLE_INDEX[right_mod * PERIOD + left_mod]
        )
        return np.sign(self._ranks[left] - self._ranks[right])

    def _precede(self, starts: np.ndarray, pivot: np.ndarray) -> np.ndarray:
        """Return a mask of the suffixes that sort before the pivot."""
        keys = self._text[starts]
        pivot_key = self._text[pivot]
        is_before = keys < pivot_key
        tied = np.flatnonzero(keys == pivot_key)
        for depth in range(0, PERIOD, 8):
            keys = self._eights[starts[tied] + depth]
            pivot_key = self._eights[pivot + depth]
            is_before[tied] = keys < pivot_key
            tied = tied[keys == pivot_key]
        is_before[tied] = self._compare_tied(starts[tied], pivot) < 0
        return is_before

    def _sort_heads(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return suffixes sorted by their ``PERIOD``-byte prefix, and a mask of group starts.

        Comparing equal prefixes is expensive, so they are first grouped into runs by hash and only
        one prefix per run is sorted. Hash collisions only produce extra runs.
        """
        prefixes = self._heads[starts]
        hash_order = _argsort_high_bits(
            prefixes.view(np.uint64).reshape(-1, PERIOD // 8) @ _PREFIX_HASH_MULTIPLIERS
        )
        starts = starts[hash_order]
        prefixes = prefixes.take(hash_order)
        run_starts = np.flatnonzero(arrays.string_change_mask(prefixes))
        prefixes = prefixes.take(run_starts)
        prefix_order = _argsort_strings(prefixes)
        sizes = np.diff(run_starts, append=len(starts))[prefix_order]
        is_group_start = np.zeros(len(starts), bool)
        is_group_start[arrays.sizes_to_offsets(sizes)[:-1]] = arrays.string_change_mask(
            prefixes.take(prefix_order)
        )
        return starts[arrays.ranges(run_starts[prefix_order], sizes)], is_group_start

    def _sort(self, starts: np.ndarray) -> np.ndarray:
        """Sort by ``PERIOD``-byte prefix, then quicksort all tied groups at once by sample rank."""
        order, is_group_start = self._sort_heads(starts)
        indices = np.arange(len(order))
        while (tied := _tie_mask(is_group_start)).any():
            indices = indices.compress(tied)
            is_group_start = is_group_start.compress(tied)
            suffixes = order[indices]
            group_starts = np.flatnonzero(is_group_start)
            sizes = np.diff(group_starts, append=len(indices))
            pivots = np.repeat(
                suffixes[group_starts + self._random.integers(sizes)], sizes
            )
            keys = 3 * np.cumsum(is_group_start) + self._compare_tied(suffixes, pivots)
            key_order = np.argsort(keys, kind="stable")
            order[indices], is_group_start = suffixes[key_order], arrays.change_mask(
                keys[key_order]
            )
        return order
