"""Vectorized word tokenization that avoids creating a Python object per word.

A word is a maximal sequence of ASCII letters, digits and non-ASCII characters. ASCII letters are
lowercased; non-alphanumeric ASCII characters are delimiters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spokecast.llm import arrays

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedBatch:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``normal`` is a buffer of normalized words, each followed by one space. Word ``i`` starts at
    ``offsets[i]`` in that buffer and at ``origins[i]`` in the batch's original bytes.
    ``firsts[t]`` is the index of the first word of text ``t``.
    """

    normal: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBatch:
        """Tokenize a batch of texts. Null texts produce no words."""
        data, text_offsets = arrays.text_bytes(texts)
        normalized = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        delimited = np.insert(normalized, text_offsets, _SPACE)
        keep_mask = delimited != _SPACE
        boundaries = np.flatnonzero(keep_mask[1:] != keep_mask[:-1]) + 1
        starts, ends = boundaries[0::2], boundaries[1::2]
        keep_mask[ends] = True
        first_word_indices = np.searchsorted(
            starts, text_offsets + np.arange(len(text_offsets))
        )
        source_offsets = (
            starts - 1 - arrays.sizes_to_row_indices(np.diff(first_word_indices))
        )
        return cls(
            delimited[keep_mask],
            arrays.sizes_to_offsets(ends - starts + 1),
            source_offsets,
            first_word_indices,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each word."""
        return np.diff(self.offsets) - 1

    def phrase(self, first: int, num_words: int) -> bytes:
        """Return the normalized bytes of ``num_words`` words starting at index ``first``."""
        return self.normal[
            self.offsets[first] : self.offsets[first + num_words]
        ].tobytes()

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word sliding window within a single text."""
        return arrays.ranges(self.firsts[:-1], np.maximum(self.counts - width + 1, 0))

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian uint64."""
        return self._packed(self.offsets[:-1], self.sizes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = arrays.mix64(self.heads())
        sizes = self.sizes
        long_indices = np.flatnonzero(sizes > 8)
        extra_chunks = (sizes[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_chunks)
        chunk_offsets = 8 * arrays.ranges(np.ones_like(long_indices), extra_chunks)
        chunks = self._packed(
            self.offsets[word_indices] + chunk_offsets,
            sizes[word_indices] - chunk_offsets,
        )
        np.add.at(
            hashes,
            word_indices,
            arrays.mix64(arrays.mix64(chunks) + chunk_offsets.view(np.uint64)),
        )
        return hashes

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words, giving each distinct word a unique integer ID."""
        encoded = arrays.binary_array(self.normal, self.offsets).dictionary_encode()
        return encoded.indices.to_numpy()

    def _packed(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        uint64_view = arrays.sliding_byte_view(np.pad(self.normal, (0, 8)), "<u8")
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
