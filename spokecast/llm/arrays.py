"""NumPy and Arrow steps on the ragged arrays that a task receives."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 256 * 1024
SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several runs begins if they lie back to back, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """For every element of runs that lie back to back, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of several ranges, back to back."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def change_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first one does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def string_change_mask(strings: np.ndarray) -> np.ndarray:
    """Like :func:`changes` for fixed-width byte strings, which Arrow compares much faster."""
    kind = pa.binary(strings.itemsize)
    values = pa.Array.from_buffers(kind, len(strings), [None, pa.py_buffer(strings)])
    differs = np.ones(len(strings), bool)
    differs[1:] = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    return differs


def find_true_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of the maximal runs of set flags. No run crosses a row's offset."""
    joined = np.zeros(len(flags) + 1, bool)
    joined[1:-1] = flags[1:] & flags[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(flags & ~joined[:-1])
    ends = np.flatnonzero(flags & ~joined[1:]) + 1
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the spans."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive rows whose sizes add up to about ``limit``; a large row is never cut."""
    bounds = np.flatnonzero(change_mask(sizes_to_offsets(sizes)[:-1] // limit)).tolist()
    return (slice(start, end) for start, end in pairwise([*bounds, len(sizes)]))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of texts that are small enough to be worked on in the processor's cache."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), BATCH_BYTES)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, back to back, and their offsets. A null text has no bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`text_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_sizes(lists: pa.Array) -> np.ndarray:
    """The number of elements in each list; a null list has none."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def list_array(rows: np.ndarray, values: pa.Array, row_count: int) -> pa.Array:
    """Gather values into one list per row. They must come in order of their rows."""
    offsets = sizes_to_offsets(np.bincount(rows, minlength=row_count))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mask_to_spans(flags: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each row's maximal runs of set flags, as ``SPANS`` that count from the row's start."""
    rows, starts, ends = find_true_runs(flags, offsets)
    spans = struct_array(start=starts - offsets[rows], end=ends - offsets[rows])
    return list_array(rows, spans, len(offsets) - 1)


def spans_to_mask(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """The inverse of :func:`span_lists`. The spans may overlap and come in any order."""
    origins = np.repeat(offsets[:-1], list_sizes(spans))
    starts, ends = (part.to_numpy() + origins for part in spans.flatten().flatten())
    return coverage_mask(starts, ends, offsets[-1])


def remove_masked_bytes(
    data: np.ndarray, offsets: np.ndarray, flags: np.ndarray
) -> pa.Array:
    """Each row's bytes that are not flagged."""
    rows, starts, ends = find_true_runs(flags, offsets)
    removed = np.bincount(rows, ends - starts, len(offsets) - 1)
    return binary_array(data[~flags], offsets - sizes_to_offsets(removed))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Named columns as one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """A view with one fixed-width value, such as ``S100`` or ``>u8``, starting at every byte."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


_HASH_MULTIPLIERS = mix64(np.arange(1, 65, dtype=np.uint64)) | 3


def _doubling_steps(width: int) -> Iterator[int]:
    """Shifts that widen a window from one value to ``width``, by joining it with itself."""
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        yield step
        reached += step


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values."""
    hashes = values.astype(np.uint64) * _HASH_MULTIPLIERS[-1]
    for factor, step in zip(_HASH_MULTIPLIERS, _doubling_steps(width), strict=False):
        hashes = hashes[:-step] * factor + hashes[step:]
    return hashes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values
