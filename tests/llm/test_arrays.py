"""Tests for the array helpers and tokenizer against pure Python reference implementations."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spokecast.llm import arrays
from spokecast.llm.words import TokenizedBatch

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
texts_strategy = st.lists(
    st.none() | st.text("aAzZ09 .\n_é\0", max_size=30), max_size=6
)


@hypothesis_settings
@given(texts_strategy)
def test_tokens_are_alphanumeric_runs(batch):
    tokenized = TokenizedBatch.of(pa.array(["cut off", *batch], pa.string())[1:])
    expected = [
        re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        for text in batch
    ]
    assert tokenized.counts.tolist() == list(map(len, expected))
    words = sum(expected, [])
    joined = "".join(filter(None, batch)).encode().lower()
    assert [tokenized.phrase(i, 1) for i in range(len(words))] == [
        w + b" " for w in words
    ]
    assert all(
        joined.startswith(w, offset)
        for w, offset in zip(words, tokenized.origins, strict=True)
    )
    for token_ids in (tokenized.hashes(), tokenized.codes()):
        assert (
            len(set(zip(words, token_ids, strict=True)))
            == len(set(words))
            == len(set(token_ids))
        )


def test_long_words_are_hashed_without_truncation():
    tokenized = TokenizedBatch.of(
        pa.array([" ".join("x" * offset + "y" + "x" * 40 for offset in range(60))])
    )
    assert len(set(tokenized.hashes())) == 60


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 10))))
def test_coverage_mask_is_union_of_spans(spans):
    starts, sizes = np.array(spans, int).reshape(-1, 2).T
    expected = {
        offset for start, size in spans for offset in range(start, start + size)
    }
    assert (
        set(np.flatnonzero(arrays.coverage_mask(starts, starts + sizes, 30)))
        == expected
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_sliding_windows(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert arrays.sliding_min(np.array(values), width).tolist() == list(
        map(min, windows)
    )
    hashes = arrays.window_hashes(np.array(values), width)
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
