"""Suffix sorting and the removal of repeated passages, against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from spokecast.llm import repeats
from spokecast.llm.repeats import remove_repeats
from spokecast.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.compare import rows
from tests.llm.corpora import documents, sort_rows, edge_case_rows, generate_text


def brute_force(corpus, length):
    seen, results = set(), {}
    unique_docs = {row[:2] for row in corpus}
    for doc_id, text in sorted(
        unique_docs, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                repeat_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        retained = bytes(
            byte
            for byte, is_repeat in zip(data, repeat_mask, strict=True)
            if not is_repeat
        )
        spans = [run.span() for run in re.finditer(b"\1+", repeat_mask)]
        results[doc_id, text] = (doc_id, len(data), spans, retained)
    return sort_rows(results[row[:2]] for row in corpus)


def matches_brute_force(spark, corpus, length=100, **options):
    result = remove_repeats(documents(spark, corpus), length, **options)
    return rows(result, "doc_id", "n_bytes", "removed", "kept") == brute_force(
        corpus, length
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize("bucket_size", [1, 50, 10_000])
@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"\xff",
        b"\0" * 333,
        b"ab\0" * 200,
        bytes(random.Random(1).choices(b"\0\x80", k=700)),
        (
            generate_text(1, 30) * 3 + generate_text(2, 9) + generate_text(1, 30)
        ).encode(),
    ],
    ids=["empty", "one byte", "zeros", "periodic", "two letters", "long ties"],
)
def test_concatenated_buckets_equal_suffix_array(text, bucket_size):
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    buckets = list(sorter.sorted_buckets(np.arange(len(text)), bucket_size))
    assert all(len(bucket) <= bucket_size for bucket in buckets)
    suffix_array = [start for bucket in buckets for start in bucket]
    assert suffix_array == sorted(range(len(text)), key=lambda start: text[start:])


def test_repeats_overlaps_and_edge_cases_match_brute_force(spark):
    passage = generate_text("passage", 60)
    digits = "".join(map(str, range(100, 200)))
    corpus = [
        (5, f"{generate_text(5, 20)} {passage} {generate_text(6, 20)}"),
        (3, f"{passage}!"),
        (8, passage + generate_text(8, 30) + passage),
        (9, "ab" * 40_000),
        (10, digits),
        (11, f"<{digits[:99]}>"),
        (12, f"<{digits[100:200]}>"),
        (13, digits[200:250]),
        (14, digits[250:]),
        *[(doc_id, generate_text("copied", 30)) for doc_id in (22, 20, None, 21)],
        *[(doc_id, "too short to be cut") for doc_id in (23, 24)],
        (None, passage),
        (950, generate_text("long", 60_000)[300_000:]),
        *edge_case_rows(),
    ]
    assert matches_brute_force(spark, corpus)


def test_frequent_passage_is_split_across_bounded_blocks(spark, monkeypatch):
    anchor_lengths, sort_pass = [], repeats._sort_pass

    def record_anchor_length(*args, **kwargs):
        anchor_lengths.append(args[2])
        return sort_pass(*args, **kwargs)

    monkeypatch.setattr(repeats, "_sort_pass", record_anchor_length)
    corpus = [
        (
            n,
            f"{generate_text(n, 3)} {generate_text('common', 8)} {generate_text(-n, 3)}",
        )
        for n in range(1, 150)
    ]
    assert matches_brute_force(spark, corpus, length=30, block_bytes=4000)
    assert anchor_lengths[:2] == [10, 25]


def test_split_multibyte_character_decodes_to_valid_text(spark):
    result = remove_repeats(documents(spark, [(1, "abcé"), (2, "abcè!")]), length=4)
    assert rows(result, "doc_id", "kept", "text")[1] == (2, b"\xa8!", "�!")


def test_handles_empty_input(spark):
    assert matches_brute_force(spark, [])
