"""Tests for detecting and removing benchmark contamination, using hand-computed cases."""

from __future__ import annotations

import pyarrow as pa
import pytest

from spokecast.llm import arrays, decontamination
from spokecast.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from spokecast.llm.words import TokenizedBatch
from spokecast.sources.tables import create_dataframe
from tests.compare import rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    preserves_extra_columns,
    edge_case_rows,
    generate_text,
)

BENCHMARK_ITEMS = [
    (9, "a b c d e f g h i j k l"),
    (10, "C, d e f g h i j k l; m"),
    (10, "Éclair pie"),
    (None, "anonymous"),
    (3, "..."),
    (4, None),
]
# (text, word count, contaminated word count, matching item IDs, text after span removal)
CASES = [
    ("x A-b c d e f g h i\nJ y", 12, 10, ["9"], "x  y"),
    ("a b c d e f g h i j k l m.", 13, 13, ["10", "9"], "."),
    ("a b c d e f g h i", 9, 0, [], "a b c d e f g h i"),
    ("j éclair pie", 3, 0, [], "j éclair pie"),
    ("«é» Éclair PIE, then Éclair_pie!", 6, 4, ["10"], "«é» , then !"),
    ("anonymous anonymously", 2, 1, [], " anonymously"),
    (
        f"{generate_text(1, 60_000)} Éclair pie",
        60_002,
        2,
        ["10"],
        f"{generate_text(1, 60_000)} ",
    ),
    (None, 0, 0, [], None),
    ("", 0, 0, [], ""),
]
CORPUS = [(doc_id, case[0]) for doc_id, case in enumerate(CASES)]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_dataframe(spark, items, "item_id BIGINT, text STRING")


@pytest.mark.parametrize("limit", [10**6, 45], ids=["one broadcast", "several slices"])
def test_reports_contaminated_word_counts_and_matching_items(spark, limit):
    assert (len(decontamination._split_benchmark(benchmark(spark), limit)) > 1) == (
        limit == 45
    )
    result_df = find_contamination(
        documents(spark, CORPUS * 2), benchmark(spark), 10, limit
    )
    expected = [(doc_id, *case[1:4]) for doc_id, case in enumerate(CASES)]
    assert rows(result_df, "doc_id", "n_words", "n_hit", "items") == sorted(
        expected * 2
    )


def test_removes_contaminated_spans(spark):
    result_df = remove_contaminated_spans(documents(spark, CORPUS), benchmark(spark))
    assert [text for _, text in rows(result_df, "doc_id", "text")] == [
        case[4] for case in CASES
    ]
    assert preserves_extra_columns(result_df)


def test_drops_contaminated_documents_and_keeps_edge_case_rows(spark):
    clean_df = drop_contaminated(
        documents(spark, [*CORPUS[:2], *edge_case_rows()]), benchmark(spark)
    )
    assert rows(clean_df, "doc_id", "text", "source") == sort_rows(edge_case_rows())
    assert preserves_extra_columns(clean_df)


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    original_window_hashes = arrays.window_hashes
    monkeypatch.setattr(
        arrays, "window_hashes", lambda *args: original_window_hashes(*args) * 0
    )
    windows = decontamination._broadcast_windows(benchmark(spark), 10).value
    tokenized = TokenizedBatch.of(pa.array(["apple pie and Éclair pie"]))
    assert list(decontamination._find_window_matches(windows, tokenized)) == [
        (3, 2, {10})
    ]


def test_empty_tables(spark):
    assert rows(find_contamination(documents(spark, []), benchmark(spark))) == []
    assert drop_contaminated(
        documents(spark, CORPUS), benchmark(spark, [])
    ).count() == len(CORPUS)
