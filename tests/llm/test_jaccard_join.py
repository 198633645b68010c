"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from spokecast.llm import jaccard_join
from spokecast.llm.jaccard_join import drop_near_duplicates, find_duplicate_clusters
from spokecast.llm.lsh_forest import ForestShape, JoinSettings, Tries
from spokecast.llm.words import TokenizedBatch
from tests.compare import rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    preserves_extra_columns,
    edge_case_rows,
    generate_text,
)


def shingles(text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
    return {
        tuple(words[start : start + 5]) or text
        for start in range(max(len(words) - 4, 1))
    }


def brute_force(corpus):
    shingle_sets = {
        i: shingles(row[1]) for i, row in enumerate(corpus) if row[1] is not None
    }
    edge_scores = [[] for _ in corpus]
    clusters = [{i} for i in range(len(corpus))]
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            similarity := overlap
            / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        ) >= 0.8:
            edge_scores[a].append(similarity)
            edge_scores[b].append(similarity)
            for member in (
                (merged := clusters[a] | clusters[b]) if b not in clusters[a] else ()
            ):
                clusters[member] = merged
    cluster_doc_ids = [
        {corpus[member][0] for member in members} - {None} for members in clusters
    ]
    return sort_rows(
        (row[0], min(doc_ids, default=None), len(scores), max(scores, default=None))
        for row, doc_ids, scores in zip(
            corpus, cluster_doc_ids, edge_scores, strict=True
        )
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    edit_chain = [generate_text("chain", 120)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    numbers = list(map(str, range(104)))
    texts = [
        *edit_chain,
        *(" ".join(numbers[:count]) for count in (104, 84, 83)),
        *["Copy of a copy, of a copy of mine"] * 3,
        "copy OF a copy of a copy of mine!",
        *("two words", "Two, words.", "two", "???", "???", "!!!", ""),
        apply_random_edits(generate_text("long", 60_000), 1, 900),
    ]
    return [*enumerate(texts), *edge_case_rows(), (None, edit_chain[0])]


def test_clusters_and_edges_match_brute_force(spark, corpus):
    assert rows(find_duplicate_clusters(documents(spark, corpus))) == brute_force(
        corpus
    )


def test_large_near_duplicate_cluster_keeps_edges_across_blocks(spark):
    near_duplicates = [
        apply_random_edits(generate_text("template", 100), seed, 1 + seed % 3)
        for seed in range(150)
    ]
    partial_overlaps = [
        f"{generate_text('passage', 60)} {generate_text(seed, 15)}"
        for seed in range(100)
    ]
    corpus = list(
        enumerate([*near_duplicates, *partial_overlaps, *near_duplicates[:5] * 30])
    )
    settings = JoinSettings(block_texts=16)
    assert rows(
        find_duplicate_clusters(documents(spark, corpus), settings)
    ) == brute_force(corpus)


def test_templates_and_shared_passages_skip_pairwise_comparison(spark, monkeypatch):
    calls = []
    original_search = jaccard_join.search_tiles
    monkeypatch.setattr(
        jaccard_join, "search_tiles", lambda *a: calls.append(a) or original_search(*a)
    )
    above_threshold = [
        f"{generate_text('head', 40)} no{i} {generate_text('foot', 40)}"
        for i in range(300)
    ]
    below_threshold = [
        f"{generate_text('passage', 64)} {generate_text(i, 10)}" for i in range(300)
    ]
    far_below_threshold = [
        f"{generate_text('passage', 64)} {generate_text(-i, 20)}" for i in range(1, 300)
    ]
    corpus = list(
        enumerate(
            [
                *above_threshold,
                *below_threshold,
                *far_below_threshold,
                below_threshold[0],
            ]
        )
    )
    assert rows(find_duplicate_clusters(documents(spark, corpus))) == brute_force(
        corpus
    )
    assert calls[0][1].select("text_no").distinct().count() < len(corpus) / 10


def test_keeps_one_row_per_cluster(spark):
    near_duplicate = apply_random_edits(generate_text("twin", 200), 1, 1)
    corpus = [
        (3, generate_text("twin", 200)),
        (2, near_duplicate),
        (2, near_duplicate),
        (4, near_duplicate),
        (5, None),
        (6, None),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, [*corpus, (None, "alone")]))
    assert rows(deduplicated_df, "doc_id") == [
        (None,),
        (2,),
        (5,),
        (6,),
    ] and preserves_extra_columns(deduplicated_df)


def test_empty_table(spark):
    assert rows(find_duplicate_clusters(documents(spark, []))) == []


def test_prefixes_shorten_until_target_recall_is_reached():
    assert list(ForestShape().prefixes(0.8, 0.99)) == [8]
    assert list(ForestShape().prefixes(0.8, 0.99999)) == [8, 7, 6]
    assert list(ForestShape().prefixes(0.5, 0.99))[-1] == 3
    with pytest.raises(ValueError, match="cannot reach"):
        list(ForestShape(trees=1).prefixes(0.5, 0.9))


@pytest.mark.parametrize("prefix", [2, 5, 8])
def test_recall_at_threshold_matches_theoretical_recall(prefix):
    full_texts = [generate_text(seed, 54) for seed in range(1000)]
    texts = pa.array([*full_texts, *(text.rsplit(" ", 10)[0] for text in full_texts)])
    forest = ForestShape(trees=3)
    indices = np.arange(1000)
    matched = Tries(forest.paths(TokenizedBatch.of(texts), 5)).matches(
        indices, indices + 1000, prefix
    )
    assert matched.diagonal().mean() == pytest.approx(
        forest.recall(0.8, prefix), abs=0.04
    )
    assert matched.sum() == matched.trace()
