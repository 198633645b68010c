"""Tests for source mixing: hand-computed targets and the cube method's statistical guarantees."""

from __future__ import annotations

import re

import numpy as np
import pytest

from spokecast.llm import cube, mixing
from spokecast.llm.queries import weighted_mix
from spokecast.sources.tables import create_dataframe
from tests.compare import rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    preserves_extra_columns,
    edge_case_rows,
)

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


@pytest.mark.parametrize("spread", [0, 1.5], ids=["equal sizes", "skewed sizes"])
def test_flight_phase_preserves_expected_count_and_size(spread):
    rng = np.random.default_rng(1)
    probs = rng.random(5000)
    sizes = rng.lognormal(4, spread, 5000).astype(int)
    updated_probs = cube.run_flight_phase(probs, sizes, rng, leave=2)
    assert (
        len(cube.undecided_indices(updated_probs)) <= 2
        and 0 <= updated_probs.min() <= updated_probs.max() <= 1
    )
    assert (updated_probs.sum(), updated_probs @ sizes) == pytest.approx(
        (probs.sum(), probs @ sizes), rel=1e-9
    )


def test_sampling_preserves_inclusion_probabilities():
    rng = np.random.default_rng(2)
    probs = rng.random(24)
    sizes = rng.integers(1, 400, 24)
    flight_results = [
        cube.run_flight_phase(probs, sizes, rng, leave=6) for _ in range(1500)
    ]
    np.testing.assert_allclose(np.mean(flight_results, axis=0), probs, atol=0.05)
    samples = np.array(
        [
            cube.finish_sampling(updated_probs, sizes, rng)
            for updated_probs in flight_results
        ]
    )
    assert set(samples.ravel()) == {0, 1}
    np.testing.assert_allclose(samples.mean(axis=0), probs, atol=0.08)
    assert np.abs((samples - probs) @ sizes).max() <= sizes.max() / 2


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    word_counts = {"B": 100, "a": 2, "é": 12, None: 16}
    corpus = [
        (n, "w " * count, source)
        for n, (source, count) in enumerate(word_counts.items())
    ]
    sizes_df = mixing.measure(documents(spark, corpus))
    weights_df = mixing.assign_cyclic_weights(sizes_df, (1, 2, 3))
    assert dict(rows(weights_df)) == {"B": 1, "a": 2, "é": 3, None: 1}
    targets_df = mixing.compute_source_targets(sizes_df, weights_df)
    assert dict(rows(targets_df, "source", "target")) == {
        "B": 44,
        "a": 6,
        "é": 36,
        None: 44,
    }
    partial_weights_df = create_dataframe(
        spark, [("a", 1.0), ("B", None), ("absent", 5.0)], WEIGHTS_SCHEMA
    )
    targets_df = mixing.compute_source_targets(sizes_df, partial_weights_df)
    assert dict(rows(targets_df, "source", "target")) == {
        "B": 0,
        "a": 6,
        "é": 0,
        None: 0,
    }


def test_cyclic_weights_continue_across_partitions(spark, setting):
    setting("spark.sql.adaptive.enabled", False)
    sources_df = spark.range(101).selectExpr(
        "IF(id < 100, format_string('%02d', id), NULL) source"
    )
    weights = dict(rows(mixing.assign_cyclic_weights(sources_df, (1, 2, 3))))
    assert weights == {None: 2, **{f"{n:02}": 1 + n % 3 for n in range(100)}}


def test_skewed_source_is_balanced_across_multiple_levels(spark):
    corpus = [
        (n, "w " * (1 + n * n % 97), "hot" if n % 4 else f"s{n % 3}")
        for n in range(6000)
    ]

    def sample_documents(df):
        sizes_df = mixing.measure(df)
        targets_df = mixing.compute_source_targets(
            sizes_df, mixing.assign_cyclic_weights(sizes_df, (3, 1))
        )
        return mixing.sample_mix(sizes_df, targets_df, block_rows=256)

    mix_df = sample_documents(documents(spark, corpus))
    for _, source_pdf in mix_df.toPandas().groupby("source"):
        rate = source_pdf["target"].iloc[0] / source_pdf["size"].sum()
        assert (
            set(source_pdf["copies"]) <= {np.floor(rate), np.ceil(rate)} and rate <= 3
        )
        assert (
            abs((source_pdf["copies"] - rate) @ source_pdf["size"])
            <= source_pdf["size"].max() / 2
        )
        assert abs((source_pdf["copies"] - rate).sum()) < 2
    reordered_mix_df = sample_documents(documents(spark, corpus[::-1]).repartition(3))
    assert mix_df.count() == 6000 and rows(reordered_mix_df) == rows(mix_df)


def test_edge_case_rows_are_measured_sampled_and_replicated(spark):
    input_rows = [*edge_case_rows(), (1, "a\x0bb\x0cc\rd\x1fe\xa0f", "b")]
    corpus_df = documents(spark, input_rows)
    mix_df = weighted_mix(corpus_df)
    word_counts = [
        (row[0], len(re.findall(r"[^ \t-\r]+", row[1] or ""))) for row in input_rows
    ]
    assert rows(mix_df, "doc_id", "size") == sort_rows(word_counts)
    replicated_df = mixing.replicate_documents(corpus_df, mix_df)
    expected_copies = [
        [(doc_id,)] * copies for doc_id, copies in rows(mix_df, "doc_id", "copies")
    ]
    assert rows(replicated_df, "doc_id") == sum(
        expected_copies, []
    ) and preserves_extra_columns(replicated_df)


@pytest.mark.parametrize(
    "corpus", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_corpus_yields_no_copies(spark, corpus):
    mix_df = weighted_mix(documents(spark, corpus))
    assert rows(mix_df, "target", "copies") == [(0, 0)] * len(corpus)
