"""Tests for the corpus queries and pipeline on realistic datasets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from spokecast.llm import queries, queries_sql
from spokecast.llm.corpus import read, store
from spokecast.llm.kmeans_tree import l2_normalize
from spokecast.llm.toxicity import fit_toxicity
from tests.compare import assert_matches_sql, rows, run_sql
from tests.llm.corpora import documents, preserves_extra_columns, edge_case_rows
from tests.llm.test_jaccard_join import brute_force
from tests.llm.test_sharding import has_contiguous_slots


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def large(data_root):
    return f"{data_root}/sf0.1"


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    ],
    ids=["repeated passages", "benchmark overlap"],
)
def test_query_matches_reference_sql(spark, small, query, sql):
    assert_matches_sql(query(spark, small), sql, small)


def test_near_duplicate_classes_match_brute_force(spark, small):
    corpus = list(table(small, "documents")[["doc_id", "text"]].itertuples(index=False))
    assert rows(queries.near_duplicate_classes(spark, small)) == brute_force(corpus)


def test_toxicity_is_accurate_on_held_out_labels(spark, large):
    corpus = read(spark, large, "documents")
    labels = read(spark, large, "labels")
    model = fit_toxicity(corpus, labels.where("doc_id % 4 > 0"))
    held_out = corpus.join(labels.where("doc_id % 4 = 0"), "doc_id")
    retained = dict(rows(model.drop_toxic(held_out).groupBy("toxic").count()))
    totals = dict(rows(held_out.groupBy("toxic").count()))
    assert retained[0] > 0.99 * totals[0] and retained.get(1, 0) < 0.1 * totals[1]


def test_small_training_set_detects_most_toxic_documents(spark, large):
    corpus = read(spark, large, "documents")
    labels = read(spark, large, "labels")
    model = fit_toxicity(corpus, labels.where("doc_id % 10 = 0"))
    held_out = corpus.join(labels.where("doc_id % 10 > 0"), "doc_id")
    retained = dict(rows(model.drop_toxic(held_out).groupBy("toxic").count()))
    totals = dict(rows(held_out.groupBy("toxic").count()))
    assert retained[0] > 0.99 * totals[0] and retained.get(1, 0) < 0.2 * totals[1]


def test_toxicity_scores_cover_every_document(spark, small):
    scores = queries.toxicity_scores(spark, small).toPandas()
    assert (
        len(scores) == len(table(small, "documents"))
        and scores["score"].between(0, 1).all()
    )


def test_quality_is_accurate_on_held_out_labels(spark, large):
    scores = queries.quality_scores(spark, large).toPandas()
    by_label = (
        scores.query("held_out")
        .merge(table(large, "labels"))
        .groupby("quality")["predicted"]
    )
    assert len(scores) == len(table(large, "documents"))
    assert by_label.mean()[0] < 0.08 and by_label.mean()[1] > 0.98


def test_licence_scan_detects_notices(spark, small):
    result = (
        queries.licence_scan(spark, small).toPandas().merge(table(small, "documents"))
    )
    has_notice = result["text"].str.contains(
        "(?i)(?:licensed|released) under|all rights reserved"
    )
    assert has_notice.any() and has_notice.equals(result["n_licences"] > 0)


def test_replaces_all_emails_and_phone_numbers(spark, small):
    before = table(small, "documents").set_index("doc_id").sort_index()["text"]
    after = (
        queries.surrogate_texts(spark, small)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    pii_regex = r"@mail\d\.example\.com|\) 555-\d{4}"
    assert (
        before.str.contains(pii_regex).any()
        and not after["text"].str.contains(pii_regex).any()
    )
    assert (before != after["text"]).equals(after["n_replaced"] > 0)


def test_nearest_neighbours_meet_recall_target(spark, large):
    vectors = l2_normalize(
        np.stack(table(large, "embeddings").sort_values("vec_id")["embedding"])
    )
    cosines = vectors @ vectors.T - 9 * np.eye(len(vectors))
    result = queries.nearest_neighbours(spark, large).toPandas()
    assert len(result) == 5 * len(vectors[::50])
    assert (
        result["score"] >= np.sort(cosines)[result["query_id"], -5] - 1e-6
    ).mean() >= 0.9


def test_shards_are_balanced(spark, large):
    sharded = queries.balanced_shards(spark, large).toPandas()
    totals = sharded.groupby("shard")["size"].sum()
    assert (
        len(totals) == 40
        and (totals - totals.mean()).abs().max() <= sharded["size"].max()
    )


def test_source_mix_is_within_one_percent_of_targets(spark, large):
    mix = queries.source_mix(spark, large).toPandas()
    sources = mix.groupby("source").agg({"taken": "sum", "target": "first"})
    np.testing.assert_allclose(sources["taken"], sources["target"], rtol=0.01)
    assert sources["target"].sum() == pytest.approx(mix["size"].sum())


def test_pipeline_shards_only_clean_deduplicated_documents(spark, small):
    shards = corpus_pipeline.run(spark, small).toPandas()
    unique_docs = shards.drop_duplicates("doc_id")
    assert has_contiguous_slots(shards) and shards["doc_id"].value_counts().max() in (
        2,
        3,
    )
    assert len(unique_docs) > 500 and unique_docs["text"].is_unique
    contaminated = (
        run_sql(queries_sql.BENCHMARK_OVERLAP, small).to_pandas().query("contaminated")
    )
    toxic = queries.toxicity_scores(spark, small).where("is_toxic").toPandas()
    assert (
        len(contaminated)
        and len(toxic)
        and unique_docs.merge(pd.concat([contaminated, toxic])).empty
    )


@pytest.mark.parametrize("given", [edge_case_rows(), []], ids=["odd rows", "no rows"])
def test_every_stage_handles_edge_cases_and_empty_input(spark, small, given):
    docs = original = documents(spark, given)
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == original.dtypes
        docs = store(stage(spark, docs, small))
    assert set(rows(docs, "doc_id", "text", "source")) <= set(given)
    assert preserves_extra_columns(docs) if given else docs.isEmpty()
