"""Tests that shard assignment is complete, balanced and deterministic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from spokecast.llm.sharding import assign_shards, plan_shards, write_shards
from tests.compare import rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    preserves_extra_columns,
    edge_case_rows,
    generate_text,
)

# Skewed corpus: a third of the rows share one text, and each remaining text appears twice.
CORPUS = [
    (n, generate_text(n // 3, 1 + n // 3 % 50) if n % 3 else generate_text("hot", 25))
    for n in range(9000)
]


def has_contiguous_slots(df):
    return all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in df.groupby("shard").slot
    )


@pytest.fixture(scope="module")
def assigned(spark):
    return assign_shards(documents(spark, CORPUS), 8).toPandas()


def test_shard_sizes_are_balanced_despite_skew(assigned):
    totals = assigned.groupby("shard")["size"].sum()
    assert sorted(assigned["doc_id"]) == list(range(9000)) and has_contiguous_slots(
        assigned
    )
    assert (
        list(totals.index) == list(range(8))
        and (totals / totals.mean() - 1).abs().max() < 0.005
    )


def test_only_oversized_duplicate_groups_are_split(assigned):
    shards_per_text = assigned.groupby("text")["shard"].nunique()
    assert list(shards_per_text[shards_per_text > 1].index) == [
        generate_text("hot", 25)
    ]


def test_assignment_is_independent_of_order_and_partitioning(spark, assigned):
    reassigned = assign_shards(documents(spark, CORPUS[::-1]).repartition(5), 8)
    assert rows(reassigned, "doc_id", "shard", "slot") == sort_rows(
        assigned[["doc_id", "shard", "slot"]].to_numpy()
    )


def test_ranges_respect_per_task_byte_limit(spark):
    plan = plan_shards(
        documents(spark, [(n, "same") for n in range(3000)]), 1, range_bytes=400
    )
    assert max(plan.first_slots[1:] - plan.first_slots[:-1]) <= 400 / 20


def test_heavily_duplicated_rows_are_isolated(spark):
    corpus = spark.range(2_000_000).selectExpr(
        "id % 2 AS doc_id", "string(id % 2) AS text"
    )
    assert rows(assign_shards(corpus, 2).groupBy("shard").count()) == [
        (0, 10**6),
        (1, 10**6),
    ]


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    corpus = documents(spark, edge_case_rows()).selectExpr(
        "*", "'x' AS size", "'x' AS shard", "0 slot"
    )
    write_shards(assign_shards(corpus, 40), f"{tmp_path}/shards")
    stored = spark.read.parquet(f"{tmp_path}/shards")
    expected = sort_rows(
        (*row, len((row[1] or "").encode()) + 16) for row in edge_case_rows()
    )
    assert rows(stored, "doc_id", "text", "source", "size") == expected
    assert preserves_extra_columns(stored) and has_contiguous_slots(stored.toPandas())
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        assert pq.read_table(file)["slot"].to_pandas().is_monotonic_increasing


def test_handles_empty_input(spark):
    assert rows(assign_shards(documents(spark, []), 40)) == []
