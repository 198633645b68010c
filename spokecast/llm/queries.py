"""Queries that run each corpus operator with production settings on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokecast.llm import (
    decontamination,
    jaccard_join,
    licences,
    mixing,
    neighbours,
    quality,
    repeats,
    sharding,
    surrogates,
    toxicity,
)
from spokecast.llm.corpus import read

NUM_SHARDS = 40
SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
NUM_NEIGHBOURS = 5
SURROGATE_KEY_SETTING = "spark.spokecast.surrogates.secret"
# Anyone with the key can run a dictionary attack on the surrogates, so set your own for real data.
PUBLIC_SURROGATE_KEY = "spokecast"

_HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS STRING)) % 5 = 0"


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal stats and output hash."""
    return repeats.remove_repeats(
        read(spark, sf_dir, "documents"), length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's per-category toxicity probabilities and an ``is_toxic`` flag."""
    documents = read(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(documents, read(spark, sf_dir, "labels"))
    return documents.select(
        "doc_id", model.probabilities("text").alias("chances")
    ).selectExpr(
        "doc_id",
        f"chances.toxic >= {TOXICITY_THRESHOLD} AS is_toxic",
        "chances.toxic AS score",
        *(f"chances.{category} AS p_{category}" for category in model.categories[:-1]),
    )


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find known licences that match a document's full text or one of its lines or paragraphs."""
    documents = read(spark, sf_dir, "documents")
    return licences.scan_licences(
        documents, licences.builtin_catalogue(spark)
    ).selectExpr(
        "doc_id",
        "digest AS canonical_sha256",
        "licence AS whole_text_licence",
        "size(notices) AS n_licences",
        "nullif(array_join(notices, ','), '') AS licences",
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and links at a Jaccard threshold of 0.8 on 5-word shingles."""
    return jaccard_join.find_duplicate_clusters(read(spark, sf_dir, "documents"))


def surrogate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and report the number and kinds of replacements per document."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_SURROGATE_KEY).encode()
    documents = read(spark, sf_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(documents, key).selectExpr(
        "doc_id",
        "text",
        "size(replacements) AS n_replaced",
        "array_join(array_sort(array_distinct(replacements.kind)), ',') AS kinds",
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five cosine neighbours, excluding self, for each ``vec_id`` divisible by 50."""
    embeddings = read(spark, sf_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    queries = embeddings.filter("vec_id % 50 = 0")
    return index.search(
        queries, NUM_NEIGHBOURS, index.calibrate(queries, NUM_NEIGHBOURS).visits
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a neural network trained with 20% of labels held out."""
    documents = read(spark, sf_dir, "documents")
    train_labels = read(spark, sf_dir, "labels").filter(f"NOT ({_HOLDOUT_PREDICATE})")
    model = quality.fit_quality(documents, train_labels)
    return documents.select("doc_id", model.score("text").alias("score")).selectExpr(
        "doc_id",
        f"{_HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"CAST(score >= {QUALITY_THRESHOLD} AS INT) AS predicted",
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 size-balanced shards, and checksum its text.

    Range boundaries depend on the shard count, so ``grown_shard`` is unknown and left null.
    """
    documents = read(spark, sf_dir, "documents").selectExpr(
        "doc_id", "text", "crc32(coalesce(text, '')) AS text_crc32"
    )
    return sharding.assign_shards(documents, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    documents = read(spark, sf_dir, "documents")
    benchmark = read(spark, sf_dir, "benchmark")
    return decontamination.find_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(items) AS BIGINT) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def weighted_mix(documents: DataFrame) -> DataFrame:
    """Sample sources with cyclic weights 1, 2, 3, 1, ..., targeting the input's total word count."""
    sizes = mixing.measure(documents)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    return mixing.sample_mix(sizes, targets)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return weighted_mix(read(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
