"""Multi-label toxicity scoring with a classifier chain.

Executors extract features from a bounded sample of labelled texts and filter out uninformative
ones; the chain is fitted on the remaining features. Scoring is a single pass with no shuffle.
The features are hashed words and their 3- to 8-byte prefixes, which approximate stemming. Each
value is the square root of the length-normalized term frequency, so that a text does not score
higher just because it is long.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from spokecast.llm import arrays
from spokecast.llm.classifier_chain import (
    FEATURE_BITS,
    Link,
    SparseRows,
    fit_chain,
    candidate_feature_mask,
    predict_chain,
)
from spokecast.llm.corpus import sample_labelled_documents, make_text_udf
from spokecast.llm.words import TokenizedBatch
from spokecast.operators.frames import spread

# English keywords used to assign categories to texts that are already labelled toxic.
CATEGORY_KEYWORDS = {
    "obscene": ("asshole", "bastard", "bitch", "crap", "fuck", "fucking", "shit"),
    "threat": ("die", "hurt", "kill", "murder", "shoot", "stab"),
    "insult": (
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "pathetic",
        "stupid",
    ),
}

_STEM_BYTES = range(3, 9)
_FEATURE_PARTITIONS = 32
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"rows": pa.int32(), "columns": pa.int32(), "values": pa.float32()}
)
_ENTRY_SCHEMA = "rows INT, columns INT, values FLOAT"
_PARTITIONED_ENTRIES_SCHEMA = (
    "part INT, rows ARRAY<INT>, columns ARRAY<INT>, values ARRAY<FLOAT>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier chain. The last category is the overall toxicity label."""

    categories: Sequence[str]
    links: Sequence[Link]

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct of per-category probabilities. Null text is scored as an empty string."""
        fields = ", ".join(f"`{name}` DOUBLE" for name in self.categories)
        return make_text_udf(partial(_predict, self.categories, self.links), fields)(
            text
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep rows whose overall probability is below ``threshold``, preserving all columns."""
        return documents.filter(
            self.probabilities("text")[self.categories[-1]] < threshold
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    cues: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
    folds: int = 8,
    max_rows: int = 20_000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Fit a classifier chain on the binary ``categories`` columns of ``labels``.

    The overall label must come last. Training uses at most ``max_rows`` labelled documents and
    ``max_bytes`` of text. If only the overall label is given, category labels are derived from
    the keywords in ``cues``: a toxic text gets every category with a matching keyword, or
    ``implicit`` if none match. Keywords only label the sample and are never used for scoring.
    Duplicate texts go to the same fold. With no labelled rows, every probability is 0.1.
    """
    sample = sample_labelled_documents(
        documents, labels, categories, max_rows, max_bytes
    )
    if len(categories) == 1 and cues:
        derived_labels = _derive_category_labels(col(categories[0]) > 0, cues)
        sample = sample.withColumns(derived_labels)
        categories = [*derived_labels, *categories]
    fold = pmod(xxhash64("text"), lit(folds)).alias("fold")
    label_table = sample.select(
        "draw", fold, array(*categories).alias("marks")
    ).toArrow()
    draws, fold_ids, label_lists = label_table.sort_by("draw").columns
    label_matrix = pc.list_flatten(label_lists).to_numpy().reshape(-1, len(categories))
    features = _screen_features(
        sample, draws.to_numpy(), label_matrix, fold_ids.to_numpy()
    )
    return ToxicityModel(
        categories, fit_chain(features, label_matrix, fold_ids.to_numpy())
    )


def _derive_category_labels(
    is_toxic: Column, cues: Mapping[str, Sequence[str]]
) -> dict[str, Column]:
    patterns = {
        name: "|".join(rf"\Q{word}\E" for word in words) for name, words in cues.items()
    }

    def contains_keyword(pattern: str) -> Column:
        return col("text").rlike(rf"(?iU)\b(?:{pattern})\b")

    conditions = {name: contains_keyword(pattern) for name, pattern in patterns.items()}
    conditions["implicit"] = ~contains_keyword("|".join(patterns.values()))
    return {
        name: (is_toxic & condition).cast("int")
        for name, condition in conditions.items()
    }


def _screen_features(
    sample: DataFrame, draws: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> SparseRows:
    """Select candidate features per partition and return a sparse matrix in ``draws`` order."""

    def screen_partition(group: pa.Table) -> pa.Table:
        entries = pa.table(
            [pc.list_flatten(group[name]) for name in _ENTRY_ARROW_SCHEMA.names],
            schema=_ENTRY_ARROW_SCHEMA,
        )
        return entries.filter(
            candidate_feature_mask(_to_sparse_rows(entries, len(draws)), labels, folds)
        )

    texts = spread(sample.select("draw", "text"), "draw")
    partitions = texts.mapInArrow(
        partial(_partition_entries, draws=draws), _PARTITIONED_ENTRIES_SCHEMA
    ).groupBy("part")
    selected = partitions.applyInArrow(screen_partition, _ENTRY_SCHEMA).toArrow()
    return _to_sparse_rows(
        selected.sort_by([("rows", "ascending"), ("columns", "ascending")]), len(draws)
    )


def _partition_entries(
    batches: Iterator[pa.RecordBatch], draws: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the sparse entries of each slice of texts, with one row per feature partition."""
    for batch in batches:
        for text_slice in arrays.text_slices(batch["text"]):
            features = extract_text_features(batch["text"][text_slice])
            rows = np.searchsorted(draws, batch["draw"][text_slice].to_numpy())[
                features.rows
            ]
            partition_ids = (features.columns % _FEATURE_PARTITIONS).astype(np.uint8)
            entries = pa.record_batch(
                [rows, features.columns, features.values], schema=_ENTRY_ARROW_SCHEMA
            )
            fields = entries.take(np.argsort(partition_ids, kind="stable")).columns
            list_arrays = [
                arrays.list_array(partition_ids, field, _FEATURE_PARTITIONS)
                for field in fields
            ]
            all_partition_ids = np.arange(_FEATURE_PARTITIONS, dtype=np.int32)
            yield pa.record_batch(
                [all_partition_ids, *list_arrays], ["part", *_ENTRY_ARROW_SCHEMA.names]
            )


def _to_sparse_rows(entries: pa.Table, num_rows: int) -> SparseRows:
    return SparseRows(
        num_rows, *(entries[name].to_numpy() for name in _ENTRY_ARROW_SCHEMA.names)
    )


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Extract hashed word and prefix features from each text, without truncating it."""
    words = TokenizedBatch.of(texts)
    row_keys = arrays.sizes_to_row_indices(words.counts) << FEATURE_BITS
    prefixes = words.heads()
    hashed_terms = [(row_keys, words.hashes())]
    for size in _STEM_BYTES:
        has_stem = words.sizes >= size
        hashed_terms.append(
            (row_keys[has_stem], arrays.mix64(prefixes[has_stem] << (64 - 8 * size)))
        )
    keys = [
        rows | (hashes >> (64 - FEATURE_BITS)).view(np.int64)
        for rows, hashes in hashed_terms
    ]
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = unique_keys >> FEATURE_BITS
    columns = unique_keys & ((1 << FEATURE_BITS) - 1)
    values = np.sqrt(counts / words.counts[rows]).astype(np.float32)
    return SparseRows(len(texts), rows, columns, values)


def _predict(
    categories: Sequence[str], links: Sequence[Link], texts: pa.Array
) -> pa.Array:
    probabilities = predict_chain(links, extract_text_features(texts))
    return arrays.struct_array(**dict(zip(categories, probabilities.T, strict=True)))
