"""Text quality scoring with a byte-level convolutional network.

The network is trained on a bounded sample of labelled texts. Its few thousand weights are
serialized in the task closure, so scoring is a single pass over all bytes with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from spokecast.llm import byte_cnn
from spokecast.llm.corpus import sample_labelled_documents, make_text_udf


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier that uses text as its only input."""

    weights: byte_cnn.Weights

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1. Null text is scored as empty text (all padding)."""
        return make_text_udf(partial(_predict, self.weights), "DOUBLE")(text)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    steps: int = 400,
    max_rows: int = 12_800,
    max_bytes: int = 32 << 20,
) -> QualityModel:
    """Train on the 0/1 ``label_col``, using at most ``max_rows`` documents and ``max_bytes`` bytes.

    Rows with a null id or label are excluded. With no labelled rows, every score is 0.5.
    """
    sample = sample_labelled_documents(
        documents, labels, [label_col], max_rows, max_bytes
    )
    table = sample.toArrow().sort_by("draw")
    texts = table["text"].combine_chunks()
    targets = table[label_col].to_numpy()
    return QualityModel(byte_cnn.train(texts, targets, steps))


def _predict(weights: byte_cnn.Weights, texts: pa.Array) -> pa.Array:
    return pa.array(byte_cnn.predict(weights, texts))
