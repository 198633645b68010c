"""Pseudonymize personal data (PII) consistently across a corpus using realistic surrogates.

All mentions of an entity get the same surrogate, regardless of format or document. Surrogates are
derived from the entity and a secret key, and regenerated if they collide with another surrogate or
a real value of the same kind in the corpus. This keeps distinct entities distinct and avoids
assigning one person's real address or number to another.

Only documents that contain PII are materialized and joined to their surrogates. The rest are
read in a second scan and never shuffled.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_first,
    col,
    expr,
    inline,
    row_number,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from spokecast.llm import entities
from spokecast.llm.corpus import ROW_KEY, select_with_row_key, store, make_text_udf
from spokecast.operators.frames import summarize, with_column_evaluated_once

_MENTION_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "identity": pa.string(),
    }
)


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add a ``replacements`` array column.

    Each replacement holds the mention's ``kind`` and its ``start`` and ``end`` character offsets
    in the original text. An existing ``replacements`` column is overwritten; all rows and other
    columns are preserved. Texts without PII, including null and empty ones, are unchanged. Ids may
    be null or duplicated.

    Raw PII is stored in the shared directory while the application runs.
    """
    keyed_docs = select_with_row_key(documents, struct("*").alias("row"))
    scanned_docs = with_column_evaluated_once(
        keyed_docs, "mentions", find_personal_data("row.text")
    )
    docs_with_pii = store(scanned_docs.where("size(mentions) > 0"))
    mentions = docs_with_pii.select(*ROW_KEY, inline("mentions"))
    edits = summarize(
        mentions.join(assign_surrogates(mentions, key), ["kind", "identity"]),
        ROW_KEY,
        edits="sort_array(collect_set(struct(start, end, kind, surrogate)))",
    )
    rewritten_text = make_text_udf(_apply_replacements, "BINARY")(
        "row.text", "edits"
    ).cast("string")
    rewritten_docs = docs_with_pii.join(store(edits).hint("merge"), ROW_KEY).select(
        col("row").withField("text", rewritten_text), "mentions"
    )
    docs_without_pii = scanned_docs.where("size(mentions) = 0").select(
        "row", "mentions"
    )
    replacements = expr(
        "transform(sort_array(mentions), m -> struct(m.start, m.end, m.kind))"
    )
    output_row = col("row").withField("replacements", replacements)
    return (
        docs_without_pii.union(rewritten_docs)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def find_personal_data(text: Column | str) -> Column:
    """Return the ``start``, ``end``, ``kind`` and ``identity`` of every PII mention in a text."""
    return arrow_udf(_detect_mentions, from_arrow_type(pa.list_(_MENTION_TYPE)))(text)


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Map each ``(kind, identity)`` to a ``surrogate`` that is unique within its kind.

    On a collision, the smallest identity keeps the surrogate and the others retry. Known given
    names are swapped with one another, so only their surrogates may equal a real value.
    """
    if not key:
        raise ValueError("key must not be empty")
    pending = store(mentions.select("kind", "identity").distinct())
    real_values = pending.where(col("kind") != entities.GIVEN_NAME)
    reserved_dfs = [real_values.selectExpr("kind", "identity AS surrogate")]
    assigned_dfs = []
    for attempt in count():
        propose_udf = arrow_udf(
            lambda kinds, ids, n=attempt: _propose_surrogates(key, kinds, ids, n),
            "STRING",
        )
        candidates = pending.withColumn("surrogate", propose_udf("kind", "identity"))
        candidates_and_reserved = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            reserved_dfs,
            candidates,
        )
        collision_window = Window.partitionBy("kind", "surrogate").orderBy(
            asc_nulls_first("identity")
        )
        ranked = candidates_and_reserved.withColumn(
            "wins", row_number().over(collision_window) == 1
        )
        ranked_candidates = store(ranked.where("identity IS NOT NULL"))
        assigned_dfs.append(ranked_candidates.where("wins").drop("wins"))
        reserved_dfs.append(assigned_dfs[-1].drop("identity"))
        pending = ranked_candidates.where("NOT wins").select("kind", "identity")
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, assigned_dfs)


def _decode(text: pa.Scalar) -> str:
    """Decode as UTF-8, preserving invalid bytes with ``surrogateescape``."""
    return text.as_buffer().to_pybytes().decode(errors="surrogateescape")


def _detect_mentions(texts: pa.Array) -> pa.Array:
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, "|".join(entities.PREFILTER_PATTERNS))
    )
    candidate_texts = texts.take(candidate_rows)
    mentions = [[] for _ in range(len(texts))]
    prefilter_masks = [
        pc.match_substring_regex(candidate_texts, pattern).to_pylist()
        for pattern in entities.PREFILTER_PATTERNS
    ]
    for row, text, *prefilter_matches in zip(
        candidate_rows.to_pylist(), candidate_texts, *prefilter_masks, strict=True
    ):
        mentions[row] = entities.find_mentions(_decode(text), prefilter_matches)
    return pa.array(mentions, pa.list_(_MENTION_TYPE))


def _propose_surrogates(
    key: bytes, kinds: pa.Array, identities: pa.Array, attempt: int
) -> pa.Array:
    pairs = zip(kinds.to_pylist(), identities.to_pylist(), strict=True)
    return pa.array(
        [
            entities.propose_surrogate(key, kind, identity, attempt)
            for kind, identity in pairs
        ]
    )


def _apply_replacements(texts: pa.Array, edits: pa.Array) -> pa.Array:
    rewritten_texts = []
    for text, text_edits in zip(map(_decode, texts), edits.to_pylist(), strict=True):
        parts, prev_end = [], 0
        for edit in text_edits:
            mention = text[edit["start"] : edit["end"]]
            render = entities.ENTITY_KINDS[edit["kind"]].render
            parts += [
                text[prev_end : edit["start"]],
                render(mention, edit["surrogate"]),
            ]
            prev_end = edit["end"]
        rewritten_texts.append(
            "".join([*parts, text[prev_end:]]).encode(errors="surrogateescape")
        )
    return pa.array(rewritten_texts, pa.binary())
