"""Licence detection by the digest of normalized text, using only Spark SQL.

Normalization follows the SPDX matching guidelines: case, punctuation, whitespace, list markers
and copyright lines are ignored, and equivalent spellings are standardized. The whole document,
each paragraph and each line are looked up by exact match. A standalone notice is therefore
detected anywhere in a document, but a modified licence or a passing mention is not.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    split,
)

from spokecast.functions.literals import sql_string, sql_string_array
from spokecast.llm import licence_texts
from spokecast.llm.corpus import ROW_KEY, select_with_row_key
from spokecast.operators.frames import summarize, with_column_evaluated_once
from spokecast.sources.workspace import broadcast_if_small

# Maps spelling variants (or their stems) to the canonical form used for matching.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}

_LINE_START = r"\n[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT = r"(?:copyright\h*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*+\d{4})[^\n]*+"
_ALL_RIGHTS_RESERVED = (
    rf"{_LINE_START}all rights reserved[^\p{{L}}\p{{N}}\n]*+(?![^\n])"
)
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z])[.)]\h++(?=\p{L})"
_IGNORED = rf"{_LINE_START}(?:{_COPYRIGHT}(?:{_ALL_RIGHTS_RESERVED})?|{_LIST_MARKER})"


def normalize_lines(text: Column) -> Column:
    """Normalize text to the lowercase letters and digits used for matching, keeping line breaks."""
    lines = regexp_replace(concat(lit("\n"), lower(text)), _IGNORED, "\n")
    for spelling, canonical in EQUIVALENT_SPELLINGS.items():
        lines = replace(lines, lit(spelling), lit(canonical))
    return regexp_replace(lines, r"[^\p{L}\p{N}\n]++", "")


def _digest(lines: Column) -> Column:
    return sha2(replace(lines, lit("\n"), lit("")), 256)


def build_catalogue(texts: DataFrame) -> DataFrame:
    """Convert ``licence, text`` rows to ``licence, digest`` rows.

    Rows with a null licence, or with null or empty normalized text, are dropped.
    """
    digests = texts.select(
        "licence", _digest(normalize_lines(col("text"))).alias("digest")
    )
    return digests.filter("licence IS NOT NULL AND digest <> sha2('', 256)")


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Build the catalogue of licences and notices in :mod:`~spokecast.llm.licence_texts`."""

    def create_licence_df(rows: Iterable[tuple[str, str]]) -> DataFrame:
        values = ", ".join(
            f"({sql_string(licence)}, {sql_string(text)})" for licence, text in rows
        )
        return spark.sql(f"VALUES {values}").toDF("licence", "text")

    prefix = expr(f"explode({sql_string_array(licence_texts.notice_prefixes())})")
    aliases = create_licence_df(licence_texts.names()).withColumn("opening", prefix)
    notices = aliases.selectExpr("licence", "concat(opening, ' ', text) AS text")
    short_text_digests = build_catalogue(
        create_licence_df(licence_texts.iter_licence_texts()).union(notices)
    )
    return short_text_digests.union(
        create_licence_df(licence_texts.LONG_TEXT_DIGESTS.items())
    )


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Build a catalogue from a directory of ``<licence>.txt`` files, such as the SPDX list."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    licence = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return build_catalogue(
        files.select(licence.alias("licence"), col("value").alias("text"))
    )


def scan_licences(documents: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return ``doc_id``, normalized-text ``digest``, ``licence`` and ``notices`` per document.

    ``licence`` is set when the whole text matches a catalogue entry; ties go to the smallest id.
    ``notices`` is the sorted list of licences matching the whole text, a paragraph or a line. Null
    text is treated as empty and matches nothing. Rows are deduplicated by id and text.
    """
    digest_lookup = broadcast_if_small(catalogue.select("licence", "digest").distinct())
    normalized_text = normalize_lines(coalesce("text", lit("")))
    texts = with_column_evaluated_once(
        select_with_row_key(documents, "doc_id", "text"), "lines", normalized_text
    )
    paragraphs = expr(r"IF(contains(lines, '\n\n'), split(lines, '\n\n'), array())")
    segment_expr = posexplode(concat(array("lines"), paragraphs, split("lines", "\n")))
    segments = texts.select(*ROW_KEY, "doc_id", segment_expr.alias("place", "part"))
    joined = segments.withColumn("digest", _digest(col("part"))).join(
        digest_lookup, "digest", "left"
    )
    document_licences = summarize(
        joined.filter("place = 0 OR licence IS NOT NULL"),
        [*ROW_KEY, "doc_id"],
        digest="max(digest) FILTER (WHERE place = 0)",
        licence="min(licence) FILTER (WHERE place = 0)",
        notices="sort_array(collect_set(licence))",
    )
    return document_licences.drop(*ROW_KEY)
