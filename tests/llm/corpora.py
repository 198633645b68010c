"""Data for the corpus tests. All of it is synthetic, including any PII and abusive content."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokecast.sources.tables import create_dataframe

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row doc_key text_key key range first_slot hits items spans copies edits score".split()
_SYLLABLES = "ba do fe gi ku la mo ne pi ro su ta vé wo zü".split()


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and long texts, and duplicate rows and IDs."""
    duplicate_row = (905, generate_text("repeated", 40), "a")
    return [
        (900, None, "a"),
        (901, "", None),
        (902, " \t\n", "b"),
        (903, generate_text("long", 60_000), "b"),
        (None, generate_text("nameless", 30), None),
        (None, None, None),
        duplicate_row,
        duplicate_row,
        (906, generate_text("first", 25), "a"),
        (906, generate_text("second", 25), "a"),
        (-7, "日本語のテキスト \0 😀", "ä"),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (id, text[, source]) rows, adding columns to test name collisions."""
    df = create_dataframe(spark, [(*row, "a")[:3] for row in rows], SCHEMA)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def preserves_extra_columns(result_df: DataFrame) -> bool:
    return result_df.select(*CONFLICTING_COLUMNS).distinct().collect() == [
        tuple(CONFLICTING_COLUMNS)
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Rows sorted as :func:`tests.compare.rows` sorts them."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])
