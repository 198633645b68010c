"""Train/test splits and cross-validation folds for hourly time series."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import astuple, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from spokecast.functions.clock import from_epoch_hour, to_epoch_hour
from spokecast.operators.frames import summarize, with_overall
from spokecast.operators.timeline import with_running_sums
from spokecast.sources.tables import create_dataframe

log = logging.getLogger(__name__)

FOLD_COUNT = 5
FOLD_ROWS = 672


def with_holdout(series: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add a deterministic ``is_test`` flag based on a hash of ``datetime``.

    Unlike ``randomSplit``, the assignment is stable across repartitioning, task retries and
    newly added rows.
    """
    if not 0 <= fraction < 1:
        raise ValueError(
            f"The hold-out fraction must be at least 0 and below 1, not {fraction}"
        )
    threshold = f"{int(fraction * 0x10000):04x}"
    return series.withColumn(
        "is_test",
        expr(f"md5(concat('{seed:d}:', CAST(datetime AS STRING))) < '{threshold}'"),
    )


@dataclass(frozen=True)
class Fold:
    """An expanding-window cross-validation fold. Bounds are inclusive epoch hours."""

    fold: int
    train_rows: int
    test_rows: int
    train_start: int
    train_end: int
    test_start: int
    test_end: int

    def is_training(self) -> Column:
        """Return a predicate matching the fold's training hours."""
        return to_epoch_hour("datetime") <= self.train_end

    def is_test(self) -> Column:
        """Return a predicate matching the fold's test hours."""
        return to_epoch_hour("datetime").between(self.test_start, self.test_end)


def plan_folds(
    series: DataFrame, count: int = FOLD_COUNT, rows: int = FOLD_ROWS
) -> list[Fold]:
    """Split the end of a materialized series into ``count`` folds of ``rows`` test hours each.

    Uses a top-k on the latest hours to avoid sorting the whole series. Logs a warning and returns
    an empty list if the series is too short.
    """
    total_test_rows = count * rows
    epoch_hours = series.select(to_epoch_hour("datetime").alias("hour_no"))
    latest_hours = epoch_hours.orderBy(desc("hour_no")).limit(total_test_rows + 1)
    tail = summarize(latest_hours, [], tail="sort_array(collect_list(hour_no))")
    bounds = (
        with_overall(tail, epoch_hours, hours="count(*)", train_start="min(hour_no)")
        .filter(f"size(tail) > {total_test_rows}")
        .withColumn("fold", expr(f"explode(sequence(0, {count - 1}))"))
        .selectExpr(
            "fold",
            f"hours - {total_test_rows} + fold * {rows} AS train_rows",
            f"{rows} AS test_rows",
            "train_start",
            f"tail[fold * {rows}] AS train_end",
            f"tail[fold * {rows} + 1] AS test_start",
            f"tail[(fold + 1) * {rows}] AS test_end",
        )
    )
    folds = [Fold(**row.asDict()) for row in bounds.collect()]
    if not folds:
        log.warning(
            "The series is too short for %d folds: it needs over %d hours",
            count,
            total_test_rows,
        )
    return folds


def fold_table(spark: SparkSession, folds: list[Fold]) -> DataFrame:
    """Convert folds to a DataFrame, with their bounds as timestamps."""
    bound_columns = ("train_start", "train_end", "test_start", "test_end")
    bigint_fields = ", ".join(
        f"{name} BIGINT" for name in ("train_rows", "test_rows", *bound_columns)
    )
    df = create_dataframe(spark, map(astuple, folds), f"fold INT, {bigint_fields}")
    return df.withColumns({name: from_epoch_hour(name) for name in bound_columns})


def cutoff_date(
    series: DataFrame, train_fraction: Fraction = Fraction(4, 5)
) -> dt.date | None:
    """Return the date of the first row after the earliest ``train_fraction`` of the series.

    The series should be materialized. Returns None if it is empty.
    """
    numbered = with_overall(
        with_running_sums(series, row_no="1L"), series, hours="count(*)"
    )
    cutoff_row = numbered.filter(
        f"row_no - 1 = hours * {train_fraction.numerator} DIV {train_fraction.denominator}"
    )
    return cutoff_row.selectExpr("min(CAST(datetime AS DATE))").first()[0]
