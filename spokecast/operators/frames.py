"""Generic DataFrame transformations shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr


def summarize(
    table: DataFrame, keys: Sequence[str], **measures: str | Column
) -> DataFrame:
    """Group by SQL key expressions and compute named aggregates, given as SQL or Columns."""
    aggregates = [
        (
            expr(f"{measure} AS `{name}`")
            if isinstance(measure, str)
            else measure.alias(name)
        )
        for name, measure in measures.items()
    ]
    return table.groupBy(*[expr(key) for key in keys]).agg(*aggregates)


def with_column_evaluated_once(table: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Catalyst inlines a column's expression into every filter it pushes below the projection.
    Producing the column with a generator blocks that predicate pushdown.
    """
    return table.withColumn(name, explode(array(value)))


def with_overall(table: DataFrame, source: DataFrame, **measures: str) -> DataFrame:
    """Add global aggregates of ``source`` to every row, using a single scalar subquery."""
    fields = ", ".join(f"{measure} AS `{name}`" for name, measure in measures.items())
    global_aggs = source.selectExpr(f"struct({fields})").scalar()
    return (
        table.withColumn("overall", global_aggs)
        .select("*", "overall.*")
        .drop("overall")
    )


def get_latest_by_key(
    table: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: str
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, plus any additional aggregates.

    Unlike a ranking window, this aggregates partially before the shuffle and supports streaming.
    """
    value_cols = [name for name in table.columns if name not in (*keys, *order_by)]
    latest_expr = f"max(struct({', '.join([*order_by, *value_cols])}))"
    return summarize(table, keys, winner=latest_expr, **measures).select(
        *keys, "winner.*", *measures
    )


def spread(table: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a step that multiplies the row count.

    Adaptive query execution sizes tasks by their input and would run the fan-out in a single task.
    """
    return table.repartition(table.sparkSession.sparkContext.defaultParallelism, *keys)
