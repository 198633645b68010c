"""Mix sources to target weights using balanced sampling.

A source's sampling rate (target divided by size) is the expected number of copies per document.
The integer part is always included. The fractional part is an inclusion probability, which the
cube method rounds to 0 or 1 while balancing the source's word and document totals.

Each source is hash-partitioned into blocks of bounded size. The flight phase resolves all but a
few documents per block, and the rest carry over to the next level. The landing phase runs only
at the last level, on two documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from spokecast.llm import arrays, cube
from spokecast.llm.corpus import ROW_KEY, select_with_row_key, store, make_text_udf
from spokecast.operators.frames import summarize

_MAX_CARRYOVER_UNITS = 64
_UNIT_SCHEMA = (
    "doc_key BIGINT, text_key BIGINT, doc_id BIGINT, source STRING, size BIGINT,"
    " source_size BIGINT, target DOUBLE, copies BIGINT, chance DOUBLE, blocks BIGINT, block BIGINT"
)


def measure(documents: DataFrame) -> DataFrame:
    """Return each row's ``source`` and ``size`` in words, split on ASCII whitespace (0 if null)."""
    word_count = make_text_udf(_count_words, "BIGINT")("text").alias("size")
    columns = [col("doc_id").cast("long"), col("source").cast("string"), word_count]
    return store(select_with_row_key(documents, *columns))


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, cycling weights over sources in code point order, nulls last."""
    sorted_sources = sizes.select("source").distinct().orderBy(asc_nulls_last("source"))
    sources = store(sorted_sources.withColumn("part", spark_partition_id()))
    # Rank within each sorted partition, so the global window sees only one row per partition.
    offset_expr = "sum(count) OVER (ORDER BY part) - count AS before"
    partition_offsets = broadcast(
        sources.groupBy("part").count().selectExpr("part", offset_expr)
    )
    rank = expr(
        "before + row_number() OVER (PARTITION BY part ORDER BY source NULLS LAST) - 1"
    )
    weight = lit([float(weight) for weight in weight_cycle])[rank % len(weight_cycle)]
    return sources.join(partition_offsets, "part").select(
        "source", weight.alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_repeats: float = 3.0,
) -> DataFrame:
    """Return ``source, documents, source_size, target`` for a mix of ``fraction`` times all words.

    Targets are proportional to the weights and capped at ``max_repeats`` times the source size.
    Any excess is redistributed by weight until no target exceeds its cap. Null is treated as a
    regular source. Sources without a positive weight get a zero target, and multiple weights for
    the same source are summed.
    """
    size_rows = sizes.selectExpr("source", "1 AS documents", "size", "0D AS weight")
    weight_rows = weights.selectExpr(
        "source", "0", "0", "greatest(CAST(weight AS DOUBLE), 0D)"
    )
    totals = summarize(
        size_rows.union(weight_rows),
        ["source"],
        documents="sum(documents)",
        source_size="sum(size)",
        weight="sum(weight)",
    )
    sources = store(totals.filter("documents > 0"))
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        num_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(fraction)
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = least(weight * words_per_weight, cap)
            return sources.withColumn("target", target).drop("weight")
        words_per_weight = remaining_words / uncapped_weight
        prev_num_capped = num_capped


def sample_mix(
    sizes: DataFrame, targets: DataFrame, seed: int = 0, block_rows: int = 4096
) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of ``copies`` to every row of ``sizes``.

    ``copies`` is the source's sampling rate rounded down or up. A source's word count deviates
    from its target by at most half its longest document (usually far less), and its document
    count deviates by less than two. The sample depends only on the rows and the seed, not on row
    order or partitioning. Duplicate rows and rows with a null id are sampled like any other. A
    source with no words gets no copies.
    """
    if block_rows < 4 * _MAX_CARRYOVER_UNITS:
        raise ValueError(f"block_rows must be at least {4 * _MAX_CARRYOVER_UNITS}")
    source_targets = targets.withColumnRenamed("source", "goal_source")
    rate = "coalesce(try_divide(target, source_size), 0D)"
    pending = sizes.join(source_targets, expr("source <=> goal_source")).selectExpr(
        *sizes.columns,
        "source_size",
        "target",
        f"floor({rate}) AS copies",
        f"{rate} % 1 AS chance",
        f"ceil(documents / {block_rows}) AS blocks",
    )
    level_results = []
    while True:
        block = expr(
            f"pmod(xxhash64(doc_key, text_key, {seed}, {len(level_results)}), blocks)"
        )
        bucketed = pending.withColumn(
            "block", xxhash64("source", block, lit([seed, len(level_results)]))
        )
        sampled = store(
            bucketed.groupBy("source", "block").applyInArrow(
                _sample_block, _UNIT_SCHEMA
            )
        )
        level_results.append(
            sampled.filter("chance = 0").drop("chance", "blocks", "block")
        )
        next_num_blocks = expr(f"ceil(blocks * {_MAX_CARRYOVER_UNITS} / {block_rows})")
        pending = sampled.filter("chance > 0").withColumn("blocks", next_num_blocks)
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, level_results)


def replicate_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Build the mixed corpus by emitting each document, with all columns, once per sampled copy.

    Rows with the same id, text and source are deduplicated, and their copy counts are summed.
    """
    keyed_rows = select_with_row_key(
        documents, xxhash64(col("source").cast("string")), struct("*")
    )
    join_keys = [*ROW_KEY, "source_key"]
    copy_counts = summarize(
        mix.withColumn("source_key", xxhash64("source")),
        join_keys,
        copies="sum(copies)",
    )
    selected = (
        keyed_rows.toDF(*join_keys, "row")
        .dropDuplicates(join_keys)
        .join(copy_counts.filter("copies > 0"), join_keys)
    )
    return selected.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _count_words(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.text_bytes(texts)
    row_indices, _, _ = arrays.find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    return pa.array(np.bincount(row_indices, minlength=len(texts)))


def _sample_block(block: pa.Table) -> pa.Table:
    """Run the flight phase on one block, and finish sampling if it is the source's only block."""
    block = block.sort_by(
        [(name, "descending") for name in ("size", *ROW_KEY, "chance")]
    )
    rng = np.random.default_rng(block["block"][0].as_py() % 2**64)
    sizes = block["size"].to_numpy()
    probabilities = cube.run_flight_phase(
        block["chance"].to_numpy(), sizes, rng, leave=_MAX_CARRYOVER_UNITS
    )
    if block["blocks"][0].as_py() == 1:
        probabilities = cube.finish_sampling(probabilities, sizes, rng)
    updated_columns = {
        "copies": block["copies"].to_numpy() + (probabilities == 1),
        "chance": probabilities % 1,
    }
    return pa.table(
        {name: updated_columns.get(name, block[name]) for name in block.column_names}
    )
