"""Text files that are already stored as a table of ``file_path, line_no, line_text``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from spokecast.sources.workspace import (
    MaterializedLookup,
    materialize,
    materialize_lookup,
)


@dataclass(frozen=True)
class LineTable:
    """A table with the same read interface as :class:`~spokecast.sources.text_tree.FileTree`."""

    table: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The session that reads the table."""
        return self.table.sparkSession

    def lines(self) -> DataFrame:
        """Return all lines."""
        return self.table.select("file_path", "line_no", "line_text")

    def first_lines(self) -> DataFrame:
        """Return all lines, since a table scan cannot read just the start of each file."""
        return self.lines()

    def map_lines(
        self,
        file_lookup: MaterializedLookup,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Join the lines to ``file_lookup`` on ``file_path`` and apply ``transform``.

        ``transform`` must process each file independently. The text is never shuffled: if the
        lookup is too large to broadcast, it is split into path ranges that fit, and each range
        filter is pushed down to the scan.
        """
        ranges = [] if file_lookup.parts == 1 else _path_ranges(file_lookup)
        if len(ranges) < 2:
            return transform(
                self.lines().join(broadcast(file_lookup.table), "file_path")
            )
        results = []
        for min_path, max_path in ranges:
            in_range = col("file_path").between(min_path, max_path)
            line_table = LineTable(self.table.filter(in_range))
            lookup_df = file_lookup.table.filter(in_range)
            results.append(
                materialize(
                    line_table.map_lines(materialize_lookup(lookup_df), transform)
                )
            )
        return reduce(DataFrame.unionByName, results)


def _path_ranges(file_lookup: MaterializedLookup) -> list[tuple[str, str]]:
    """Return inclusive path bounds for about ``parts`` ranges with similar file counts."""
    num_partitions = min(file_lookup.parts, file_lookup.table.count() or 1)
    partitioned_paths = file_lookup.table.select("file_path").repartitionByRange(
        num_partitions, "file_path"
    )
    bounds = partitioned_paths.groupBy(spark_partition_id()).agg(
        F.min("file_path"), F.max("file_path")
    )
    return [(min_path, max_path) for _, min_path, max_path in bounds.collect()]
