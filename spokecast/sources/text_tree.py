"""Read a directory tree of UTF-8 text files as rows of ``file_path, line_no, line_text``.

Spark's built-in readers skip names that start with ``_`` or ``.``, and fail the job on the first
unreadable file. Here executors list and read the files through Arrow's file systems (local or
mounted, HDFS, S3, GCS, Azure) by byte range, so a large file is split across tasks.

``line_no`` is the line's byte offset, so it depends only on the file's contents. A row with a null
``line_text`` is a marker. If its ``line_no`` is set, it flags a range that could not be read or
decoded. Otherwise it is a per-file placeholder, so files that yield no lines still appear.
"""

from __future__ import annotations

import io
import os
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from spokecast.operators.frames import spread, summarize
from spokecast.sources import folders
from spokecast.sources.workspace import MaterializedLookup, materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "file_path STRING, size BIGINT"

_CHUNK_BYTES = 4 << 20
_HEAD_BYTES = 1 << 10
_READ_ATTEMPTS = 3
_MAX_LINE_BYTES = 256 << 20
_IS_COMPRESSED = r"file_path RLIKE r'\.(gz|bz2|zst|lz4)$'"
_UNBOUNDED_OFFSET = 2**62
_LF, _CR = b"\n\r"


@dataclass(frozen=True)
class FileTree:
    """A text source backed by a materialized ``listing`` of the files under the URI ``root``.

    Only files matching the SQL predicate ``opens`` are read. If ``numbered`` is set, ``line_no``
    is a 1-based line number, which requires an extra pass over the data.
    """

    root: str
    listing: DataFrame
    opens: str = "true"
    numbered: bool = False

    @classmethod
    def below(
        cls, spark: SparkSession, source_dir: str, opens: str = "true"
    ) -> FileTree:
        """List all files under ``source_dir``, walking second-level directories in parallel."""
        root = folders.resolve_uri(spark, source_dir)
        root_df = spark.range(0, 1, 1, 1).selectExpr(
            "'' AS file_path", "CAST(NULL AS BIGINT) AS size"
        )
        shallow_listing = root_df.mapInArrow(
            partial(_walk, root=root, levels=2), LISTING_SCHEMA
        )
        listing = spread(shallow_listing, "file_path").mapInArrow(
            partial(_walk, root=root), LISTING_SCHEMA
        )
        return cls(root, materialize(listing), opens)

    @property
    def spark(self) -> SparkSession:
        """The session that reads the files."""
        return self.listing.sparkSession

    def without(self, excluded_files: DataFrame) -> FileTree:
        """Return a tree of the files whose ``file_path`` is not in ``excluded_files``."""
        remaining_files = self.listing.join(excluded_files, "file_path", "left_anti")
        return replace(self, listing=materialize(remaining_files))

    def lines(self) -> DataFrame:
        """Return all lines, plus a marker row for every listed file."""
        return self._with_markers(self._read_all(self.listing))

    def first_lines(self) -> DataFrame:
        """Like :meth:`lines`, but stop reading each file once it yields a non-empty line."""
        ranges = self.listing.filter(self.opens).selectExpr(
            "file_path", "0L AS start", f"{_UNBOUNDED_OFFSET} AS end"
        )
        return self._with_markers(
            self._read(spread(ranges, "file_path"), head_only=True)
        )

    def map_lines(
        self,
        file_lookup: MaterializedLookup,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Add the ``file_lookup`` columns to each line and apply ``transform``.

        The lookup is joined to the listing, so each read task receives its files' lookup rows.
        """
        return transform(
            self._read_all(self.listing.join(file_lookup.join_side, "file_path"))
        )

    def _with_markers(self, lines: DataFrame) -> DataFrame:
        projected_lines = lines.select("file_path", "line_no", "line_text")
        return projected_lines.unionByName(
            self.listing.select("file_path"), allowMissingColumns=True
        )

    def _read_all(self, files: DataFrame) -> DataFrame:
        max_partition_bytes = self.spark._jconf.filesMaxPartitionBytes()
        split_size_expr = (
            f"IF({_IS_COMPRESSED}, {_UNBOUNDED_OFFSET}, {max_partition_bytes})"
        )
        start_expr = f"explode(transform(sequence(0, (size - 1) DIV {split_size_expr}), n -> n * {split_size_expr}))"
        ranges = (
            files.filter(self.opens)
            .filter("size > 0")
            .selectExpr("*", f"{start_expr} AS start")
        )
        ranges = ranges.withColumn("end", expr(f"start + {split_size_expr}")).drop(
            "size"
        )
        total_bytes = self.listing.agg(F.sum("size")).first()[0] or 0
        num_tasks = max(
            total_bytes // max_partition_bytes,
            self.spark.sparkContext.defaultParallelism,
        )
        if self.numbered:
            lines = self._read(
                ranges.select("file_path", "start", "end").repartition(num_tasks)
            )
            line_counts = summarize(
                lines, ["file_path", "start"], lines="count(line_text)"
            )
            preceding_lines_expr = (
                "sum(lines) OVER (PARTITION BY file_path ORDER BY start) - lines"
            )
            first_line_numbers = materialize(
                line_counts.selectExpr(
                    "file_path", "start", f"{preceding_lines_expr} + 1 AS first"
                )
            )
            ranges = ranges.join(first_line_numbers, ["file_path", "start"])
        return self._read(ranges.repartition(num_tasks))

    def _read(self, ranges: DataFrame, head_only: bool = False) -> DataFrame:
        line_schema = StructType.fromDDL("line_no BIGINT, line_text STRING")
        read_partition = partial(_read_ranges, root=self.root, head_only=head_only)
        return ranges.mapInArrow(
            read_partition, StructType([*ranges.schema, *line_schema])
        )


def _walk(
    batches: Iterator[pa.RecordBatch], root: str, levels: int = sys.maxsize
) -> Iterator[pa.RecordBatch]:
    """Expand each directory row (null ``size``) into its contents, up to ``levels`` deep."""
    filesystem, base_path = fs.FileSystem.from_uri(root)
    for batch in batches:
        is_file = batch["size"].is_valid()
        yield batch.filter(is_file)
        pending_dirs = [
            (path, 1)
            for path in batch["file_path"].filter(pc.invert(is_file)).to_pylist()
        ]
        while pending_dirs:
            (directory, depth), records = pending_dirs.pop(), []
            for entry in _list_entries(
                filesystem, f"{base_path}/{directory}".rstrip("/")
            ):
                path = f"{directory}/{entry.base_name}".lstrip("/")
                if entry.type != fs.FileType.Directory:
                    records.append({"file_path": path, "size": entry.size or 0})
                elif depth < levels:
                    pending_dirs.append((path, depth + 1))
                else:
                    records.append({"file_path": path, "size": None})
            yield pa.RecordBatch.from_pylist(records, batch.schema)


def _list_entries(filesystem: fs.FileSystem, directory: str) -> list[fs.FileInfo]:
    """List a directory's direct children, including broken symlinks that Arrow would omit."""
    if isinstance(filesystem, fs.LocalFileSystem):
        return filesystem.get_file_info(
            [f"{directory}/{name}" for name in os.listdir(directory)]
        )
    return filesystem.get_file_info(fs.FileSelector(directory))


def _read_ranges(
    batches: Iterator[pa.RecordBatch], root: str, head_only: bool
) -> Iterator[pa.RecordBatch]:
    """Explode each byte-range row into one row per line that starts in the range."""
    filesystem, base_path = fs.FileSystem.from_uri(root)
    for batch in batches:
        for row_index, byte_range in enumerate(batch.to_pylist()):
            path = f"{base_path}/{byte_range['file_path']}"
            next_line_no = byte_range.get("first")
            chunk_bytes = _HEAD_BYTES if head_only else _CHUNK_BYTES
            for offsets, lines in _read_lines(
                filesystem, path, byte_range["start"], byte_range["end"], chunk_bytes
            ):
                if next_line_no:
                    offsets = np.arange(next_line_no, next_line_no + len(lines))
                    next_line_no = next_line_no + len(lines)
                repeated_rows = batch.take(np.full(len(lines), row_index))
                yield repeated_rows.append_column("line_no", offsets).append_column(
                    "line_text", lines
                )
                if head_only and pc.max(pc.binary_length(lines)).as_py():
                    break


def _read_lines(
    filesystem: fs.FileSystem, path: str, start: int, end: int, chunk_bytes: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the byte offsets and text of the lines that start in a range.

    I/O errors are retried from the current offset. Invalid data or exhausted retries yield a
    null marker.
    """
    for attempt in count(1):
        try:
            with _open_at_line(filesystem, path, start) as reader:
                start = reader.tell() if start else 0
                while start < end and (
                    chunk := reader.read(min(chunk_bytes, end - start))
                ):
                    chunk += b"" if chunk[-1] == _LF else _read_rest_of_line(reader)
                    offsets, lines = _split_lines(np.frombuffer(chunk, np.uint8))
                    yield start + offsets, lines
                    start += len(chunk)
            return
        except (OSError, pa.ArrowInvalid) as error:
            if attempt == _READ_ATTEMPTS or isinstance(error, pa.ArrowInvalid):
                yield np.array([start]), pa.nulls(1, pa.string())
                return
            time.sleep(0.2 * attempt)


def _open_at_line(
    filesystem: fs.FileSystem, path: str, start: int
) -> io.BufferedReader:
    """Open a reader at the first line that begins at or after byte offset ``start``."""
    if not start:
        return io.BufferedReader(filesystem.open_input_stream(path))
    reader = io.BufferedReader(filesystem.open_input_file(path))
    reader.seek(start - 1)
    _read_rest_of_line(reader)
    return reader


def _read_rest_of_line(reader: io.BufferedReader) -> bytes:
    """Read through the next LF, rejecting oversized lines to avoid running out of memory."""
    remainder = reader.readline(_MAX_LINE_BYTES)
    if len(remainder) == _MAX_LINE_BYTES:
        raise pa.ArrowInvalid("The line does not end")
    return remainder


def _split_lines(data: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Split a buffer of complete lines on LF, CRLF or CR, and validate them as UTF-8."""
    is_newline = (data == _LF) | (data == _CR)
    newline_offsets = np.flatnonzero(is_newline[:-1])
    ends_line = (data[newline_offsets] == _LF) | (data[newline_offsets + 1] != _LF)
    line_starts = np.append(0, newline_offsets[ends_line] + 1)
    text = data[~is_newline]
    value_offsets = np.append(
        line_starts - np.searchsorted(newline_offsets, line_starts), len(text)
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(value_offsets), pa.py_buffer(text)]
    return line_starts, pa.Array.from_buffers(
        pa.binary(), len(line_starts), buffers
    ).cast(pa.string())
