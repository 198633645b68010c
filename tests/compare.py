"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query, registering the Parquet files it references in ``data_dir`` as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _is_inexact(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def _to_flat_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(column) if pa.types.is_list(column.type) else column
    ).to_numpy()


def _column_types(table: pa.Table) -> list[tuple[str, object]]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not _is_inexact(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if _is_inexact(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                _to_flat_numpy(actual_col),
                _to_flat_numpy(expected_col),
                rtol=1e-9,
                atol=1e-11,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), field.name


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the Spark result matches the DuckDB query's result on the same files."""
    assert_same_table(result_df.toArrow(), run_sql(sql, data_dir))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )
