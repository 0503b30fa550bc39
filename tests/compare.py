"""Helpers for comparing tables regardless of row order and running DuckDB queries."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and values match, comparing floats within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_keys = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    if sort_keys:
        actual, expected = (
            table.sort_by([(name, "ascending") for name in sort_keys])
            for table in (actual, expected)
        )
    for name in actual.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), name
    if pa.types.is_list(actual.type):
        assert (
            actual.value_lengths().to_pylist() == expected.value_lengths().to_pylist()
        ), name
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
    elif pa.types.is_timestamp(actual.type):
        assert (
            actual.cast(pa.int64()).to_pylist() == expected.cast(pa.int64()).to_pylist()
        ), name
    elif pa.types.is_floating(actual.type):
        assert actual.type == expected.type, name
        values = (array.to_numpy(zero_copy_only=False) for array in (actual, expected))
        np.testing.assert_allclose(
            *values, rtol=tolerance, atol=tolerance / 1000, err_msg=name
        )
    else:
        assert actual.type == expected.type, name
        assert actual.to_pylist() == expected.to_pylist(), name


def columns(df: DataFrame, *sort_keys: str) -> dict[str, np.ndarray]:
    """Collect ``df`` as one NumPy array per column, sorted by ``sort_keys``. Vector columns become 2-D arrays."""
    table = df.toArrow()
    table = (
        table.sort_by([(name, "ascending") for name in sort_keys])
        if sort_keys
        else table
    )
    return {name: np.array(values) for name, values in table.to_pydict().items()}
