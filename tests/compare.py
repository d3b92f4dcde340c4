"""Helpers for comparing Spark results with DuckDB on the same tables and for inspecting query plans."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in an in-process DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir: str, sql: str) -> list[dict]:
    return run_sql(data_dir, sql).to_pylist()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(df.toArrow(), run_sql(data_dir, sql))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                atol=1e-11,
                err_msg=name,
            )
        elif actual_col != expected_col:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    with duckdb.connect() as connection:
        return (
            connection.from_arrow(table)
            .order(", ".join(f'"{f.name}"' for f in sort_fields))
            .to_arrow_table()
        )
