"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtbook.plans.definitions import inline_dependencies
from courtbook.sources.schemas import SCHEMAS


def values(df: DataFrame, columns: str = "*") -> list:
    """Collect space-separated ``columns``, sorted nulls first, as tuples (scalars for one column)."""
    rows = df.select(*columns.split()).collect()
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [tuple(row) if len(row) > 1 else row[0] for row in sorted_rows]


def create_duckdb_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
    return connection


def run_query(source_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query that can reference the raw tables and the jobs' SQL definitions."""
    with create_duckdb_connection(source_dir) as connection:
        return connection.sql(inline_dependencies(sql)).fetchall()


def assert_matches_sql(result: pa.Table, sql: str, source_dir: str) -> None:
    """Assert ``result`` has the query's schema and rows, in any row order, within float tolerance."""
    with create_duckdb_connection(source_dir) as connection:
        actual, expected = connection.from_arrow(result), connection.sql(sql)
        assert actual.columns == expected.columns
        assert actual.types == expected.types
        actual, expected = _to_sorted_arrow(actual), _to_sorted_arrow(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null() == expected[name].is_null(), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-12, err_msg=name
            )
        elif actual[name] != expected[name]:
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist(), strict=True
            ):
                assert (
                    actual_row[name] == expected_row[name]
                ), f"{name}: {actual_row} != {expected_row}"


def _to_sorted_arrow(relation: duckdb.DuckDBPyRelation) -> pa.Table:
    dtypes = dict(zip(relation.columns, relation.types, strict=True))
    exact_keys = [f'"{name}"' for name, dtype in dtypes.items() if dtype != "DOUBLE"]
    rounded_keys = [
        f'round("{name}", 7)' for name, dtype in dtypes.items() if dtype == "DOUBLE"
    ]
    return relation.order(", ".join(exact_keys + rounded_keys)).to_arrow_table()
