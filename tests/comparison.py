"""Helpers for comparing query results with DuckDB output or expected rows."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable

import duckdb
import pyarrow as pa

from orbitrail.catalog import load_sql_statement
from orbitrail.sources.capture import TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB over the tables of a capture."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return pa.table(connection.sql(statement))


def run_named_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement from the catalog against a capture."""
    return run_sql(load_sql_statement(name), data_dir)


def group_and_sort_by_time(
    rows: Iterable[dict], key_func: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    """Group rows by key, with each group sorted by timestamp."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["timestamp"]):
        groups[key_func(row)].append(row)
    return groups


def assert_rows(actual: pa.Table, expected: Iterable[dict]) -> None:
    """Assert that the table matches the expected rows, ignoring keys that are not in its schema."""
    assert_same_rows(actual, pa.Table.from_pylist(list(expected), actual.schema))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema} != {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in fields_floats_last
        if not pa.types.is_nested(field.type)
    ]
    for row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(
            _values_match(row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
