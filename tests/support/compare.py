"""Run SQL on a folder of tables with DuckDB, and compare results regardless of row order."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from echoland.plans.statements import expand_statement_refs
from echoland.schemas import TABLE_SCHEMAS

Rows = DataFrame | pa.Table | Iterable[tuple]


def run_sql(tables_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB, expanding each ``${name}`` to the library statement of that name."""
    sql = expand_statement_refs(query)
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLE_SCHEMAS:
            if name in sql:
                connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(
                    name
                )
        return pa.table(connection.sql(sql))


def to_tuples(rows: Rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return list(map(tuple, rows))


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    actual = sorted(to_tuples(actual), key=_sort_key)
    expected = sorted(to_tuples(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, (float, list))]
    return exact_values, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _close(one: object, other: object) -> bool:
    if isinstance(one, (tuple, list)) and isinstance(other, (tuple, list)):
        return len(one) == len(other) and all(map(_close, one, other))
    if isinstance(one, float) and isinstance(other, (float, int)):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
