"""Helpers for writing input tables, collecting results and comparing rows."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from modelvane.sources import tables

# A table whose schema is not registered in the library.
LINEITEM_SCHEMA = {
    **dict.fromkeys(["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"], "bigint"),
    **dict.fromkeys(["l_quantity", "l_extendedprice", "l_discount", "l_tax"], "double"),
    **dict.fromkeys(["l_returnflag", "l_linestatus"], "string"),
    "l_shipdate": "timestamp_ntz",
}
SCHEMAS = {**tables.SCHEMAS, "lineitem": LINEITEM_SCHEMA}

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(7,2)": pa.decimal128(7, 2),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
    "struct<temp_c:double,wind_kph:double>": pa.struct(
        {"temp_c": pa.float64(), "wind_kph": pa.float64()}
    ),
}


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet. Missing fields become null and naive timestamps are treated as UTC."""
    schema = pa.schema(
        {
            name: ARROW_TYPES[data_type]
            for name, data_type in SCHEMAS[table_name].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table to `data_dir`. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_parquet_file(
            data_dir / f"{name}.parquet", name, rows_by_table.get(name, [])
        )
    return str(data_dir)


def load(data_dir: str, table_name: str) -> list[dict]:
    return collect_rows(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def run_sql(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(
                name + "_file", pq.read_table(f"{data_dir}/{name}.parquet")
            )
            connection.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_file")
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order. Floats may differ by `tolerance`, relative or absolute."""
    actual, expected = (
        collect_rows(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert list(actual[0]) == list(
        expected[0]
    ), f"columns {list(actual[0])} instead of {list(expected[0])}"
    float_cols = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0], key=lambda name: name in float_cols)

    def row_sort_key(row: dict) -> list:
        return [_sort_key(row[name]) for name in columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        mismatched_cols = [
            name
            for name in columns
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ:\n  got      {actual_row}\n  expected {expected_row}"


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 6))
    return (2, repr(value) if isinstance(value, dict | list) else value)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
