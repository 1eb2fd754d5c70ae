"""Helpers for building small exports and for comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tillhouse.scratch import scratch_location
from tillhouse.sources.shop import EXPORT_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
_PII_COLUMNS = {
    "customer_entity": "firstname string, lastname string, email string, dob date",
    "sales_order": "customer_note string",
}


def sample_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@cache
def live_schema(table: str) -> pa.Schema:
    """Return an export table's Arrow schema, including both declared and PII columns."""
    columns = ", ".join(filter(None, [EXPORT_SCHEMAS[table], _PII_COLUMNS.get(table)]))
    columns = columns.replace(
        "postcode string", "postcode string, street string"
    ).replace("timestamp_ntz", "timestamp")
    row_type = (
        f"struct({columns.replace('array<struct<', 'struct(').replace('>>', ')[]')})"
    )
    return (
        duckdb.connect()
        .sql(f"select live.* from (select null::{row_type} as live)")
        .arrow()
        .schema
    )


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows with the full source schema. Omitted columns are null; decimals and timestamps may be strings."""
    schema = live_schema(table)

    def cast_value(name: str, value):
        data_type = schema.field(name).type
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        return (
            datetime.fromisoformat(value)
            if isinstance(value, str) and pa.types.is_timestamp(data_type)
            else value
        )

    path.parent.mkdir(parents=True, exist_ok=True)
    rows = [
        {name: cast_value(name, value) for name, value in row.items()} for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_export(folder: Path, **tables: list[dict]) -> str:
    """Write a complete export, leaving unspecified tables empty."""
    for table in EXPORT_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.pop(table, []))
    assert not tables
    return str(folder)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def stored(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a Parquet-backed DataFrame of integers, so operators have real size statistics to check."""
    schema = pa.schema([(name, pa.int64()) for name in columns.split()])
    path = Path(scratch_location(spark, "rows"))
    pq.write_table(pa.Table.from_pylist(make_records(columns, *rows), schema), path)
    return spark.read.parquet(str(path))


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = collect_row_counts(df.select(spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with an export's tables registered as views."""
    connection = duckdb.connect()
    for table in EXPORT_SCHEMAS:
        connection.execute(
            f"create view {table} as select * from read_parquet('{folder}/{table}.parquet')"
        )
    return connection


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def _sort_rows(rows) -> list[tuple]:
    def get_sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=get_sort_key)


def assert_matches_sql(result_df: DataFrame, query: str, folder: str) -> None:
    """Assert that the schema and rows match a DuckDB query, ignoring row order and rounding errors in doubles."""
    expected = connect_duckdb(folder).sql(query)
    expected_types = [
        _SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert not any(field.metadata for field in result_df.schema)
    actual_rows = _sort_rows(result_df.collect())
    expected_rows = _sort_rows(expected.fetchall())
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, other in zip(actual_rows, expected_rows):
        assert row == other or all(
            map(_is_close, row, other)
        ), f"{row} instead of {other}"


def _is_close(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-12, abs_tol=1e-10)
    return value == other
