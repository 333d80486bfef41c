"""Helpers for building small tables and comparing results."""

import math
import os
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playframe.catalog import load_sql_files, build_standalone_sql
from playframe.schemas import TABLES


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    assert {column for row in rows for column in row} <= set(TABLES[name].names)
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write every input table as Parquet and return the directory. Unspecified tables are empty."""
    assert rows.keys() <= TABLES.keys()
    output_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_file_contents(root_dir: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in root_dir.rglob("*") if path.is_file()}


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    result = result.toArrow() if isinstance(result, DataFrame) else result
    values = [result[name].to_pylist() for name in columns or result.column_names]
    return sorted(zip(*values), key=lambda row: [_sort_key(value) for value in row])


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
    return connection


def definition(name: str) -> str:
    return build_standalone_sql(load_sql_files()[name])


def select(input_dir: str, sql: str, dependencies: str = "") -> list[tuple]:
    """Return the rows of a DuckDB query over the input tables and the SQL definitions in ``dependencies``."""
    with connect_duckdb(input_dir) as connection:
        return connection.sql(
            build_standalone_sql(f"-- uses: {dependencies}\n{sql}")
        ).fetchall()


def assert_same_rows(
    connection: duckdb.DuckDBPyConnection, result: pa.Table, sql: str
) -> None:
    """Assert that ``result`` matches the query's column names, types and rows, ignoring row order."""
    expected = connection.sql(sql).to_arrow_table()
    assert [(field.name, field.type) for field in result.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{result.schema} is not {expected.schema}"
    fields_floats_last = sorted(
        result.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    columns = [field.name for field in fields_floats_last]
    for actual_row, expected_row in zip(
        collect_sorted_rows(result, *columns), collect_sorted_rows(expected, *columns)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}: {actual_row} is not {expected_row}"
    assert len(result) == len(
        expected
    ), f"{len(result)} rows instead of {len(expected)}"


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
