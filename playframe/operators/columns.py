"""Schema validation and column transformation helpers."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from playframe.errors import SchemaError
from playframe.functions.sql import literal, quoted

_DESCRIPTION = "dataset_description"


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise ``SchemaError`` if any required column is missing, ignoring case."""
    present = {name.lower() for name in rows.columns}
    if missing := [name for name in names if name.lower() not in present]:
        raise SchemaError(f"missing columns: {', '.join(missing)}")


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Missing columns raise rather than default to null."""
    if rows.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return rows
    require_columns(rows, schema.names)
    casts = {
        field.name: f"CAST({quoted(field.name)} AS {field.dataType.simpleString()})"
        for field in schema
    }
    return rows.select(*named(**casts))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    nulls = {
        field.name: f"CAST(NULL AS {field.dataType.simpleString()})" for field in schema
    }
    return spark.range(1).select(*named(**nulls)).limit(0)


def literal_table(
    spark: SparkSession, types: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of literals whose size the planner knows. ``types`` maps column names to SQL types."""
    structs = ", ".join(f"struct({', '.join(map(literal, row))})" for row in rows)
    fields = ", ".join(f"{quoted(name)}: {dtype}" for name, dtype in types.items())
    return spark.sql(
        f"SELECT inline(CAST(array({structs}) AS array<struct<{fields}>>))"
    )


def text_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def map_text_columns(
    rows: DataFrame,
    build_expr: Callable[[str], str],
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Apply an expression builder to the given columns, by default to all string columns."""
    names = text_columns(rows) if columns is None else columns
    return with_columns(rows, **{name: build_expr(quoted(name)) for name in names})


def set_dataset_description(rows: DataFrame, description: str) -> DataFrame:
    """Store a dataset description in the first column's metadata, which is preserved in Parquet."""
    first_field = rows.schema[0]
    return rows.withMetadata(
        first_field.name, first_field.metadata | {_DESCRIPTION: description}
    )


def dataset_description(rows: DataFrame) -> str | None:
    """Return the description stored by ``set_dataset_description``, if any."""
    return next(
        (
            field.metadata[_DESCRIPTION]
            for field in rows.schema
            if _DESCRIPTION in field.metadata
        ),
        None,
    )
