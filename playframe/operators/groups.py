"""Skew-safe group operations that never shuffle all of a group's rows to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playframe.functions.sql import row_digest
from playframe.operators.columns import named, with_columns
from playframe.operators.joins import count_per_key, lookup_join
from playframe.sources.scratch import materialize

_REPEAT_CHUNK_SIZE = 65_536


def keep_unique_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key contains no nulls and occurs exactly once."""
    return count_per_key(df, keys, "_n_rows").filter("_n_rows = 1").drop("_n_rows")


def split_duplicate_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose key is unique or contains a null, and rows with duplicate keys.

    Only the latter need grouping. Duplicate keys are computed from the key columns and materialized, so the
    planner knows their size and can broadcast them if they are small enough.
    """
    duplicate_keys = materialize(
        df.groupBy(*keys).count().filter("count > 1").drop("count"), "repeated-keys"
    )
    return df.join(duplicate_keys, list(keys), "left_anti"), df.join(
        duplicate_keys, list(keys), "left_semi"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``place``.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles only ``k`` rows per task.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return with_columns(df, place=row_number).filter(f"place <= {k}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def weighted_mode(value: str, weight: str, condition: str = "true") -> str:
    """Build a weighted mode aggregate over one row per value. Nulls are ignored and ties go to the lowest value."""
    sort_key = f"struct(-{weight} AS rank, {value} AS value)"
    return f"(min({sort_key}) FILTER (WHERE {value} IS NOT NULL AND {condition})).value"


def group_mode(
    df: DataFrame, keys: Sequence[str], column: str, weight: str = "1"
) -> DataFrame:
    """Return the non-null mode of ``column`` for each group that has one. Ties go to the lowest value."""
    value_counts = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*keys, column)
        .agg(*named(_votes=f"sum({weight})"))
    )
    return value_counts.groupBy(*keys).agg(
        *named(**{column: weighted_mode(column, "_votes")})
    )


def fill_with_group_mode(
    df: DataFrame, keys: Sequence[str], column: str, flag: str, weight: str = "1"
) -> DataFrame:
    """Impute nulls in ``column`` with the group mode and mark them in ``flag``. Null keys form their own group."""
    modes = group_mode(df, keys, column, weight).withColumnRenamed(column, "_mode")
    updates = {column: "_mode", flag: "_mode IS NOT NULL"}
    imputed = with_columns(
        lookup_join(df.filter(f"{column} IS NULL"), modes, keys, nulls_match=True),
        **updates,
    ).drop("_mode")
    return with_columns(
        df.filter(f"{column} IS NOT NULL"), **{flag: "false"}
    ).unionByName(imputed)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add group aggregates to each row, as a skew-safe alternative to an unordered window."""
    return lookup_join(
        df, df.groupBy(*keys).agg(*named(**aggregates)), keys, nulls_match=True
    )


def group_digests(df: DataFrame, key: str, times: str | None = None) -> dict:
    """Return a change-detection checksum for each value of the low-cardinality column ``key``.

    Duplicates affect the checksum but row order does not. The optional ``times`` column holds each row's repeat count.
    """
    digest = row_digest(name for name in df.columns if name != times)
    totals = df.groupBy(key).agg(
        *named(n_rows=f"sum({times or 1})", digest=f"sum({digest} * {times or 1})")
    )
    return {value: f"{n_rows}:{digest}" for value, n_rows, digest in totals.collect()}


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Replicate each row by the count in its ``times`` column, which must be at least 1.

    Large counts are split into chunks and repartitioned across tasks before being exploded.
    """
    chunks = df.selectExpr(
        "*", f"explode(sequence(0L, {times} - 1, {_REPEAT_CHUNK_SIZE})) AS _done"
    )
    chunk_size = f"int(least({times} - _done, {_REPEAT_CHUNK_SIZE}))"
    # Set the partition count explicitly so that AQE, which sees only a few small chunks, does not coalesce them.
    shuffled = chunks.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *chunks.columns
    )
    return shuffled.selectExpr(
        "*", f"explode(array_repeat(0, {chunk_size})) AS _copy"
    ).drop(times, "_done", "_copy")
