"""Scalable global row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playframe.operators.columns import with_columns
from playframe.sources.scratch import materialize

# Number of low bits that monotonically_increasing_id uses for the row offset within a partition.
_ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column], name: str = "row_no"
) -> DataFrame:
    """Prepend a column of consecutive row numbers starting at 1. Tied rows get distinct numbers.

    Range partitions are sorted in parallel, and only their row counts are collected. The sorted rows are
    materialized first, so a task retry cannot move rows between partitions after they are counted.
    """
    # Salt by input partition to spread equal sort keys across ranges. The salt is stable across task retries.
    salted_df = with_columns(df, _salt="spark_partition_id()")
    sorted_df = (
        salted_df.repartitionByRange(*order_by, "_salt")
        .sortWithinPartitions(*order_by)
        .drop("_salt")
    )
    indexed_df = materialize(
        with_columns(sorted_df, _id="monotonically_increasing_id()"), "sorted"
    )

    partition_id = f"shiftright(_id, {_ROW_OFFSET_BITS})"
    partition_sizes = dict(indexed_df.groupBy(F.expr(partition_id)).count().collect())
    offsets, next_row_number = [], 1
    for index in range(max(partition_sizes, default=0) + 1):
        offsets.append(f"{next_row_number - (index << _ROW_OFFSET_BITS)}L")
        next_row_number += partition_sizes.get(index, 0)
    return indexed_df.selectExpr(
        f"_id + array({', '.join(offsets)})[int({partition_id})] AS {name}", "*"
    ).drop("_id")
