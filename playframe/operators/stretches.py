"""Bucketed shuffles that co-locate rows with nearby ids.

Rows with nearby ids share most of their values. Shuffling by the full key scatters them, so compression gets worse
as the partition count grows. These functions shuffle by the bucket column ``_stretch`` instead: a non-null number
that is always equal for equal keys and usually equal for nearby keys.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playframe.functions.sql import is_in
from playframe.operators.joins import force_shuffle_join

CombineStep = Callable[[DataFrame, DataFrame], DataFrame]

_ROWS_PER_STRETCH = 16_384
_ROWS_PER_TASK = 500_000


def id_bucket(column: str, bits: int) -> str:
    """Return a SQL expression that buckets ids of any type by dropping their lowest ``bits`` bits."""
    return f"shiftright(try_cast({column} AS bigint), {bits})"


def combine_by_bucket(
    left: DataFrame, right: DataFrame, bucketed: CombineStep, crowded: CombineStep
) -> DataFrame:
    """Combine two DataFrames, handling skewed buckets separately. Both callbacks must produce the same rows.

    ``bucketed`` receives both inputs partitioned by bucket, so aggregations, windows and joins on the bucket need no
    further shuffle. Buckets too large for a single task go to ``crowded``, which must handle hot keys.
    """
    bucket_sizes = (
        left.select("_stretch")
        .union(right.select("_stretch"))
        .groupBy("_stretch")
        .count()
    )
    skewed_buckets_expr = (
        f"collect_list(_stretch) FILTER (WHERE count > {_ROWS_PER_STRETCH})"
    )
    ((n_rows, skewed_buckets),) = bucket_sizes.selectExpr(
        "coalesce(sum(count), 0)", skewed_buckets_expr
    ).collect()
    n_partitions = max(
        left.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / _ROWS_PER_TASK),
    )
    is_skewed = is_in("_stretch", skewed_buckets)
    combined = bucketed(
        *(
            side.filter(f"NOT {is_skewed}").repartition(n_partitions, "_stretch")
            for side in (left, right)
        )
    )
    if skewed_buckets:
        combined = combined.unionByName(
            crowded(left.filter(is_skewed), right.filter(is_skewed))
        )
    return combined.drop("_stretch")


def join_within_bucket(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table`` on the bucket and ``keys``. The key comparison is null-safe."""
    right_aliases = {name: f"_their_{name}" for name in ["_stretch", *keys]}
    # Use range predicates, because equality predicates would add the keys to the shuffle key.
    null_safe_equal = "({0} >= {1} AND {0} <= {1} OR {0} IS NULL AND {1} IS NULL)"
    condition = " AND ".join(
        [
            f"_stretch = {right_aliases['_stretch']}",
            *(null_safe_equal.format(key, right_aliases[key]) for key in keys),
        ]
    )
    return rows.join(
        force_shuffle_join(table.withColumnsRenamed(right_aliases)),
        F.expr(condition),
        how,
    ).drop(*right_aliases.values())
