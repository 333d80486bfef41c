"""Key integrity checks that a scheduler can run before a job. They return reports instead of raising."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import DataFrame

from playframe.functions.sql import literal
from playframe.operators.columns import named, with_columns
from playframe.operators.joins import all_not_null
from playframe.plans.linking import OFFICIAL_PLAY_KEYS, aggregate_links


def check_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of row, null-key and duplicate-key counts. ``passed`` means non-empty with no null keys."""
    keys_not_null = all_not_null(keys)
    counts = named(
        n_rows="coalesce(sum(count), 0)",
        n_null_keys=f"coalesce(sum(count) FILTER (WHERE NOT ({keys_not_null})), 0)",
        n_repeated_keys=f"count_if({keys_not_null} AND count > 1)",
    )
    return with_columns(
        df.groupBy(*keys).count().agg(*counts), passed="n_rows > 0 AND n_null_keys = 0"
    )


def check_containment(id_tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each ordered pair of named single-column tables, count the left table's ids missing from the right.

    Null is treated as a regular id. Aggregating a table-membership bitmask per id covers all pairs in one shuffle.
    """
    bits = {name: 1 << index for index, name in enumerate(id_tables)}
    tagged_ids = (
        df.toDF("id").selectExpr("id", f"{bits[name]}L AS found_in")
        for name, df in id_tables.items()
    )
    masks = (
        reduce(DataFrame.union, tagged_ids)
        .groupBy("id")
        .agg(*named(found_in="bit_or(found_in)"))
    )
    pairs = ", ".join(
        f"""struct(
            {literal(left)} AS left_table,
            {literal(right)} AS right_table,
            count_if(found_in & {bits[left]} > 0) AS n_left,
            count_if(found_in & {bits[left] | bits[right]} = {bits[left]}) AS n_missing)"""
        for left, right in permutations(id_tables, 2)
    )
    report = masks.agg(*named(pairs=f"array({pairs})")).selectExpr("inline(pairs)")
    return with_columns(report, contained="n_missing = 0")


def one_to_one_violations(
    raw: DataFrame, charting: DataFrame, pbp: DataFrame
) -> DataFrame:
    """Return the ambiguously matched plays that fail a season's participation build, with row counts per join side."""
    ambiguous = aggregate_links(raw, charting, pbp).filter("link_state = 'ambiguous'")
    return ambiguous.groupBy(*OFFICIAL_PLAY_KEYS, "n_link_rows", "n_log_rows").agg(
        *named(
            n_source_plays="count(DISTINCT pid)",
            n_key_filled="sum(if(key_filled, n_copies, 0))",
        )
    )
