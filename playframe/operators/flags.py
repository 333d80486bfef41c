"""Counts and frequent itemsets over a fixed list of boolean columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playframe.functions.sql import literal, join_matching_names
from playframe.operators.columns import named
from playframe.operators.reshape import unpivot_columns


def count_flags(df: DataFrame, keys: Sequence[str], flags: Sequence[str]) -> DataFrame:
    """Count non-null (``n_known``) and true (``n_true``) values, returning one row per group and ``flag``.

    All flags are counted in one aggregation, so only the totals are unpivoted.
    """
    non_null_counts = {f"known_{flag}": f"count({flag})" for flag in flags}
    true_counts = {f"true_{flag}": f"count_if({flag})" for flag in flags}
    exprs_by_flag = {
        flag: {"n_known": f"known_{flag}", "n_true": f"true_{flag}"} for flag in flags
    }
    return unpivot_columns(
        df.groupBy(*keys).agg(*named(**non_null_counts, **true_counts)),
        keys,
        "flag",
        exprs_by_flag,
    )


def find_frequent_itemsets(
    df: DataFrame, flags: Sequence[str], inverse_min_support: int
) -> DataFrame:
    """Return the support and lift of each set of flags with support of at least ``1 / inverse_min_support``.

    Rows are first aggregated by bitmask, so the cost of enumerating itemsets is bounded by the number of flags.
    """
    bits = {flag: 1 << index for index, flag in enumerate(sorted(flags))}
    bitmask = " + ".join(f"if({flag}, {bit}, 0)" for flag, bit in bits.items())
    bitmask_counts = df.groupBy(*named(pattern=bitmask)).count()

    set_bits = (
        f"filter(array({', '.join(map(str, bits.values()))}), bit -> pattern & bit > 0)"
    )
    subsets = f"aggregate({set_bits}, array(0), (sets, bit) -> concat(sets, transform(sets, old -> old | bit)))"
    itemsets = bitmask_counts.selectExpr(
        "count", f"explode({subsets}) AS subset"
    ).filter("subset > 0")
    itemset_counts = itemsets.groupBy("subset").agg(*named(n_rows="sum(count)"))

    total, *flag_counts = df.selectExpr(
        "count(*)", *(f"count_if({flag})" for flag in bits)
    ).first()
    total = max(total, 1)
    expected_support = " * ".join(
        f"if(subset & {bit} > 0, {literal(flag_count / total)}, 1)"
        for bit, flag_count in zip(bits.values(), flag_counts, strict=True)
    )
    return itemset_counts.filter(f"n_rows * {inverse_min_support} >= {total}").select(
        *named(
            flags=join_matching_names(
                {flag: f"subset & {bit} > 0" for flag, bit in bits.items()}
            ),
            n_flags="bit_count(subset)",
            n_rows="n_rows",
            support=f"n_rows / {total}",
            lift=f"n_rows / {total} / ({expected_support})",
        )
    )
