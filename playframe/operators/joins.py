"""Skew-safe joins with explicit null-matching semantics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playframe.errors import DataQualityError
from playframe.operators.columns import named, with_columns


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on ``keys``. ``df`` may be large and skewed.

    AQE splits a skewed partition only if both sides come directly from a shuffle. If the lookup table was
    just aggregated by the join keys, the join would reuse its partitioning and leave the hot key in one
    task. A null-safe condition shuffles on different expressions, so it is always used. When nulls must
    not match, null keys are filtered out of ``lookup_df`` first.
    """
    if not nulls_match:
        lookup_df = lookup_df.filter(all_not_null(keys))
    if how == "inner":
        lookup_df = force_shuffle_join(lookup_df)
    key_aliases = {key: f"_their_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a table that grows with the number of plays.

    The planner would otherwise rely on the compressed size, which can be a hundredth of the in-memory size.
    """
    return df.hint("merge")


def all_not_null(columns: Sequence[str]) -> str:
    """Build a SQL predicate that is true when all the columns are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = True
) -> DataFrame:
    """Return the rows whose key occurs in ``other``."""
    return lookup_join(
        df, other.select(*keys).distinct(), keys, "left_semi", nulls_match
    )


def anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = True
) -> DataFrame:
    """Return the rows whose key does not occur in ``other``."""
    return lookup_join(
        df, other.select(*keys).distinct(), keys, "left_anti", nulls_match
    )


def upsert_groups(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert by group, replacing all existing rows for each key in ``updates_df``."""
    return anti_join(existing_df, updates_df, keys).unionByName(updates_df)


def match_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_weight: str = "1"
) -> DataFrame:
    """Return one row per non-null key present on both sides, with row counts ``n_left`` and ``n_right``.

    A side's non-key columns are only meaningful where its count is 1. Both sides are aggregated first, so
    duplicate keys cannot cause join fan-out. Each left row counts as ``left_weight`` rows.
    """
    left_agg = count_per_key(left, keys, "n_left", left_weight)
    right_agg = count_per_key(right, keys, "n_right")
    return left_agg.join(force_shuffle_join(right_agg), list(keys))


def join_one_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_weight: str = "1"
) -> DataFrame:
    """Inner join on the keys that occur exactly once on each side."""
    return (
        match_keys(left, right, keys, left_weight)
        .filter("n_left = 1 AND n_right = 1")
        .drop("n_left", "n_right")
    )


def count_per_key(
    df: DataFrame, keys: Sequence[str], count_column: str, weight: str = "1"
) -> DataFrame:
    """Deduplicate to one arbitrary row per non-null key, with the key's total weight in ``count_column``."""
    first_values = {name: f"first({name})" for name in df.columns if name not in keys}
    return (
        df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(*named(**first_values, **{count_column: f"sum({weight})"}))
    )


def patch_nulls(
    df: DataFrame,
    patches: DataFrame,
    keys: Sequence[str],
    column: str,
    strict: bool = False,
) -> DataFrame:
    """Fill nulls in ``column`` from ``patches`` by key, and flag the filled rows in ``patched``.

    Non-null values are never overwritten, and keys with conflicting patches are skipped. In strict mode,
    any patch reported by ``find_invalid_patches`` raises ``DataQualityError``.
    """
    if strict and (
        invalid_patch := find_invalid_patches(df, patches, keys, column).first()
    ):
        raise DataQualityError(f"refused patch: {invalid_patch.asDict()}")
    valid_patches = (
        _aggregate_patches(patches, keys, column)
        .filter("NOT _conflict")
        .drop("_conflict")
    )
    filled = with_columns(
        lookup_join(df, valid_patches, keys),
        **{column: f"coalesce({column}, _patch)"},
        patched=f"{column} IS NULL AND _patch IS NOT NULL",
    )
    return filled.drop("_patch")


def find_invalid_patches(
    df: DataFrame, patches: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the patch keys that have multiple distinct values (``conflicting``) or match no row (``unmatched``)."""
    existing_keys = df.selectExpr(*keys, "true AS _known").distinct()
    joined = _aggregate_patches(patches, keys, column).join(
        existing_keys, list(keys), "left"
    )
    flagged = joined.selectExpr(
        *keys, "_conflict AS conflicting", "_known IS NULL AS unmatched"
    )
    return flagged.filter("conflicting OR unmatched")


def _aggregate_patches(
    patches: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    non_null_patches = patches.filter(all_not_null([*keys, column]))
    aggregates = named(
        _patch=f"min({column})", _conflict=f"min({column}) < max({column})"
    )
    return force_shuffle_join(non_null_patches.groupBy(*keys).agg(*aggregates))
