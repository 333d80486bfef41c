"""Approximate aggregations using fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession

from playframe.functions.lists import join_items
from playframe.operators.columns import named
from playframe.plans.players import count_slots
from playframe.sources.versioned import VersionedTable

# 2**14 HyperLogLog (HLL) registers give distinct counts a standard error of about 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch overcounts by at most 2.7 / (items tracked) of the total count. Tracking this multiple of the
# number of items that can reach the threshold keeps the error below a quarter of the threshold.
_TRACKED_ITEMS_MULTIPLIER = 12
_MAX_TRACKED_ITEMS = 1_000_000

# Merge per-partition sketches into this many intermediate groups so that no single task has to merge them all.
_MERGE_GROUPS = 64


def estimate_distinct_lineups(lineups: DataFrame) -> DataFrame:
    """Return the play count and approximate distinct lineup count per season and team."""
    estimate_expr = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(player_ids), {_REGISTER_BITS}))"
    )
    return lineups.groupBy("season", "team").agg(
        *named(n_plays="count(*)", approx_lineups=estimate_expr)
    )


def estimate_frequent_lineups(lineups: DataFrame, one_in: int = 2000) -> DataFrame:
    """Return lineups with an estimated share of at least ``1 / one_in`` of team plays across all teams and seasons.

    The sketch never undercounts and is sized from ``one_in``, so there are no false negatives at the threshold.
    Raises ``ValueError`` if ``one_in`` is not positive or requires a larger sketch than Spark supports.
    """
    sketch_size = _TRACKED_ITEMS_MULTIPLIER * one_in
    if not 0 < sketch_size <= _MAX_TRACKED_ITEMS:
        raise ValueError(
            f"one_in must be from 1 to {_MAX_TRACKED_ITEMS // _TRACKED_ITEMS_MULTIPLIER}, not {one_in}"
        )
    item_expr = "to_json(struct(team, player_ids))"
    partial_sketches = lineups.groupBy(
        *named(group=f"spark_partition_id() % {_MERGE_GROUPS}")
    ).agg(
        *named(
            n_plays="count(*)",
            sketch=f"approx_top_k_accumulate({item_expr}, {sketch_size})",
        )
    )
    merge_expr = f"approx_top_k_combine(sketch, {sketch_size})"
    # Group by a constant so that empty input, which has no sketch to read, produces no rows.
    estimates = partial_sketches.groupBy(*named(everything="'all'")).agg(
        *named(
            n_plays="sum(n_plays)",
            items=f"approx_top_k_estimate({merge_expr}, {sketch_size})",
        )
    )
    frequent_items = estimates.selectExpr(
        f"inline(filter(items, entry -> entry.count * {one_in} >= n_plays))"
    )
    parsed = frequent_items.selectExpr(
        "from_json(item, 'team string, player_ids array<string>') AS item", "count"
    )
    return parsed.select(
        *named(
            team="item.team", lineup=join_items("item.player_ids"), approx_plays="count"
        )
    )


def player_summaries(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table at ``path`` that stores an HLL sketch of player ids per season and position."""
    return VersionedTable(
        spark, path, "Sketches of distinct players by season and position", "season"
    )


def upsert_player_sketches(
    sketch_table: VersionedTable, participation: DataFrame
) -> None:
    """Upsert sketches for the seasons in ``participation``, leaving other season partitions unchanged."""
    slots = count_slots(participation, ["season"], ["player_id", "player_position"])
    sketches = slots.groupBy("season", "player_position").agg(
        *named(
            n_slots="sum(n_slots)",
            players=f"hll_sketch_agg(player_id, {_REGISTER_BITS})",
        )
    )
    sketch_table.replace(sketches, sketch_table.parts_of(participation))


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct players by season and position using only the sketches. Subtotal rows have null keys."""
    return sketches.cube("season", "player_position").agg(
        *named(
            n_slots="sum(n_slots)",
            approx_players="hll_sketch_estimate(hll_union_agg(players))",
        )
    )
