"""Proposed repairs to stored charting, derived from the other sources."""

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from playframe.operators.columns import named, with_columns
from playframe.operators.components import with_connected_components
from playframe.operators.joins import (
    semi_join,
    lookup_join,
    patch_nulls,
    find_invalid_patches,
)
from playframe.operators.windows import BlockWindow, accumulate, id_block
from playframe.sources.scratch import materialize

logger = logging.getLogger(__name__)

_STORED_PLAY_KEYS = ["game_key", "source_play_id"]
_LOWEST_ID, _HIGHEST_ID = -(2**63), 2**63 - 1


def find_rejected_box_counts(stored: DataFrame, participation: DataFrame) -> DataFrame:
    """Find participation plays whose box counts are ``conflicting`` or ``unmatched`` in stored charting."""
    return find_invalid_patches(
        stored, _box_counts(participation), ["source_play_id"], "n_defense_box"
    )


def fill_box_counts(
    stored: DataFrame, participation: DataFrame, strict: bool = False
) -> DataFrame:
    """Fill null box counts in stored charting from participation, flagging filled rows in ``patched``.

    Logs the number of rejected plays (see ``find_rejected_box_counts``). In strict mode, any rejected play
    raises ``DataQualityError`` instead.
    """
    if not strict:
        counts = (
            find_rejected_box_counts(stored, participation)
            .selectExpr("count_if(conflicting)", "count_if(unmatched)")
            .first()
        )
        if any(counts):
            logger.warning(
                "box counts refused: %d plays conflict and %d match no stored play",
                *counts,
            )
    return patch_nulls(
        stored, _box_counts(participation), ["source_play_id"], "n_defense_box", strict
    )


def recover_play_ids(stored: DataFrame, play_by_play: DataFrame) -> DataFrame:
    """For each stored play with no official id, count the play-by-play candidates between its neighbours.

    ``play_id`` is set only when there is exactly one candidate.
    """
    plays = (
        stored.dropna(subset=_STORED_PLAY_KEYS)
        .groupBy(*_STORED_PLAY_KEYS)
        .agg(*named(lowest="min(play_id)", highest="max(play_id)"))
    )
    plays = materialize(
        semi_join(plays, plays.filter("lowest IS NULL"), ["game_key"]), "stored-plays"
    )
    source_order_window = BlockWindow(
        ["game_key"], ["source_play_id"], id_block("source_play_id")
    )
    bounded = accumulate(plays, source_order_window, lower_play_id=("max", "highest"))
    bounded = accumulate(
        bounded, source_order_window.reversed(), upper_play_id=("min", "lowest")
    )
    return _with_candidates(
        bounded.filter("lowest IS NULL").drop("lowest", "highest"), play_by_play
    )


def cluster_game_ids(sources: Iterable[DataFrame]) -> DataFrame:
    """Cluster game ids connected by shared keys. Each source must have ``source_game_id`` and ``game_key``."""
    combined = reduce(
        DataFrame.union,
        (source.select("source_game_id", "game_key") for source in sources),
    )
    pairs = combined.filter("source_game_id IS NOT NULL AND game_key <> ''").distinct()
    components = with_connected_components(
        materialize(pairs, "game-ids"), member="source_game_id", links=["game_key"]
    )
    clusters = components.groupBy("group").agg(
        *named(
            cluster_id="min(source_game_id)",
            n_ids="count(DISTINCT source_game_id)",
            n_keys="count(DISTINCT game_key)",
        )
    )
    return lookup_join(
        components.select("source_game_id", "group").distinct(), clusters, ["group"]
    ).drop("group")


def _box_counts(participation: DataFrame) -> DataFrame:
    return participation.selectExpr(
        "pid AS source_play_id", "defenders_in_box AS n_defense_box"
    )


def _with_candidates(gaps: DataFrame, play_by_play: DataFrame) -> DataFrame:
    """Count the official plays strictly between each gap's bounds, without a range join.

    The bounds are sorted together with the game's plays. On ties, a lower bound sorts after the play and an
    upper bound before it. The result is the difference between the running play counts at the two bounds.
    """
    lower = f"struct(coalesce(lower_play_id, {_LOWEST_ID}), if(lower_play_id IS NULL, -1, 1), -1)"
    upper = f"struct(coalesce(upper_play_id, {_HIGHEST_ID}), if(upper_play_id IS NULL, 1, -1), 1)"
    bounds = materialize(
        gaps.selectExpr(
            "*", f"inline(array({lower}, {upper})) AS (place, nudge, sign)"
        ),
        "bounds",
    )
    plays = (
        play_by_play.filter("play_type IS NOT NULL")
        .selectExpr("game_id AS game_key", "play_id")
        .dropna()
        .distinct()
    )
    plays = with_columns(plays, place="play_id", nudge="0")

    # Unbounded ends share the same sentinel position, so deduplicate positions before sorting.
    keys = ["game_key", "place", "nudge"]
    merged = materialize(
        bounds.select(*keys).distinct().unionByName(plays, allowMissingColumns=True),
        "places",
    )
    play_order_window = BlockWindow(["game_key"], ["place", "nudge"], id_block("place"))
    counts = accumulate(
        merged,
        play_order_window,
        n_before=("sum", "int(nudge = 0)"),
        last_before=("max", "play_id"),
    )
    n_candidates = "greatest(sum(sign * n_before), 0)"
    return (
        lookup_join(
            bounds,
            counts.filter("nudge <> 0").select(*keys, "n_before", "last_before"),
            keys,
            nulls_match=True,
        )
        .groupBy(*gaps.columns)
        .agg(
            *named(
                n_candidates=n_candidates,
                play_id=f"if({n_candidates} = 1, max(last_before), NULL)",
            )
        )
    )
