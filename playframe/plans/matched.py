"""Plays matched one-to-one across two sources, used as input to reports and models.

Keys that are duplicated in either source cannot be joined unambiguously, so they are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playframe.operators.groups import keep_unique_key_rows
from playframe.operators.joins import join_one_to_one
from playframe.operators.windows import BlockWindow, id_block

LOG_PLAY_KEYS = ["game_key", "play_id"]
GAME_ORDER_WINDOW = BlockWindow(["game_key"], ["play_id"], id_block("play_id"))


def possession_plays(log: DataFrame) -> DataFrame:
    """Return the plays that appear exactly once in the official log and have a possession team."""
    return keep_unique_key_rows(
        log.withColumnRenamed("game_id", "game_key"), LOG_PLAY_KEYS
    ).filter("posteam <> ''")


def charted_plays(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Join stored charting one-to-one to the official log, taking season and week from the log."""
    official = log.withColumnRenamed("game_id", "game_key")
    return join_one_to_one(stored.drop("season", "week"), official, LOG_PLAY_KEYS)


def dropbacks(
    plays: DataFrame, stored: DataFrame, charting_columns: Sequence[str]
) -> DataFrame:
    """Return the participation ``plays`` with at least one pass rusher, adding the given ``charting_columns``."""
    charting = stored.selectExpr(
        "source_play_id AS pid", "n_pass_rushers", *charting_columns
    )
    return join_one_to_one(plays, charting, ["pid"]).filter("n_pass_rushers > 0")
