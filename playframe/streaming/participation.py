"""Streaming jobs that process participation deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from playframe.operators.columns import named, with_columns
from playframe.operators.groups import repeat_rows
from playframe.operators.joins import all_not_null, lookup_join
from playframe.plans.charting import convert_charting
from playframe.plans.players import DELIVERED_PLAY_KEYS, slot_arrays
from playframe.schemas import CHARTING_RAW, PARTICIPATION_RAW, only
from playframe.sources.keyed import KeyedTable
from playframe.sources.scratch import ScratchTables
from playframe.streaming.base import (
    MicroBatch,
    StreamJob,
    for_each_batch,
    game_partition_expr,
    merge_batch,
    merge_into,
    play_partition_expr,
)

_PLAYER_KEYS = ["season", "player_id"]
_GAME_KEYS = ["season", "gameid"]


class SnapTotals(StreamJob):
    """Maintains exact snap and game counts per player and season, deduplicating redelivered plays.

    The state table has one row per play for each batch that added players to it. Only plays that appear more
    than once are deduplicated at the player level.
    """

    inputs = {
        "participation_raw": only(PARTICIPATION_RAW, *DELIVERED_PLAY_KEYS, "gsisid")
    }

    @property
    def plays(self) -> KeyedTable:
        """The state table. A player appears in at most one row per play, so it is append-only."""
        return self.keyed_table(
            "plays",
            "Players per play",
            [*DELIVERED_PLAY_KEYS, "player_ids"],
            game_partition_expr("gameid"),
        )

    @property
    def totals(self) -> KeyedTable:
        return self.keyed_table(
            "totals", "Snaps per player and season", _PLAYER_KEYS, "season"
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        plays_df = slot_arrays(
            raw_df.filter(all_not_null(DELIVERED_PLAY_KEYS)),
            DELIVERED_PLAY_KEYS,
            ["player_id"],
        )
        # Cleaned ids contain no tabs, and a delimited string is much cheaper to store than an array.
        player_ids_expr = (
            r"concat_ws('\t', array_remove(array_distinct(player_ids), ''))"
        )
        return for_each_batch(
            with_columns(plays_df, player_ids=player_ids_expr), self._apply
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def _apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Add the batch's deltas to the totals, then save its plays.

        Deltas are computed against the saved plays, so plays must be committed last to keep retries idempotent.
        """
        batch_df = batch_df.filter("player_ids <> ''")
        table = self.plays.files
        with ScratchTables("snaps") as scratch:
            saved_df = batch_df.limit(0)
            if table.current():
                games_df = scratch.keep(batch_df.select(*_GAME_KEYS).distinct())
                saved_df = (
                    table.read(table.parts_of(games_df))
                    .join(games_df, _GAME_KEYS, "left_semi")
                    .select(*batch_df.columns)
                )
            new_players_df = _find_new_players(batch_df, saved_df, scratch)
            merge_batch(
                self.totals,
                scratch.keep(_compute_snap_deltas(new_players_df, saved_df)),
                batch,
                _apply_snap_deltas,
            )
            merge_batch(self.plays, new_players_df, batch)


class PlayMatch(StreamJob):
    """Joins participation rows to charting rows on play id, however far apart they arrive.

    A stream-stream outer join requires a watermark, cannot retract unmatched rows and sends a skewed key to one
    task. Instead, both sides are stored in a table, and each batch recomputes the join for the ids it affects.
    A play with a null id can never match, so it gets a fallback key.
    """

    inputs = {
        "participation_raw": only(PARTICIPATION_RAW, *DELIVERED_PLAY_KEYS, "pid"),
        "charting_raw": only(CHARTING_RAW, "game_id", "pid", "pru"),
    }

    @property
    def table(self) -> KeyedTable:
        """Every distinct ``charted`` row and every distinct ``play`` with its matches, with occurrence counts."""
        return self.keyed_table(
            "matches",
            "Participation with charting",
            ["pid", "lone_play"],
            play_partition_expr("pid"),
        )

    def writer(
        self, participation_df: DataFrame, charting_df: DataFrame
    ) -> DataStreamWriter:
        plays_df = participation_df.selectExpr(
            "pid", "struct(season, gameid, playid) AS play", "1L AS n_plays"
        )
        charted_df = convert_charting(
            charting_df, ["game_key", "source_play_id", "n_pass_rushers"]
        ).selectExpr(
            "source_play_id AS pid",
            "struct(game_key, n_pass_rushers) AS charted",
            "1L AS n_charted",
        )
        combined_df = plays_df.unionByName(
            charted_df.filter("pid IS NOT NULL"), allowMissingColumns=True
        )
        return merge_into(
            self.table, _with_fallback_play_key(combined_df), _merge_play_matches
        )

    def result(self) -> DataFrame:
        plays_df = with_columns(
            self.table.read().filter("n_plays > 0"),
            n_rows="n_plays * coalesce(n_charted, 1)",
        )
        return repeat_rows(plays_df, "n_rows").selectExpr(
            "play.*", "pid", "charted.*", "charted IS NOT NULL AS has_charting"
        )


def _merge_play_matches(old: DataFrame, new: DataFrame) -> DataFrame:
    saved_plays_df = old.select("pid", "play", "n_plays").distinct()
    plays_df = saved_plays_df.union(new.select(*saved_plays_df.columns)).filter(
        "n_plays > 0"
    )
    plays_df = plays_df.groupBy("pid", "play").agg(*named(n_plays="sum(n_plays)"))
    charted_df = old.unionByName(new).filter("n_plays IS NULL")
    charted_df = charted_df.groupBy("pid", "charted").agg(
        *named(n_charted="sum(n_charted)")
    )
    return _with_fallback_play_key(
        lookup_join(plays_df, charted_df, ["pid"]).unionByName(
            charted_df, allowMissingColumns=True
        )
    )


def _with_fallback_play_key(df: DataFrame) -> DataFrame:
    return with_columns(df, lone_play="if(pid IS NULL, play, NULL)")


def _union_new_and_saved(new: DataFrame, saved: DataFrame) -> DataFrame:
    return with_columns(new, is_new="true").unionByName(
        with_columns(saved, is_new="false")
    )


def _explode_player_snaps(plays_df: DataFrame) -> DataFrame:
    return with_columns(plays_df, player_id=r"explode(split(player_ids, '\t'))")


def _find_new_players(
    batch_df: DataFrame, saved_df: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return one row per incoming play that has players not yet saved for it, listing only those players."""
    combined_df = _union_new_and_saved(batch_df, saved_df)
    flagged_df = combined_df.groupBy(*DELIVERED_PLAY_KEYS).agg(
        *named(is_repeated="count(*) > 1 AND any(is_new)")
    )
    duplicates_df = scratch.keep(flagged_df.filter("is_repeated").drop("is_repeated"))
    snap_groups = _explode_player_snaps(
        combined_df.join(duplicates_df, DELIVERED_PLAY_KEYS, "left_semi")
    ).groupBy(*DELIVERED_PLAY_KEYS, "player_id")
    new_snaps_by_play = (
        snap_groups.agg(*named(is_new="every(is_new)"))
        .filter("is_new")
        .groupBy(*DELIVERED_PLAY_KEYS)
    )
    deduplicated_df = scratch.keep(
        new_snaps_by_play.agg(
            *named(player_ids=r"concat_ws('\t', collect_list(player_id))")
        )
    )
    return batch_df.join(duplicates_df, DELIVERED_PLAY_KEYS, "left_anti").unionByName(
        deduplicated_df
    )


def _compute_snap_deltas(new_players_df: DataFrame, saved_df: DataFrame) -> DataFrame:
    """Count new snaps per player and season, and the games among them in which the player has no saved snaps."""
    snap_groups = _explode_player_snaps(
        _union_new_and_saved(new_players_df, saved_df)
    ).groupBy(*_PLAYER_KEYS, "gameid")
    games_df = snap_groups.agg(
        *named(n_snaps="count_if(is_new)", is_first="every(is_new)")
    ).filter("n_snaps > 0")
    return games_df.groupBy(*_PLAYER_KEYS).agg(
        *named(n_snaps="sum(n_snaps)", n_games="count_if(is_first)")
    )


def _apply_snap_deltas(totals: DataFrame, gains: DataFrame) -> DataFrame:
    return (
        gains.unionByName(totals)
        .groupBy(*_PLAYER_KEYS)
        .agg(*named(n_snaps="sum(n_snaps)", n_games="sum(n_games)"))
    )
