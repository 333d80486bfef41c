"""Link participation plays to the official log.

Participation identifies a play by the source's ids, while the log uses game key and play number. Stored charting
maps each source play to its game key, and a play missing from charting falls back to the most common key in its
game. Linking uses only the id columns, so the wide participation rows go through just one join.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from playframe.operators.columns import named, with_columns
from playframe.operators.groups import fill_with_group_mode, repeat_rows
from playframe.operators.joins import (
    all_not_null,
    count_per_key,
    join_one_to_one,
    lookup_join,
    match_keys,
    force_shuffle_join,
)
from playframe.operators.stretches import (
    combine_by_bucket,
    join_within_bucket,
    id_bucket,
)
from playframe.plans.players import (
    DELIVERED_PLAY_KEYS,
    PLAYER_COLUMNS,
    serialize_slot_arrays,
    slot_arrays,
    deserialize_slot_arrays,
)
from playframe.sources.scratch import materialize

OFFICIAL_PLAY_KEYS = ["season", "game_key", "play_id"]

# Join keys, most selective first: Spark sorts by a prefix of the first key and compares rows only on a tie.
_LOG_IDS = ["play_id", "game_key", "season"]
_RAW_IDS = ["pid", "play_id", "gameid", "season"]

# Bucket expressions that co-locate nearby ids for each join. The id range bounds a bucket regardless of game size.
_CHARTED_BUCKET = f"xxhash64({id_bucket('pid', 5)})"
_LOG_BUCKET = f"xxhash64(game_key, {id_bucket('play_id', 10)})"
_RAW_BUCKET = (
    f"xxhash64(season, gameid, {id_bucket('pid', 8)}, {id_bucket('play_id', 12)})"
)

LINK_COLUMNS = [
    "season",
    "gameid",
    "pid",
    "play_id",
    "game_key",
    "key_filled",
    "number_of_pass_rushers",
    "link_state",
    "old_game_id",
    "possession_team",
]


def link_plays(raw: DataFrame, stored: DataFrame, log: DataFrame) -> DataFrame:
    """Return one link per participation row and matching charting row, or a single link if charting has no match.

    ``link_state`` is ``linked`` when the row matches the log one-to-one on season, game key and play number,
    ``unmatched`` when the log has no match, and ``ambiguous`` otherwise. Only linked rows have a non-empty
    ``possession_team``.
    """
    return repeat_rows(
        aggregate_links(raw, stored, log).select(*LINK_COLUMNS, "n_copies"), "n_copies"
    )


def aggregate_links(raw: DataFrame, stored: DataFrame, log: DataFrame) -> DataFrame:
    """Return the distinct rows of ``link_plays`` with their counts in ``n_copies``.

    Each participation row with the same ids contributes ``n_stored`` to that count. For plays found in the log,
    ``n_link_rows`` and ``n_log_rows`` hold the row count on each side of the join.
    """
    join_inputs = _with_game_keys(raw, stored), _select_log_plays(
        log, ["old_game_id", "posteam"]
    ).filter(all_not_null(_LOG_IDS))
    plays, official = (with_columns(df, _stretch=_LOG_BUCKET) for df in join_inputs)
    is_linked = "n_left = 1 AND n_right = 1"
    links = with_columns(
        combine_by_bucket(plays, official, _match_log_bucketed, _match_log_skewed),
        link_state=f"CASE WHEN n_left IS NULL THEN 'unmatched' WHEN {is_linked} THEN 'linked' ELSE 'ambiguous' END",
        old_game_id=f"if({is_linked}, old_game_id, NULL)",
        posteam=f"if({is_linked}, coalesce(posteam, ''), '')",
    )
    return links.withColumnsRenamed(
        {"posteam": "possession_team", "n_left": "n_link_rows", "n_right": "n_log_rows"}
    )


def linked_plays(
    raw: DataFrame, stored: DataFrame, log: DataFrame, log_columns: Sequence[str]
) -> DataFrame:
    """Return the ids of the rows that ``link_plays`` marks as linked, with ``log_columns`` from the matching log row."""
    plays = _with_game_keys(raw, stored).select(*_RAW_IDS, "game_key", "n_copies")
    return join_one_to_one(
        plays, _select_log_plays(log, log_columns), _LOG_IDS, "n_copies"
    ).drop("n_copies")


def with_raw_columns(links: DataFrame, raw: DataFrame) -> DataFrame:
    """Inner join each participation row to its distinct rows in ``links``, dropping unmatched rows.

    Consecutive plays have mostly the same players. Shuffling by bucket co-locates them, so they compress well
    both in the shuffle and in any output files.
    """
    join_inputs = raw.withColumnRenamed("playid", "play_id"), links
    return join_within_bucket(
        *(with_columns(df, _stretch=_RAW_BUCKET) for df in join_inputs), _RAW_IDS
    ).drop("_stretch")


def with_slot_arrays(
    links: DataFrame,
    raw: DataFrame,
    columns: Iterable[str] = PLAYER_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``with_raw_columns`` to the ``keep`` columns and the slot arrays of the given player ``columns``."""
    columns = list(columns)
    serialized = serialize_slot_arrays(
        slot_arrays(raw, [*DELIVERED_PLAY_KEYS, "pid", *keep], columns), columns
    )
    return deserialize_slot_arrays(with_raw_columns(links, serialized), columns)


def _with_game_keys(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Left join the distinct ids of ``raw`` to their distinct charting rows, with counts as in ``aggregate_links``."""
    join_inputs = (
        raw.selectExpr("season", "gameid", "pid", "playid AS play_id"),
        stored.selectExpr(
            "source_play_id AS pid",
            "game_key",
            "n_pass_rushers AS number_of_pass_rushers",
        ),
    )
    plays, charted = (with_columns(df, _stretch=_CHARTED_BUCKET) for df in join_inputs)
    plays = combine_by_bucket(
        plays,
        charted.filter("pid IS NOT NULL"),
        _join_charting_bucketed,
        _join_charting_skewed,
    )
    plays = with_columns(
        plays,
        n_stored="coalesce(n_stored, 1)",
        n_copies="n_copies * coalesce(n_stored, 1)",
    )
    plays = materialize(plays, "charted-plays")
    return fill_with_group_mode(
        plays, ["season", "gameid"], "game_key", flag="key_filled", weight="n_copies"
    )


def _join_charting_bucketed(plays: DataFrame, charted: DataFrame) -> DataFrame:
    return join_within_bucket(
        _deduplicate_with_counts(plays, "n_copies"),
        _deduplicate_with_counts(charted, "n_stored"),
        ["pid"],
        "left",
    )


def _join_charting_skewed(plays: DataFrame, charted: DataFrame) -> DataFrame:
    return lookup_join(
        _deduplicate_with_counts(plays, "n_copies"),
        force_shuffle_join(
            _deduplicate_with_counts(charted.drop("_stretch"), "n_stored")
        ),
        ["pid"],
    )


def _match_log_bucketed(plays: DataFrame, official: DataFrame) -> DataFrame:
    """Add both sides' row counts per official play and the columns of one matching log row, or nulls if unmatched."""
    keys = ["_stretch", *_LOG_IDS]
    plays = with_columns(
        plays, n_left=f"sum(n_copies) OVER (PARTITION BY {', '.join(keys)})"
    )
    matched = join_within_bucket(
        plays, count_per_key(official, keys, "n_right"), _LOG_IDS, "left"
    )
    return with_columns(matched, n_left="if(n_right IS NULL, NULL, n_left)")


def _match_log_skewed(plays: DataFrame, official: DataFrame) -> DataFrame:
    matches = match_keys(
        plays.select(*_LOG_IDS, "n_copies"),
        official.drop("_stretch"),
        _LOG_IDS,
        "n_copies",
    )
    return lookup_join(plays, force_shuffle_join(matches.drop("n_copies")), _LOG_IDS)


def _deduplicate_with_counts(rows: DataFrame, count_column: str) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(*named(**{count_column: "count(*)"}))


def _select_log_plays(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    return log.selectExpr("season", "game_id AS game_key", "play_id", *columns)
