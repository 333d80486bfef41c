"""Per-play personnel: position groups, player counts and aligned player lists for offense and defense."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from playframe.functions.lists import format_item_counts, join_items
from playframe.operators.columns import named, with_columns
from playframe.plans.linking import OFFICIAL_PLAY_KEYS, linked_plays, with_slot_arrays
from playframe.plans.players import PLAYER_COLUMNS, filter_slot_array, slot_layout

SIDES = ("offense", "defense")
_SIDE_COMPARISONS = {"offense": "= possession_team", "defense": "<> possession_team"}
IS_ON_SIDE = {
    side: f"teams[slot] {comparison}" for side, comparison in _SIDE_COMPARISONS.items()
}

# Maps each per-side output list to its source slot array.
_PLAYER_LIST_SOURCES = {
    "players": "player_ids",
    "names": "player_names",
    "positions": "player_positions",
    "numbers": "uniform_numbers",
}

PERSONNEL_COLUMNS = [
    "offense_personnel",
    "defense_personnel",
    "players_on_play",
    "offense_players",
    "defense_players",
    "n_offense",
    "n_defense",
    "offense_names",
    "defense_names",
    "offense_positions",
    "defense_positions",
    "offense_numbers",
    "defense_numbers",
]


def head_count(side: str) -> str:
    """Return a SQL expression counting the players on a side, excluding those with a null team."""
    return f"size({filter_slot_array('teams', IS_ON_SIDE[side])})"


def fielded_plays(
    raw: DataFrame,
    charting: DataFrame,
    pbp: DataFrame,
    columns: Iterable[str] = PLAYER_COLUMNS,
) -> DataFrame:
    """Return linked plays that have a ``possession_team`` and a player, with play type, yards and slot arrays."""
    links = linked_plays(
        raw, charting, pbp, ["posteam AS possession_team", "play_type", "yards_gained"]
    )
    return with_slot_arrays(
        links.filter("possession_team <> ''"), raw.filter(_has_player(raw)), columns
    )


def with_position_groups(plays: DataFrame) -> DataFrame:
    """Add each side's ``_personnel`` label, such as ``1 QB, 2 WR``, to plays with slot arrays."""
    labels = {
        f"{side}_personnel": format_item_counts(
            filter_slot_array("player_positions", IS_ON_SIDE[side])
        )
        for side in SIDES
    }
    return with_columns(plays, **labels)


def with_personnel(plays: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Select the ``keep`` columns and derive the personnel columns from the slot arrays and ``possession_team``.

    Players are sorted by position, then slot. A player with a null team is excluded from both counts but gets
    a placeholder in both sides' lists. All personnel columns are null if a play has no possession team or no players.
    """
    with_sides = with_columns(
        _with_sorted_slots(plays), **{side: _slots_for_side(side) for side in SIDES}
    )
    exprs = {"players_on_play": join_items(_cells("everyone", "player_ids"))}
    for side in SIDES:
        exprs[f"{side}_personnel"] = format_item_counts(
            _cells(side, "player_positions")
        )
        exprs[f"n_{side}"] = f"size(array_compact({side}))"
        exprs |= {
            f"{side}_{name}": join_items(_cells(side, array))
            for name, array in _PLAYER_LIST_SOURCES.items()
        }
    has_personnel = "possession_team <> '' AND size(everyone) > 0"
    columns = {
        name: f"if({has_personnel}, {exprs[name]}, NULL)" for name in PERSONNEL_COLUMNS
    }
    return with_sides.select(*keep, *named(**columns))


def summarize_personnel(
    raw: DataFrame, charting: DataFrame, pbp: DataFrame
) -> DataFrame:
    """Return the personnel columns for every linked play with a possession team and at least one player."""
    return with_personnel(fielded_plays(raw, charting, pbp), OFFICIAL_PLAY_KEYS)


def _with_sorted_slots(plays: DataFrame) -> DataFrame:
    """Add ``everyone``: the indexes of the filled slots, sorted by position (nulls last), then slot.

    Also add ``listable``, the same array with a null placeholder for each player with a null team. Both store
    indexes into the slot arrays so that names and ids are copied only once, into the output lists.
    """
    sort_key = (
        "struct(player_positions[slot] IS NULL, player_positions[slot], slot AS slot)"
    )
    sorted_slots = f"sort_array(array_compact(transform(player_ids, (id, slot) -> if(id IS NULL, NULL, {sort_key})))).slot"
    masked_slots = "transform(everyone, slot -> if(teams[slot] IS NULL, NULL, slot))"
    return with_columns(
        with_columns(plays, everyone=sorted_slots), listable=masked_slots
    )


def _slots_for_side(side: str) -> str:
    return f"filter(listable, slot -> slot IS NULL OR {IS_ON_SIDE[side]})"


def _cells(slot_indexes: str, array: str) -> str:
    return f"transform({slot_indexes}, slot -> string({array}[slot]))"


def _has_player(raw: DataFrame) -> str:
    return f"coalesce({', '.join(slot_layout(raw).column(*PLAYER_COLUMNS['player_id']))}) IS NOT NULL"
