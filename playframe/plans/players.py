"""Reshape the participation feed's wide player slot columns into rows, counts, arrays and lineups.

A slot is filled when its player id is not null. Slots are inferred from the schema, and all text is cleaned.
Callers specify the player columns they need so that the rest are pruned from the scan.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from playframe.codes import TEAM_CODES
from playframe.functions.football import clean_text
from playframe.functions.text import has_content, clean_text_array
from playframe.operators.columns import (
    conform_to_schema,
    map_text_columns,
    named,
    with_columns,
)
from playframe.operators.groups import split_duplicate_keys
from playframe.operators.joins import all_not_null
from playframe.operators.reshape import SlotLayout
from playframe.schemas import DELIVERED_PLAYERS, INT, TEXT

# Slot column name prefixes, and the pattern stripped from a column name when deriving its attribute name.
SLOT_PREFIXES = ("items", "tmabbr", "tmjers", "gsisid")
_GROUP_PREFIX = r"^items[._]"

# Maps each player column to its source slot attribute and data type.
PLAYER_COLUMNS = {
    "player_id": ("gsisid", TEXT),
    "player_name": ("name", TEXT),
    "player_position": ("position", TEXT),
    "uniform_number": ("uniformnumber", INT),
    "team": ("tmabbr", TEXT),
}

DELIVERED_PLAY_KEYS = ["season", "gameid", "playid"]


def slot_layout(raw: DataFrame) -> SlotLayout:
    """Infer the slots and their attributes from the schema of a participation delivery."""
    return SlotLayout.discover(raw.schema, SLOT_PREFIXES, ignored=_GROUP_PREFIX)


def player_rows(
    raw: DataFrame,
    keep: Sequence[str] = (*DELIVERED_PLAY_KEYS, "pid"),
    columns: Iterable[str] = PLAYER_COLUMNS,
) -> DataFrame:
    """Return one row per play and filled slot, without deduplicating plays or players."""
    sources = _column_sources(columns)
    return _clean_slot_text(_explode_filled_slots(raw, keep, sources), sources)


def delivered_players(deliveries: Iterable[DataFrame]) -> DataFrame:
    """Union the ``player_rows`` of deliveries whose slot columns differ in number, naming and type.

    Uniform numbers are cast to strings because their type varies between deliveries.
    """
    sources = PLAYER_COLUMNS | {"uniform_number": ("uniformnumber", TEXT)}
    slots = (
        conform_to_schema(
            _explode_filled_slots(raw, DELIVERED_PLAY_KEYS, sources), DELIVERED_PLAYERS
        )
        for raw in deliveries
    )
    return _clean_slot_text(
        reduce(DataFrame.unionByName, slots), _column_sources(PLAYER_COLUMNS)
    )


def count_slots(
    raw: DataFrame,
    keep: Sequence[str],
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Return pre-aggregated ``player_rows``, with the number of identical rows in ``n_slots``.

    Rows with a null or empty ``required`` column are dropped. Aggregation runs before text cleaning because
    that is much cheaper, so the same cleaned values can still appear in more than one row.
    """
    sources = _column_sources([*required, *optional])
    counts = (
        _explode_filled_slots(raw, keep, sources)
        .groupBy(*keep, *sources)
        .agg(*named(n_slots="count(*)"))
    )
    return _clean_slot_text(
        counts.filter(" AND ".join(has_content(column) for column in required)), sources
    )


def slot_arrays(
    raw: DataFrame, keep: Sequence[str], columns: Iterable[str] = PLAYER_COLUMNS
) -> DataFrame:
    """Return the ``keep`` columns and parallel arrays (``player_ids``, ``teams``, etc.) with one element per slot.

    An empty slot has a null id. Array size is bounded by the slot count, so per-play summaries need no shuffle.
    """
    return clean_slot_arrays(pack_slots(raw, keep, columns))


def pack_slots(
    raw: DataFrame, keep: Sequence[str], columns: Iterable[str] = PLAYER_COLUMNS
) -> DataFrame:
    """Build uncleaned ``slot_arrays``. Joins are much faster with a few arrays than with a hundred columns."""
    layout = slot_layout(raw)
    arrays = {
        f"{name}s": f"array({', '.join(layout.column(*source))})"
        for name, source in _column_sources(columns).items()
    }
    return raw.select(*keep, *named(**arrays))


def clean_slot_arrays(packed: DataFrame) -> DataFrame:
    """Clean the text in the arrays produced by ``pack_slots``."""
    return with_columns(
        packed,
        **{
            name: clean_text_array(name, TEAM_CODES)
            for name in _text_array_columns(packed)
        },
    )


def serialize_slot_arrays(
    cleaned: DataFrame, columns: Iterable[str] = PLAYER_COLUMNS
) -> DataFrame:
    """Serialize the ``slot_arrays`` of the given player columns into one tab-delimited string for a shuffle.

    Nulls are encoded as line feeds; cleaned text contains neither tabs nor line feeds. Each player's fields
    are adjacent, so they compress well when the player appears again in the next play.
    """
    arrays = [f"{name}s" for name in _column_sources(columns)]
    player_fields = ", ".join(f"string(player.{array})" for array in arrays)
    values = f"flatten(transform(arrays_zip({', '.join(arrays)}), player -> array({player_fields})))"
    return with_columns(cleaned, _slots=rf"array_join({values}, '\t', '\n')").drop(
        *arrays
    )


def deserialize_slot_arrays(
    serialized: DataFrame, columns: Iterable[str] = PLAYER_COLUMNS
) -> DataFrame:
    """Restore the slot arrays from the output of ``serialize_slot_arrays``."""
    sources, arrays = _column_sources(columns), {}
    for offset, (name, (_, dtype)) in enumerate(sources.items()):
        element = (
            rf"CAST(if(_slots[n] = '\n', NULL, _slots[n]) AS {dtype.simpleString()})"
        )
        arrays[f"{name}s"] = (
            f"transform(sequence({offset}, size(_slots) - 1, {len(sources)}), n -> {element})"
        )
    return with_columns(
        with_columns(serialized, _slots=r"split(_slots, '\t')"), **arrays
    ).drop("_slots")


def filter_slot_array(array: str, condition: str) -> str:
    """Return a SQL expression filtering a slot array to the filled slots that match a condition on ``slot``."""
    return (
        f"filter({array}, (cell, slot) -> {condition} AND player_ids[slot] IS NOT NULL)"
    )


def distinct_ids(condition: str) -> str:
    """Return a SQL expression for the distinct non-empty ids in the slots that match a condition on ``slot``."""
    return f"array_remove(array_distinct({filter_slot_array('player_ids', condition)}), '')"


def team_players(plays: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode each ``slot_arrays`` row into its distinct non-null, non-empty ``player_id`` and ``team`` pairs."""
    players = plays.selectExpr(
        *keep,
        "inline(array_distinct(arrays_zip(player_ids, teams))) AS (player_id, team)",
    )
    return players.filter("player_id <> '' AND team <> ''")


def team_lineups(raw: DataFrame) -> DataFrame:
    """Return each team's lineup for each play as a sorted ``player_ids`` array.

    Plays with a unique key are computed within their row. Duplicate rows of a play are aggregated, and the
    collected set is bounded by the team's roster size regardless of the number of duplicates.
    """
    packed = pack_slots(
        raw.filter(all_not_null(DELIVERED_PLAY_KEYS)), DELIVERED_PLAY_KEYS, ["team"]
    )
    unique, duplicates = map(
        clean_slot_arrays, split_duplicate_keys(packed, DELIVERED_PLAY_KEYS)
    )
    lineup = (
        f"struct(team, sort_array({distinct_ids('teams[slot] = team')}) AS player_ids)"
    )
    lineups = f"transform(array_except(teams, array('', NULL)), team -> {lineup})"
    row_lineups = unique.selectExpr(*DELIVERED_PLAY_KEYS, f"inline({lineups})").filter(
        "size(player_ids) > 0"
    )
    grouped = team_players(duplicates, DELIVERED_PLAY_KEYS).groupBy(
        *DELIVERED_PLAY_KEYS, "team"
    )
    return row_lineups.union(
        grouped.agg(*named(player_ids="sort_array(collect_set(player_id))"))
    )


def _text_array_columns(packed: DataFrame) -> list[str]:
    return [
        f"{name}s"
        for name, (_, dtype) in PLAYER_COLUMNS.items()
        if dtype == TEXT and f"{name}s" in packed.columns
    ]


def _column_sources(columns: Iterable[str]) -> dict[str, tuple[str, DataType]]:
    return {name: PLAYER_COLUMNS[name] for name in ["player_id", *columns]}


def _explode_filled_slots(
    raw: DataFrame, keep: Sequence[str], sources: dict[str, tuple[str, DataType]]
) -> DataFrame:
    return (
        slot_layout(raw).to_rows(raw, keep, **sources).filter("player_id IS NOT NULL")
    )


def _clean_slot_text(
    slots: DataFrame, sources: dict[str, tuple[str, DataType]]
) -> DataFrame:
    return map_text_columns(
        slots,
        clean_text,
        [name for name, (_, dtype) in sources.items() if dtype == TEXT],
    )
