"""Convert the source's raw text fields into the typed per-play charting table."""

import warnings
from collections.abc import Collection, Iterable
from datetime import datetime
from numbers import Real

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType

from playframe.errors import NoDataWarning
from playframe.functions.numbers import parse_lenient_boolean, parse_lenient_integer
from playframe.functions.sql import literal, is_in, quoted
from playframe.functions.text import blank_to_null
from playframe.operators.columns import named, require_columns
from playframe.operators.groups import first_per_group
from playframe.operators.joins import semi_join
from playframe.schemas import (
    CHARTED_COLUMNS,
    CHARTING_FIELDS,
    FLAG,
    TEXT,
    ChartingField,
)


def converted_columns(
    raw: DataFrame, columns: Collection[str] = CHARTED_COLUMNS
) -> list[Column]:
    """Return expressions that convert the fields of ``raw`` to the given stored columns, in schema order."""
    fields = [field for field in CHARTING_FIELDS if field.name in columns]
    require_columns(raw, [field.source for field in fields])
    raw_types = {column.name.lower(): column.dataType for column in raw.schema}
    return named(
        **{
            field.name: _conversion_expr(field, raw_types[field.source])
            for field in fields
        }
    )


def convert_charting(
    raw: DataFrame, columns: Collection[str] = CHARTED_COLUMNS
) -> DataFrame:
    """Rename and cast raw columns to the stored schema. Invalid values become null; no rows are dropped."""
    return raw.select(*converted_columns(raw, columns))


def normalize_charting(raw: DataFrame, pulled_at: datetime) -> DataFrame:
    """Convert raw plays as in ``convert_charting`` and add the ``date_pulled`` timestamp.

    ``pulled_at`` is when the fetch began. It has no default because the current time would make a stale delivery
    look fresh and mask later edits.
    """
    return raw.select(*converted_columns(raw), *named(date_pulled=literal(pulled_at)))


def filter_weeks(
    plays: DataFrame, seasons: Iterable[int], weeks: Iterable[int]
) -> DataFrame:
    """Filter plays to any combination of the given seasons and weeks."""
    return plays.filter(f"{is_in('season', seasons)} AND {is_in('week', weeks)}")


def load_charting(
    raw: DataFrame,
    pulled_at: datetime,
    games: DataFrame | Iterable[int] | None = None,
    seasons: Iterable[int] | None = None,
    weeks: Iterable[int] | None = None,
) -> DataFrame:
    """Return typed charting for the given games, or for every combination of the given seasons and weeks.

    ``games`` is a list of ids or a DataFrame with a ``source_game_id`` column. Seasons and weeks take precedence
    over games. If no plays match, this warns and returns an empty DataFrame with the typed schema.
    """
    seasons = _validate_integers("seasons", seasons)
    weeks = _validate_integers("weeks", weeks)
    plays = normalize_charting(raw, pulled_at)
    if seasons is not None and weeks is not None:
        plays = filter_weeks(plays, seasons, weeks)
    elif isinstance(games, DataFrame):
        plays = semi_join(plays, games, ["source_game_id"], nulls_match=False)
    elif games is not None:
        plays = plays.filter(
            is_in("source_game_id", _validate_integers("games", games))
        )
    else:
        raise ValueError("give either games, or both seasons and weeks")
    if plays.isEmpty():
        warnings.warn(
            "the source has no charting for this request", NoDataWarning, stacklevel=2
        )
    return plays


def get_latest_plays(stored: DataFrame) -> DataFrame:
    """Return the most recently pulled row for each play, breaking ties by the lowest column values.

    Rows with a null ``source_play_id`` cannot be deduplicated, so they are all kept.
    """
    tie_breakers = [
        f"{name} NULLS LAST" for name in CHARTED_COLUMNS if name != "source_play_id"
    ]
    plays_with_id = stored.filter("source_play_id IS NOT NULL")
    latest = first_per_group(
        plays_with_id,
        ["source_play_id"],
        ["date_pulled DESC NULLS LAST", *tie_breakers],
    )
    return latest.unionByName(stored.filter("source_play_id IS NULL"))


def _conversion_expr(field: ChartingField, raw_type: DataType) -> str:
    column = quoted(field.source)
    if raw_type == field.type != TEXT:
        return column
    text = column if raw_type == TEXT else f"string({column})"
    if field.type == TEXT:
        return blank_to_null(text)
    return (
        parse_lenient_boolean(text)
        if field.type == FLAG
        else parse_lenient_integer(text, field.type.simpleString())
    )


def _validate_integers(name: str, values: Iterable[int] | None) -> list[int] | None:
    if values is None:
        return None
    values = list(values)
    if not all(
        isinstance(value, Real) and not isinstance(value, bool) for value in values
    ):
        raise TypeError(f"{name} must be numbers, got {values!r}")
    return sorted(set(values))
