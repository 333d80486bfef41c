"""Build the participation table: every play with its decoded labels and the players on the field."""

import logging
from collections.abc import Collection, Iterable
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame

from playframe.codes import FIRST_PARTICIPATION_SEASON
from playframe.functions.football import (
    clean_text,
    coverage_label,
    formation_label,
    route_label,
)
from playframe.functions.sql import is_in
from playframe.operators.columns import (
    map_text_columns,
    named,
    require_columns,
    with_columns,
)
from playframe.operators.groups import repeat_rows
from playframe.plans.linking import aggregate_links, with_slot_arrays
from playframe.plans.personnel import PERSONNEL_COLUMNS, with_personnel
from playframe.schemas import PARTICIPATION
from playframe.sources.scratch import materialize

logger = logging.getLogger(__name__)

_ID_COLUMNS = ["season", "gameid", "playid", "pid"]
_CODED_COLUMNS = [
    "offense_formation",
    "route",
    "defense_coverage_type",
    "defense_man_zone_type",
]
_LABEL_DECODERS = {
    "offense_formation": formation_label,
    "route": route_label,
    "defense_coverage_type": coverage_label,
}
_MEASUREMENT_COLUMNS = ["defenders_in_box", "time_to_throw", "was_pressure"]

# Maximum number of copies of a row to generate within one task, without a shuffle.
_MAX_LOCAL_COPIES = 16


class BuildFailureReason(StrEnum):
    """The reason a season's participation table cannot be built."""

    UNSUPPORTED = "unsupported"
    NO_INPUT = "no_input"
    NOT_ONE_TO_ONE = "not_one_to_one"


class ParticipationBuild(NamedTuple):
    """Rows for the seasons that passed validation, and the failure reason for each rejected season."""

    rows: DataFrame
    refused: dict[int, BuildFailureReason]


def clean_plays(raw: DataFrame) -> DataFrame:
    """Return each play's ids and cleaned text columns, including the free-text description."""
    return map_text_columns(
        raw.select(*_ID_COLUMNS, *_CODED_COLUMNS, "play_desc"), clean_text
    )


def with_labels(plays: DataFrame) -> DataFrame:
    """Clean the coded columns present in ``plays`` and decode formation, route and coverage to labels."""
    coded_cols = [name for name in _CODED_COLUMNS if name in plays.columns]
    labels = {
        name: decode(name)
        for name, decode in _LABEL_DECODERS.items()
        if name in coded_cols
    }
    return with_columns(map_text_columns(plays, clean_text, coded_cols), **labels)


def decode_plays(raw: DataFrame) -> DataFrame:
    """Return each play's ids, decoded labels and measurements."""
    return with_labels(raw.select(*_ID_COLUMNS, *_CODED_COLUMNS, *_MEASUREMENT_COLUMNS))


def build_participation(
    raw: DataFrame,
    charting: DataFrame,
    pbp: DataFrame,
    seasons: Iterable[int],
    latest_season: int,
) -> ParticipationBuild:
    """Build the participation table for ``seasons`` in one pass, keeping plays missing from the play-by-play.

    A season must be supported, have input and match the play-by-play one-to-one. Seasons that fail validation
    are logged with the reason and skipped; the rest are still built.
    """
    seasons = set(seasons)
    links = season_links(raw, charting, pbp, seasons & supported_seasons(latest_season))
    rows, failures = build_from_links(
        raw, links, seasons, latest_season, has_charting=not charting.isEmpty()
    )
    return ParticipationBuild(rows.drop("season"), failures)


def supported_seasons(latest_season: int) -> set[int]:
    return set(range(FIRST_PARTICIPATION_SEASON, latest_season + 1))


def season_links(
    raw: DataFrame, charting: DataFrame, pbp: DataFrame, seasons: Collection[int]
) -> DataFrame:
    """Compute ``aggregate_links`` for the given seasons and materialize the result for downstream reuse."""
    require_columns(raw, [*_ID_COLUMNS, *_CODED_COLUMNS, *_MEASUREMENT_COLUMNS])
    season_filter = is_in("season", sorted(seasons))
    return materialize(
        aggregate_links(raw.filter(season_filter), charting, pbp.filter(season_filter)),
        "links",
    )


def build_from_links(
    raw: DataFrame,
    links: DataFrame,
    seasons: set[int],
    latest_season: int,
    has_charting: bool,
) -> ParticipationBuild:
    """Build the ``build_participation`` result from precomputed ``season_links``, keeping the ``season`` column."""
    supported = seasons & supported_seasons(latest_season)
    usable = links.filter(is_in("season", sorted(supported) if has_charting else []))
    is_ambiguous = dict(
        usable.groupBy("season")
        .agg(*named(is_ambiguous="any(link_state = 'ambiguous')"))
        .collect()
    )
    failures = (
        dict.fromkeys(seasons - supported, BuildFailureReason.UNSUPPORTED)
        | dict.fromkeys(supported - is_ambiguous.keys(), BuildFailureReason.NO_INPUT)
        | {
            season: BuildFailureReason.NOT_ONE_TO_ONE
            for season, ambiguous in is_ambiguous.items()
            if ambiguous
        }
    )
    for season, reason in sorted(failures.items()):
        logger.warning("participation for %s is refused: %s", season, reason)
    is_valid = is_in("season", sorted(seasons - failures.keys()))
    return ParticipationBuild(
        _build_participation_rows(raw.filter(is_valid), links.filter(is_valid)),
        failures,
    )


def _build_participation_rows(raw: DataFrame, links: DataFrame) -> DataFrame:
    """Build rows and replicate each ``n_stored`` times. Rows are wide, so only high-fan-out ones are reshuffled."""
    regular = links.filter(f"n_stored <= {_MAX_LOCAL_COPIES}")
    skewed = links.filter(f"n_stored > {_MAX_LOCAL_COPIES}")
    rows = with_columns(
        _build_aggregated_rows(raw, regular), _copy="explode(sequence(1L, n_stored))"
    ).drop("n_stored", "_copy")
    if not skewed.isEmpty():
        rows = rows.unionByName(
            repeat_rows(_build_aggregated_rows(raw, skewed), "n_stored")
        )
    return rows.select("season", *PARTICIPATION.names)


def _build_aggregated_rows(raw: DataFrame, links: DataFrame) -> DataFrame:
    plays = with_slot_arrays(links, raw, keep=[*_CODED_COLUMNS, *_MEASUREMENT_COLUMNS])
    # The source does not measure air yards; the column is kept for schema compatibility with earlier seasons.
    plays = with_columns(plays, ngs_air_yards="CAST(NULL AS double)")
    keep = [name for name in PARTICIPATION.names if name not in PERSONNEL_COLUMNS]
    return with_labels(with_personnel(plays, [*keep, "season", "n_stored"]))
