"""Diff two snapshots of a table and track changes to plays across fetches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playframe.functions.sql import join_matching_names
from playframe.functions.times import SECONDS_PER_DAY, period_number
from playframe.operators.columns import named
from playframe.operators.groups import first_per_group, with_group_aggregates
from playframe.operators.joins import semi_join
from playframe.operators.windows import BlockWindow, with_lag_lead, number_runs
from playframe.plans.feed import charting_plays, deduplicate_responses
from playframe.schemas import CHARTED_COLUMNS, GAME_IDS
from playframe.sources.scratch import materialize

_PLAY_KEY = "source_play_id"
_COMPARED_COLUMNS = [name for name in CHARTED_COLUMNS if name != _PLAY_KEY]


def diff_plays(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the plays whose distinct rows differ between two charting tables, with the changed column names."""
    rows = _distinct_by_side(
        old.dropna(subset=_PLAY_KEY), new.dropna(subset=_PLAY_KEY), CHARTED_COLUMNS
    )
    rows = materialize(rows, "compared-plays")
    plays = rows.groupBy(_PLAY_KEY).agg(
        *named(
            n_old="int(count_if(in_old))",
            n_new="int(count_if(in_new))",
            differs="any(in_old <> in_new)",
        )
    )
    change_kind = "CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS change_kind"
    play_diffs = plays.filter("differs").selectExpr(
        _PLAY_KEY, change_kind, "n_old", "n_new"
    )

    changed = semi_join(rows, play_diffs.filter("change_kind = 'changed'"), [_PLAY_KEY])
    values = ", ".join(f"string({name})" for name in _COMPARED_COLUMNS)
    value_diffs = (
        changed.selectExpr(
            _PLAY_KEY,
            "in_old",
            "in_new",
            f"posexplode(array({values})) AS (place, value)",
        )
        .groupBy(_PLAY_KEY, "place", "value")
        .agg(*named(differs="any(in_old) <> any(in_new)"))
    )
    masks = value_diffs.groupBy(_PLAY_KEY).agg(
        *named(mask="bit_or(shiftleft(bigint(differs), place))")
    )
    fields = join_matching_names(
        {
            name: f"getbit(mask, {index}) = 1"
            for index, name in enumerate(_COMPARED_COLUMNS)
        }
    )
    return play_diffs.join(
        masks.select(_PLAY_KEY, *named(changed_fields=fields)), _PLAY_KEY, "left"
    )


def diff_game_ids(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the (id, key) pairs in only one of two crosswalks, classified as added or removed ids or changed keys."""
    pairs = _distinct_by_side(old.dropna(), new.dropna(), GAME_IDS.names)
    games = with_group_aggregates(
        pairs, ["source_game_id"], id_in_both="any(in_old) AND any(in_new)"
    )
    change_kind = "if(in_new, if(id_in_both, 'new_key', 'added'), if(id_in_both, 'old_key', 'removed'))"
    return games.filter("in_old <> in_new").select(
        "source_game_id", "game_key", *named(change_kind=change_kind)
    )


def revision_history(responses: DataFrame) -> DataFrame:
    """Build each play's SCD Type 2 history across all fetches, with validity intervals and changed columns."""
    plays = charting_plays(
        deduplicate_responses(responses.filter("endpoint = 'charting'"))
    ).dropna(subset=_PLAY_KEY)
    fetches = first_per_group(plays, ["response_id", _PLAY_KEY], ["record_no DESC"])
    charted = f"struct({', '.join(_COMPARED_COLUMNS)}) AS charted"
    fetches = materialize(
        fetches.selectExpr(_PLAY_KEY, "date_pulled", "response_id", charted),
        "fetched-plays",
    )

    window = BlockWindow(
        [_PLAY_KEY],
        ["date_pulled", "response_id"],
        period_number("date_pulled", SECONDS_PER_DAY),
    )
    versions = (
        number_runs(fetches, window, "charted", "version_no")
        .groupBy(_PLAY_KEY, "version_no", "charted")
        .agg(*named(valid_from="min(date_pulled)", n_fetches="count(*)"))
    )
    history = with_lag_lead(
        versions,
        [_PLAY_KEY],
        "version_no",
        earlier=("charted", -1),
        valid_to=("valid_from", 1),
    )
    fields = join_matching_names(
        {name: f"NOT charted.{name} <=> earlier.{name}" for name in _COMPARED_COLUMNS}
    )
    changed_fields = f"if(version_no > 1, {fields}, NULL) AS changed_fields"
    return history.selectExpr(
        _PLAY_KEY, "version_no", "valid_from", "valid_to", "n_fetches", changed_fields
    )


def withdrawn_plays(responses: DataFrame) -> DataFrame:
    """Return previously fetched plays missing from their game's latest fetch. Overwriting the game deletes them."""
    keys = ["source_game_id", _PLAY_KEY]
    plays = (
        charting_plays(responses, keys)
        .filter("source_game_id IS NOT NULL")
        .groupBy(*keys)
    )
    fetch_times = plays.agg(
        *named(
            first_seen="min(date_pulled)", last="max(struct(date_pulled, response_id))"
        )
    )
    games = with_group_aggregates(
        materialize(fetch_times, "seen-plays"), ["source_game_id"], newest="max(last)"
    )
    return games.filter(f"{_PLAY_KEY} IS NOT NULL AND last < newest").selectExpr(
        *keys,
        "first_seen",
        "last.date_pulled AS last_seen",
        "newest.date_pulled AS game_last_fetched",
    )


def _distinct_by_side(
    old: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    combined = old.selectExpr(*columns, "true AS is_old").union(
        new.selectExpr(*columns, "false AS is_old")
    )
    return combined.groupBy(*columns).agg(
        *named(in_old="any(is_old)", in_new="any(NOT is_old)")
    )
