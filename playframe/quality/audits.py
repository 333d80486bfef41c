"""Audit values silently altered during loading, and detect anomalous plays and games."""

from pyspark.sql import DataFrame

from playframe.codes import PLAYERS_PER_SIDE, TEAM_CODES
from playframe.functions.numbers import parse_lenient_integer
from playframe.functions.sql import literal, quoted
from playframe.functions.text import contains_any, replace_in_order
from playframe.operators.columns import named, text_columns, with_columns
from playframe.operators.flags import count_flags
from playframe.operators.groups import (
    first_per_group,
    weighted_mode,
    with_group_aggregates,
)
from playframe.operators.joins import lookup_join
from playframe.operators.reshape import unpivot_columns
from playframe.plans.linking import OFFICIAL_PLAY_KEYS
from playframe.plans.personnel import fielded_plays, head_count
from playframe.plans.players import SLOT_PREFIXES, filter_slot_array
from playframe.plans.schedule import GAME_KEYS
from playframe.schemas import CHARTING_FIELDS, FLAG, FLAGS, INT


def audit_cast_losses(raw: DataFrame) -> DataFrame:
    """Report each raw integer or flag value that casting alters or nulls, with its parsed value and row count."""
    unpivot_spec = {
        field.source: {
            "raw_value": quoted(field.source),
            "is_flag": literal(field.type == FLAG),
        }
        for field in CHARTING_FIELDS
        if field.type in (INT, FLAG)
    }
    values = unpivot_columns(raw, [], "source_field", unpivot_spec).filter(
        "raw_value NOT IN ('', '0', '1')"
    )
    counts = values.groupBy("source_field", "raw_value", "is_flag").agg(
        *named(n_rows="count(*)")
    )
    converted = with_columns(counts, as_integer=parse_lenient_integer("raw_value"))
    altered = converted.filter("is_flag OR NOT raw_value <=> string(as_integer)")
    return altered.select("source_field", "raw_value", "as_integer", "n_rows")


def audit_team_code_replacements(raw: DataFrame) -> DataFrame:
    """Report participation values altered by replacing legacy team codes. Only team columns should be affected."""
    fields: dict[str, list[str]] = {}
    for name in text_columns(raw):
        field = name.rpartition("_")[0] if name.startswith(SLOT_PREFIXES) else name
        fields.setdefault(field, []).append(quoted(name))
    unpivot_spec = {
        field: {"texts": f"array({', '.join(columns)})"}
        for field, columns in fields.items()
    }

    values = unpivot_columns(raw, [], "field", unpivot_spec).selectExpr(
        "field", "explode(texts) AS raw_value"
    )
    affected = values.filter(contains_any("raw_value", TEAM_CODES))
    return affected.groupBy("field", "raw_value").agg(
        *named(
            new_value=replace_in_order("raw_value", TEAM_CODES),
            n_cells="count(*)",
            intended="field = 'tmabbr'",
        )
    )


def game_key_votes(charting: DataFrame) -> DataFrame:
    """Return each stored game's most frequent game key, with counts of plays whose key matches, differs or is null."""
    key_counts = charting.groupBy("source_game_id", *named(key="game_key")).count()
    largest_mode = "(max(struct(count, key)) FILTER (WHERE key IS NOT NULL)).key"
    non_null_count = "if(key IS NULL, 0, count)"
    return key_counts.groupBy("source_game_id").agg(
        *named(
            game_key=weighted_mode("key", "count"),
            n_agree=f"max({non_null_count})",
            n_disagree=f"sum({non_null_count}) - max({non_null_count})",
            n_missing=f"sum(count) - sum({non_null_count})",
            tied=f"NOT {weighted_mode('key', 'count')} <=> {largest_mode}",
        )
    )


def misfiled_games(charting: DataFrame, schedule: DataFrame) -> DataFrame:
    """Report stored plays with no schedule row, or whose season, week or game key differs from the latest one.

    Plays are counted by game and stored values, and labeled with the first ``problem`` that applies. A null
    value on either side is not a mismatch.
    """
    compared_cols = ["season", "week", "game_key"]
    counts = (
        charting.dropna(subset=GAME_KEYS)
        .groupBy(*GAME_KEYS, *compared_cols)
        .agg(*named(n_plays="count(*)"))
    )
    latest = first_per_group(
        schedule, GAME_KEYS, [f"{name} DESC" for name in ("updated", *compared_cols)]
    )
    expected = latest.selectExpr(
        *GAME_KEYS, f"struct({', '.join(compared_cols)}) AS listed"
    )
    mismatch_cases = " ".join(
        f"WHEN {name} <> listed.{name} THEN 'wrong_{name}'" for name in compared_cols
    )
    classified = with_columns(
        lookup_join(counts, expected, GAME_KEYS),
        listed_key="listed.game_key",
        problem=f"CASE WHEN listed IS NULL THEN 'unlisted' {mismatch_cases} END",
    )
    return classified.filter("problem IS NOT NULL").drop("listed")


def player_count_anomalies(
    raw: DataFrame, charting: DataFrame, pbp: DataFrame
) -> DataFrame:
    """Report the first problem in each play with a wrong player count, a duplicate player or a player with no team."""
    plays = fielded_plays(raw, charting, pbp, ["team"])
    ids = "filter(player_ids, id -> id <> '')"
    counts = f"""struct(
        {head_count("offense")} AS n_offense,
        {head_count("defense")} AS n_defense,
        size({filter_slot_array("teams", "cell IS NULL")}) AS n_no_team,
        size({ids}) - size(array_distinct({ids})) AS n_repeated)"""
    problem = f"""CASE
        WHEN greatest(n_offense, n_defense) > {PLAYERS_PER_SIDE} THEN 'too_many'
        WHEN n_repeated > 0 THEN 'repeated_player'
        WHEN n_no_team > 0 THEN 'no_team'
        WHEN least(n_offense, n_defense) < {PLAYERS_PER_SIDE} THEN 'too_few'
    END"""
    # The inline() generator blocks predicate pushdown, which would re-evaluate the text cleaning many times per slot.
    player_counts = plays.selectExpr(*OFFICIAL_PLAY_KEYS, f"inline(array({counts}))")
    return with_columns(player_counts, problem=problem).filter("problem IS NOT NULL")


def game_flag_outliers(charting: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return per-game flag counts whose absolute z-score against the season rate is at least ``threshold``."""
    games = count_flags(
        charting.dropna(subset=["season", "source_game_id"]),
        ["season", "source_game_id"],
        FLAGS,
    )
    with_rates = with_group_aggregates(
        games, ["season", "flag"], season_rate="try_divide(sum(n_true), sum(n_known))"
    )
    z_score = "try_divide(n_true - n_known * season_rate, sqrt(n_known * season_rate * (1 - season_rate)))"
    return with_columns(with_rates, z_score=z_score).filter(
        f"abs(z_score) >= {literal(threshold)}"
    )
