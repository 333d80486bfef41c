"""Player-level reports: identity, playing time, team history and offensive impact."""

from pyspark.sql import DataFrame

from playframe.functions.football import IS_SCRIMMAGE
from playframe.functions.numbers import finite_or_null
from playframe.functions.stats import true_rate
from playframe.functions.text import blank_to_null
from playframe.operators.columns import map_text_columns, named, with_columns
from playframe.operators.components import with_connected_components
from playframe.operators.groups import group_mode, weighted_mode, top_per_group
from playframe.operators.joins import lookup_join
from playframe.operators.windows import BlockWindow, id_block, number_runs
from playframe.plans.linking import linked_plays, with_slot_arrays
from playframe.plans.matched import dropbacks
from playframe.plans.personnel import IS_ON_SIDE, fielded_plays
from playframe.plans.players import count_slots, distinct_ids, slot_arrays, team_players
from playframe.sources.scratch import materialize

_TEAM_SEASON = ["season", "team"]
_GAME = ["season", "gameid"]


def build_player_directory(participation: DataFrame) -> DataFrame:
    """Build one record per player, resolving conflicting names, positions and numbers to the most frequent value."""
    mode_cols = ["player_name", "player_position", "uniform_number"]
    attribute_cols = [*mode_cols, "team"]
    slots = map_text_columns(
        count_slots(participation, ["season"], ["player_id"], attribute_cols),
        blank_to_null,
    )
    counts = slots.groupingSets(
        [["player_id", name] for name in attribute_cols], "player_id", *attribute_cols
    ).agg(
        *named(
            votes="sum(n_slots)", first_season="min(season)", last_season="max(season)"
        )
    )
    return counts.groupBy("player_id").agg(
        *named(
            **{name: weighted_mode(name, "votes") for name in mode_cols},
            n_slots=f"sum(votes) DIV {len(attribute_cols)}",
            n_names="count(player_name)",
            n_teams="count(team)",
            first_season="min(first_season)",
            last_season="max(last_season)",
        )
    )


def depth_charts(participation: DataFrame, depth: int = 3) -> DataFrame:
    """Return the top ``depth`` players by slot count per season, team and position, with their slot share."""
    keys = [*_TEAM_SEASON, "player_position"]
    slots = count_slots(
        participation, ["season"], ["player_id", "player_position", "team"]
    )
    players = materialize(
        slots.groupBy(*keys, "player_id").agg(*named(n_slots="sum(n_slots)")),
        "position-slots",
    )
    top_players = top_per_group(players, keys, ["n_slots DESC", "player_id"], depth)
    totals = players.groupBy(*keys).agg(*named(total="sum(n_slots)"))
    share_expr = "n_slots / total AS slot_share"
    return top_players.join(totals, keys).selectExpr(
        *keys, "place", "player_id", "n_slots", share_expr
    )


def compute_team_stints(participation: DataFrame) -> DataFrame:
    """Compute each player's team stints. In each game, a player is assigned to the team that lists them most often."""
    games = group_mode(
        _count_game_slots(participation),
        ["player_id", *_GAME],
        "team",
        weight="n_slots",
    )
    career_window = BlockWindow(
        ["player_id"], _GAME, f"struct(season, {id_block('gameid')})"
    )
    first_game = "min(struct(season, gameid))"
    last_game = "max(struct(season, gameid))"
    return (
        number_runs(
            materialize(games, "player-games"), career_window, "team", "stint_no"
        )
        .groupBy("player_id", "stint_no", "team")
        .agg(
            *named(
                first_season=f"{first_game}.season",
                first_gameid=f"{first_game}.gameid",
                last_season=f"{last_game}.season",
                last_gameid=f"{last_game}.gameid",
                n_games="count(*)",
            )
        )
    )


def find_teammate_components(participation: DataFrame) -> DataFrame:
    """Find the connected components of the teammate graph across teams and seasons.

    The graph is bipartite, linking players to their team's games, which avoids generating player pairs.
    """
    appearances = materialize(
        _count_game_slots(participation).drop("n_slots"), "appearances"
    )
    labelled = with_connected_components(
        appearances, member="player_id", links=[*_GAME, "team"]
    )
    members = materialize(
        labelled.select("group", "player_id", "team").distinct(), "pool-members"
    )
    components = members.groupBy("group").agg(
        *named(
            pool_id="min(player_id)",
            n_players="count(DISTINCT player_id)",
            n_teams="count(DISTINCT team)",
        )
    )
    return lookup_join(
        members.select("player_id", "group").distinct(), components, ["group"]
    ).drop("group")


def compute_snap_counts(
    participation: DataFrame, charting: DataFrame, play_by_play: DataFrame
) -> DataFrame:
    """Count each player's offensive and defensive snaps per season and team, with their offensive snap share."""
    links = linked_plays(participation, charting, play_by_play, ["posteam"]).filter(
        "posteam <> ''"
    )
    links = materialize(links, "linked-plays")
    snaps = team_players(
        with_slot_arrays(links, participation, ["team"]),
        ["season", "game_key", "posteam"],
    )
    games = snaps.groupBy(*_TEAM_SEASON, "player_id", "game_key").agg(
        *named(
            offense_snaps="count_if(team = posteam)",
            defense_snaps="count_if(team <> posteam)",
        )
    )
    players = games.groupBy(*_TEAM_SEASON, "player_id").agg(
        *named(
            n_games="count(*)",
            offense_snaps="sum(offense_snaps)",
            defense_snaps="sum(defense_snaps)",
        )
    )
    team_plays = links.groupBy("season", *named(team="posteam")).count()
    return with_columns(
        lookup_join(players, team_plays, _TEAM_SEASON),
        offense_share="offense_snaps / count",
    ).drop("count")


def get_plays_with_yardage(
    participation: DataFrame, charting: DataFrame, play_by_play: DataFrame
) -> DataFrame:
    """Return linked pass and run plays with non-null yardage, including player ids and teams."""
    plays = fielded_plays(participation, charting, play_by_play, ["team"])
    return plays.filter(f"{IS_SCRIMMAGE} AND yards_gained IS NOT NULL")


def compute_on_off_splits(
    participation: DataFrame, charting: DataFrame, play_by_play: DataFrame
) -> DataFrame:
    """Compute offensive yards per play with each player on and off the field.

    Off-field totals are the team's totals minus the player's, which avoids enumerating off-field plays.
    """
    plays = with_columns(
        get_plays_with_yardage(participation, charting, play_by_play),
        team="possession_team",
        on_field=distinct_ids(IS_ON_SIDE["offense"]),
    )
    # Append a null sentinel to each play's player ids so the same aggregation also yields the team totals.
    snaps = with_columns(
        plays,
        player_id="explode(if(size(on_field) > 0, array_append(on_field, NULL), NULL))",
    )
    totals = snaps.groupBy(*_TEAM_SEASON, "player_id").agg(
        *named(n_on="count(*)", yards="sum(yards_gained)")
    )
    totals = materialize(totals, "on-field-sums")
    team_totals = totals.filter("player_id IS NULL").selectExpr(
        *_TEAM_SEASON, "n_on AS n_team", "yards AS team_yards"
    )
    return lookup_join(
        totals.filter("player_id IS NOT NULL"), team_totals, _TEAM_SEASON
    ).selectExpr(
        *_TEAM_SEASON,
        "player_id",
        "n_on",
        "n_team - n_on AS n_off",
        "yards / n_on AS yards_on",
        "try_divide(team_yards - yards, n_team - n_on) AS yards_off",
    )


def quarterback_report(participation: DataFrame, charting: DataFrame) -> DataFrame:
    """Aggregate pressure, time to throw, accuracy and risk by season and quarterback for single-QB dropbacks."""
    play_cols = ["pid", "season", "was_pressure", "time_to_throw"]
    plays = slot_arrays(participation, play_cols, ["player_position"])
    plays = with_columns(plays, passers=distinct_ids("player_positions[slot] = 'QB'"))
    plays = plays.select(
        *play_cols, *named(player_id="if(size(passers) = 1, passers[0], NULL)")
    )
    return (
        dropbacks(
            plays,
            charting,
            ["is_catchable_ball", "is_interception_worthy", "is_qb_fault_sack"],
        )
        .filter("player_id IS NOT NULL")
        .groupBy("season", "player_id")
        .agg(
            *named(
                n_dropbacks="count(*)",
                pressure_rate=true_rate("was_pressure"),
                catchable_rate=true_rate("is_catchable_ball"),
                interception_worthy_rate=true_rate("is_interception_worthy"),
                mean_time=f"avg({finite_or_null('time_to_throw')})",
                n_fault_sacks="count_if(is_qb_fault_sack)",
            )
        )
    )


def _count_game_slots(participation: DataFrame) -> DataFrame:
    return count_slots(
        participation.filter("gameid IS NOT NULL"), _GAME, ["player_id", "team"]
    )
