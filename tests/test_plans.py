"""Tests for the core table transformations, using hand-computed results."""

import pytest

from playframe.errors import NoDataWarning, SchemaError
from playframe.plans.charting import get_latest_plays, load_charting, normalize_charting
from playframe.plans.participation import BuildFailureReason, build_participation
from playframe.plans.players import delivered_players, player_rows
from playframe.plans.queries import LINK_INPUTS
from playframe.schemas import CHARTING
from playframe.sources.tables import read_table, read_tables
from tests.support import create_df, collect_sorted_rows, table, utc

PULLED_AT = utc(2026, 1, 1)


@pytest.fixture(scope="module")
def raw_charting(spark):
    plays = [
        (1, "2023", "1"),
        (2, " 2023", "2.0"),
        (3, "2024", "1"),
        (4, "2024", "3"),
        (None, "x", "1"),
    ]
    return table(
        spark,
        "charting_raw",
        [{"gid": gid, "year": year, "week": week} for gid, year, week in plays],
    )


def test_load_charting_filters_by_game_or_week(raw_charting):
    def load_game_ids(**filters):
        return [
            game_id
            for (game_id,) in collect_sorted_rows(
                load_charting(raw_charting, PULLED_AT, **filters), "source_game_id"
            )
        ]

    assert load_game_ids(games=[4, 4, 9]) == [4]
    assert load_game_ids(seasons=[2024, 2023], weeks=[2, 1]) == [1, 2, 3]
    assert load_game_ids(games=[4], seasons=[2023], weeks=[1]) == [1]
    assert load_game_ids(games=[4], seasons=[2023]) == [4]


def test_load_charting_rejects_invalid_input_and_warns_on_empty_result(raw_charting):
    with pytest.raises(ValueError, match="either"):
        load_charting(raw_charting, PULLED_AT, seasons=[2023])
    with pytest.raises(TypeError, match="weeks"):
        load_charting(raw_charting, PULLED_AT, seasons=[2023], weeks=["1"])
    with pytest.raises(SchemaError, match="qbsk"):
        load_charting(raw_charting.drop("qbsk"), PULLED_AT, games=[1])
    with pytest.warns(NoDataWarning):
        empty_df = load_charting(raw_charting, PULLED_AT, games=[])
    assert empty_df.schema.simpleString() == CHARTING.simpleString()


def test_normalize_charting_casts_mixed_input_types(raw_charting):
    mixed_types_df = raw_charting.drop("gid", "mot", "box").selectExpr(
        "*", "'7' AS gid", "true AS mot", "6.9 AS box"
    )
    normalized_df = normalize_charting(mixed_types_df, PULLED_AT).select(
        "source_game_id", "is_motion", "n_defense_box"
    )
    assert collect_sorted_rows(normalized_df.distinct()) == [(7, True, 6)]


def test_deduplication_is_idempotent(spark, messy_dir):
    deduplicated_df = get_latest_plays(read_table(spark, messy_dir, "charting_store"))
    assert collect_sorted_rows(
        get_latest_plays(deduplicated_df)
    ) == collect_sorted_rows(deduplicated_df)


SLOTS = {
    1: ("g1", "Ann", "WR", 11, "JAC"),
    2: ("g2", "Bo", "QB", 7, "JAX"),
    3: ("g3", "Cy", "CB", 21, "KC"),
    4: ("g4", "Di", None, 55, "KC"),
    5: ("g5", "Ed", "TE", 88, None),
    10: ("g0", None, "WR", 80, "JAX"),
    23: (None, "Nobody", "K", 1, "JAX"),
}
ATTRIBUTES = ("gsisid", "items_name", "items_position", "items_uniformnumber", "tmabbr")
PLAYERS = {
    f"{name}_{slot}": value
    for slot, values in SLOTS.items()
    for name, value in zip(ATTRIBUTES, values)
}


def build_test_participation(
    spark,
    plays,
    logged,
    seasons=(2023,),
    stored=({"source_play_id": 1, "game_key": "G"},),
):
    raw_rows = [
        {"season": 2023, "gameid": 1, "pid": pid, "playid": playid} | PLAYERS
        for pid, playid in plays
    ]
    play_by_play_rows = [
        {"season": 2023, "game_id": "G", "play_id": play_id, "posteam": team}
        for play_id, team in logged
    ]
    tables = {
        "participation_raw": raw_rows,
        "charting_store": list(stored),
        "play_by_play": play_by_play_rows,
    }
    return build_participation(
        *(table(spark, name, rows) for name, rows in tables.items()), seasons, 2025
    )


def test_build_participation_matches_hand_computed_play(spark):
    (play,) = build_test_participation(
        spark, plays=[(1, 10)], logged=[(10, "JAX")]
    ).rows.collect()
    expected = {
        "players_on_play": "g3;g2;g5;g1;g0;g4",
        "offense_personnel": "1 QB, 2 WR",
        "n_offense": 3,
        "offense_players": "g2;NA;g1;g0",
        "offense_names": "Bo;NA;Ann;NA",
        "offense_positions": "QB;NA;WR;WR",
        "offense_numbers": "7;NA;11;80",
        "defense_personnel": "1 CB",
        "n_defense": 2,
        "defense_players": "g3;NA;g4",
        "defense_names": "Cy;NA;Di",
        "defense_positions": "CB;NA;NA",
        "defense_numbers": "21;NA;55",
    }
    assert {name: play[name] for name in expected} == expected


def test_fills_game_key_for_uncharted_play_and_retains_play_without_possession(spark):
    participation_df, _ = build_test_participation(
        spark, plays=[(1, 10), (2, 20)], logged=[(10, None), (20, "KC")]
    )
    columns = "game_key", "play_id", "possession_team", "n_offense", "offense_personnel"
    assert collect_sorted_rows(participation_df, *columns) == [
        ("G", 10, "", None, None),
        ("G", 20, "KC", 2, "1 CB"),
    ]


@pytest.mark.parametrize(
    "plays, logged", [([(1, 10), (2, 10)], [(10, "KC")]), ([(1, 10)], [(10, "KC")] * 2)]
)
def test_duplicate_join_matches_fail_the_season(spark, caplog, plays, logged):
    participation_df, failures = build_test_participation(spark, plays, logged)
    assert participation_df.isEmpty()
    assert failures == {2023: BuildFailureReason.NOT_ONE_TO_ONE}
    assert "2023 is refused: not_one_to_one" in caplog.text


def test_unmatched_duplicates_are_allowed_and_season_failures_are_isolated(spark):
    participation_df, failures = build_test_participation(
        spark,
        plays=[(1, 10)] * 2,
        logged=[(20, "KC")] * 2,
        seasons=[2022, 2023, 2024, 2026],
    )
    assert participation_df.count() == 2
    assert failures == {
        2022: BuildFailureReason.UNSUPPORTED,
        2024: BuildFailureReason.NO_INPUT,
        2026: BuildFailureReason.UNSUPPORTED,
    }


def test_empty_charting_fails_every_season(spark):
    assert build_test_participation(
        spark, plays=[(1, 10)], logged=[], stored=[]
    ).refused == {2023: BuildFailureReason.NO_INPUT}


def test_delivered_players_combines_inputs_with_different_schemas(spark):
    play_schema = "season int, gameId int, playid long"
    dotted_df = create_df(
        spark,
        f"{play_schema}, GSISID_10 string, `items.uniformNumber_10` double",
        [(2024, 1, 2, "a", 12.0)],
    )
    plain_df = create_df(
        spark,
        f"tmabbr_2 string, gsisid_2 string, tmabbr_3 string, {play_schema}",
        [("SD", "b", "KC", 2025, 1, 2)],
    )
    assert collect_sorted_rows(
        delivered_players([dotted_df, plain_df]),
        "slot",
        "player_id",
        "uniform_number",
        "team",
    ) == [
        (2, "b", None, "LAC"),
        (10, "a", "12", None),
    ]


def test_build_participation_is_consistent_across_input_schemas(spark, messy_dir):
    raw_df, charting_df, play_by_play_df = read_tables(spark, messy_dir, *LINK_INPUTS)
    select_exprs = [
        f"double({name})" if "number" in name else name for name in raw_df.columns
    ]
    renamed_df = raw_df.selectExpr(*select_exprs).toDF(
        *(name.replace("items_", "items.").upper() for name in raw_df.columns)
    )
    expected_df, actual_df = (
        build_participation(df, charting_df, play_by_play_df, [2023], 2025).rows
        for df in (raw_df, renamed_df)
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert actual_df.count() == expected_df.count() > 0
    assert actual_df.exceptAll(expected_df).isEmpty()


@pytest.mark.parametrize(
    "name", ["items_first_name_1", "gsisid", "tmabbr_x", "items.gsisid_1"]
)
def test_malformed_or_duplicate_slot_column_raises_schema_error(spark, name):
    with pytest.raises(SchemaError):
        player_rows(create_df(spark, f"gsisid_1 string, `{name}` string", []), keep=[])
