"""Small query tests with expected results computed by hand, independently of the SQL definitions."""

import json

import pytest

from playframe.catalog import discover_queries
from tests.support import collect_sorted_rows, utc, write_tables

DAY_1, DAY_2, DAY_3, DAY_4 = (utc(2024, 9, day) for day in (1, 2, 3, 4))


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a query on the given tables and returns the selected columns as sorted rows."""

    def run_query(query_name, columns, **tables):
        return collect_sorted_rows(
            discover_queries()[query_name](spark, write_tables(tmp_path, **tables)),
            *columns.split(),
        )

    return run_query


def records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def make_responses(*fetches):
    """Build synthetic charting responses from (fetched_at, body) pairs, with IDs starting at 1."""
    return [
        {
            "response_id": response_id,
            "endpoint": "charting",
            "status": 200,
            "fetched_at": fetched_at,
        }
        | {"body": body if isinstance(body, str) else json.dumps(body)}
        for response_id, (fetched_at, body) in enumerate(fetches, 1)
    ]


def test_play_id_repair_requires_exactly_one_candidate(run):
    id_pairs = [
        (1, None),
        (2, 20),
        (3, None),
        (3, None),
        (4, 40),
        (4, None),
        (5, None),
        (6, 70),
        (7, None),
    ]
    plays = [*(("g", *pair) for pair in id_pairs), ("h", 1, None), (None, 9, None)]
    pbp_rows = [
        ("g", play_id, "run") for play_id in (10, 20, 30, 30, 40, 50, 60, 70)
    ] + [("g", 35, None), ("h", 5, "pass")]
    columns = "game_key source_play_id lower_play_id upper_play_id n_candidates play_id"
    stored_records = records("game_key source_play_id play_id", *plays)
    pbp_records = records("game_id play_id play_type", *pbp_rows)
    assert run(
        "play_id_repair",
        columns,
        charting_store=stored_records,
        play_by_play=pbp_records,
    ) == [
        ("g", 1, None, 20, 1, 10),
        ("g", 3, 20, 40, 1, 30),
        ("g", 5, 40, 70, 2, None),
        ("g", 7, 70, None, 0, None),
        ("h", 1, None, None, 1, 5),
    ]


def test_reverting_to_earlier_values_creates_new_version(run):
    responses = make_responses(
        (DAY_1, [{"pid": 1, "box": 6}]),
        (DAY_2, [{"pid": 1, "box": 9}, {"pid": 1, "box": "6"}, {"pid": 2}]),
        (DAY_4, [{"pid": 1, "box": 6}, {"box": 1}]),
        (DAY_3, [{"pid": 1, "box": 7, "mot": 1}]),
    )
    columns = "source_play_id version_no valid_from valid_to n_fetches changed_fields"
    assert run("play_revision_history", columns, feed_responses=responses) == [
        (1, 1, DAY_1, DAY_3, 2, None),
        (1, 2, DAY_3, DAY_4, 1, "n_defense_box,is_motion"),
        (1, 3, DAY_4, None, 1, "n_defense_box,is_motion"),
        (2, 1, DAY_2, None, 1, None),
    ]


def test_snapshot_diff_compares_rows_as_sets(run):
    stored_rows = [
        (1, 6, "a"),
        (1, 6, "a"),
        (2, 6, None),
        (3, 6, "a"),
        (5, 6, "a"),
        (5, 7, "b"),
        (None, 1, "x"),
    ]
    raw_rows = [
        (1, "6.0", "a"),
        (2, "7", ""),
        (4, "6", "a"),
        (5, "6", "b"),
        (5, "7", "a"),
    ]
    assert run(
        "snapshot_diff",
        "source_play_id change_kind n_old n_new changed_fields",
        charting_store=records(
            "source_play_id n_defense_box read_thrown", *stored_rows
        ),
        charting_raw=records("pid box read", *raw_rows),
    ) == [
        (2, "changed", 1, 1, "n_defense_box"),
        (3, "removed", 1, 0, None),
        (4, "added", 0, 1, None),
        (5, "changed", 2, 2, ""),
    ]


def test_coverage_gaps_ignore_other_play_types(run):
    pbp_rows = [
        ("g", 1, "run"),
        ("g", 2, "punt"),
        ("g", 3, "pass"),
        ("g", 3, "pass"),
        ("g", 4, "run"),
        ("g", 9, "run"),
    ]
    assert run(
        "play_coverage_gaps",
        "game_key first_play_id last_play_id n_plays whole_game",
        play_by_play=records(
            "game_id play_id play_type", *pbp_rows, ("h", 1, "run"), (None, 1, "run")
        ),
        charting_store=records("game_key play_id", ("g", 2), ("g", 4), ("H", 1)),
    ) == [("g", 1, 3, 2, False), ("g", 9, 9, 1, False), ("h", 1, 1, 1, True)]


def test_route_coverage_outcomes_include_subtotals(run):
    plays = records(
        "route defense_coverage_type was_pressure time_to_throw",
        ("8 - Post", "1", True, 2.0),
        ("Post", "1", False, 3.0),
        ("Post", "2M", True, 7.0),
        ("9 - Go", "2M", None, float("inf")),
        ("", "1", True, 1.0),
        ("Go", "unknown", True, 1.0),
    )
    columns = "route coverage n_plays pressure_rate median_time"
    assert run("route_coverage_outcomes", columns, participation_raw=plays) == [
        (None, None, 4, 2 / 3, 3.0),
        (None, "2_MAN", 2, 1.0, 7.0),
        (None, "COVER_1", 2, 0.5, 2.5),
        ("GO", None, 1, None, None),
        ("GO", "2_MAN", 1, None, None),
        ("POST", None, 3, 2 / 3, 3.0),
        ("POST", "2_MAN", 1, 1.0, 7.0),
        ("POST", "COVER_1", 2, 0.5, 2.5),
    ]


def test_stint_spans_seasons_and_rejoining_team_starts_new_stint(run):
    games = [
        (2023, 5, "OAK"),
        (2024, 1, "LV"),
        (2024, 2, "LV"),
        (2024, 2, "KC"),
        (2024, 9, "LV"),
        (2024, None, "KC"),
    ]
    plays = records(
        "season gameid tmabbr_3 gsisid_3", *((*game, "p") for game in games)
    )
    columns = "stint_no team first_season first_gameid last_season last_gameid n_games"
    assert run("player_team_stints", columns, participation_raw=plays) == [
        (1, "LV", 2023, 5, 2024, 1, 2),
        (2, "KC", 2024, 2, 2024, 2, 1),
        (3, "LV", 2024, 9, 2024, 9, 1),
    ]


def test_play_is_withdrawn_when_missing_from_latest_game_fetch(run):
    responses = make_responses(
        (DAY_1, records("gid pid", (1, 10), (1, 11), (1, 12), (2, 20))),
        (DAY_2, records("gid pid", (1, 10), (1, 11))),
        (DAY_3, records("gid pid", (1, 10), (1, 12))),
        (DAY_4, []),
    )
    columns = "source_game_id source_play_id first_seen last_seen game_last_fetched"
    assert run("withdrawn_plays", columns, feed_responses=responses) == [
        (1, 11, DAY_1, DAY_2, DAY_3)
    ]


def test_misfiled_games_reports_mismatches_with_latest_schedule_entry(run):
    schedule_rows = [
        (1, 2024, 2, "KC", "SD", "9/1/2024 1:00:00"),
        (1, 2024, 3, "KC", "SD", "9/2/2024 1:00:00"),
    ]
    game_key = "2024_03_KC_LAC"
    stored_rows = [
        (1, 2024, 3, game_key),
        (1, 2024, 2, game_key),
        (1, 2024, 2, game_key),
        (1, 2026, 2, game_key),
    ]
    stored_rows += [(1, 2024, 3, "x"), (2, 2024, 3, game_key)]
    assert run(
        "misfiled_games",
        "problem source_game_id n_plays listed_key",
        schedule_raw=records("gid seas wk v h updated", *schedule_rows),
        charting_store=records("source_game_id season week game_key", *stored_rows),
    ) == [
        ("unlisted", 2, 1, None),
        ("wrong_game_key", 1, 1, game_key),
        ("wrong_season", 1, 1, game_key),
        ("wrong_week", 1, 2, game_key),
    ]


def test_depth_chart_returns_top_three_players_with_share_of_all_slots(run):
    plays = records(
        "season tmabbr_1 items_position_1 gsisid_1",
        *((2024, "KC", "QB", player_id) for player_id in "ddddbbca"),
    )
    assert run(
        "depth_charts", "place player_id n_slots slot_share", participation_raw=plays
    ) == [
        (1, "d", 4, 0.5),
        (2, "b", 2, 0.25),
        (3, "a", 1, 0.125),
    ]


def test_ingest_rejects_and_census_queries_agree_on_json_edge_cases(run):
    responses = 2 * make_responses(
        (DAY_1, '[{"gid":2,"nest":{"x":1,"x":2},"b2":1},{"c2":"[1]"}]'),
        (DAY_1, '[{"gid":1,"pid":1}],[null,{},null]]} junk'),
        (DAY_1, '[{"gid":3,"read":-0}]'),
        (
            DAY_1,
            f'[{{"gid":4,"big":{"7" * 1200},"list":[{"7" * 1200}],"read":{"8" * 1200}}}]',
        ),
        (DAY_1, '1],"pair":[[{"gid":5}]'),
    )
    assert run(
        "charting_ingest",
        "response_id record_no source_game_id read_thrown",
        feed_responses=responses,
    ) == [
        (1, 1, 2, None),
        (1, 2, None, None),
        (3, 1, 3, "-0"),
        (4, 1, 4, "8" * 1200),
    ]
    assert run("response_rejects", "response_id reason", feed_responses=responses) == [
        (2, "bad_json"),
        (5, "bad_json"),
    ]
    assert run(
        "payload_field_census",
        "field_name json_type n_records n_responses",
        feed_responses=responses,
    ) == [
        ("b2", "number", 1, 1),
        ("big", "number", 1, 1),
        ("c2", "string", 1, 1),
        ("gid", "number", 3, 3),
        ("list", "array", 1, 1),
        ("nest", "object", 1, 1),
        ("read", "number", 2, 2),
    ]
