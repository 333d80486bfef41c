"""Tests that compare sketch-based estimates with exact results."""

import pytest

from playframe.analytics import queries, sketches
from playframe.sources.tables import read_table
from tests.support import collect_sorted_rows, select


def test_approx_distinct_lineups_are_within_tolerance(spark, folder):
    exact_counts = select(
        folder,
        "SELECT season, team, count(*), count(DISTINCT ids) FROM lineups GROUP BY ALL",
        "lineups",
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.03, abs=1))
        for row in sorted(exact_counts)
    ]
    assert (
        collect_sorted_rows(queries.approx_distinct_lineups(spark, folder)) == expected
    )


def assert_frequency_bounds(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        key for key, count in exact_counts.items() if count >= total / 2000
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= total / 4000
        assert abs(estimate - exact_counts[key]) <= total / 8000


def test_approx_frequent_lineups_are_within_error_bounds(spark, folder):
    exact_counts = select(
        folder,
        "SELECT (team, array_to_string(ids, ';')), count(*) FROM lineups GROUP BY ALL",
        "lineups",
    )
    estimates = collect_sorted_rows(queries.approx_frequent_lineups(spark, folder))
    assert_frequency_bounds(
        {(team, lineup): count for team, lineup, count in estimates}, dict(exact_counts)
    )


def test_frequency_bounds_hold_when_sketch_capacity_is_exceeded(spark):
    player_ids_expr = "array(string(floor(pow(1e7, rand(1))))) AS player_ids"
    lineups_df = spark.range(0, 600_000, 1, 4).selectExpr(
        "'LA' AS team", player_ids_expr
    )
    exact_counts = dict(
        collect_sorted_rows(
            lineups_df.selectExpr("player_ids[0] AS lineup").groupBy("lineup").count()
        )
    )
    assert len(exact_counts) > 200_000
    assert_frequency_bounds(
        dict(
            collect_sorted_rows(
                sketches.estimate_frequent_lineups(lineups_df), "lineup", "approx_plays"
            )
        ),
        exact_counts,
    )


def test_sketch_size_grows_for_lower_frequency_thresholds(spark):
    player_id_expr = "string(if(id < 10000, id % 5000, id))"
    lineups_df = spark.range(60_000).selectExpr(
        "'KC' AS team", f"array({player_id_expr}) AS player_ids"
    )
    frequent_lineups = collect_sorted_rows(
        sketches.estimate_frequent_lineups(lineups_df, 50_000), "lineup"
    )
    assert {int(lineup) for (lineup,) in frequent_lineups} == {*range(5000)}
    with pytest.raises(ValueError, match="one_in"):
        sketches.estimate_frequent_lineups(lineups_df, 100_000)


def test_approx_players_rollup_is_within_tolerance(spark, folder):
    sql = """
        SELECT season, player_position, count(*), count(DISTINCT player_id)
        FROM player_slots WHERE player_id <> '' AND player_position <> ''
        GROUP BY CUBE (season, player_position) ORDER BY ALL NULLS FIRST"""
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.03, abs=1))
        for row in select(folder, sql, "player_slots")
    ]
    assert collect_sorted_rows(queries.approx_players_rollup(spark, folder)) == expected


def test_incremental_sketch_upserts_match_full_recompute(spark, messy_dir, tmp_path):
    raw_df = read_table(spark, messy_dir, "participation_raw")
    sketch_table = sketches.player_summaries(spark, str(tmp_path))
    for season_filter in ("season < 2025", "season >= 2024"):
        sketches.upsert_player_sketches(sketch_table, raw_df.filter(season_filter))
    expected_df = queries.approx_players_rollup(spark, messy_dir)
    assert collect_sorted_rows(
        sketches.estimate_distinct_players(sketch_table.read())
    ) == collect_sorted_rows(expected_df)


def test_approx_throw_time_quantiles_are_within_rank_error(spark, folder):
    sql = "SELECT (season, was_pressure), list(time_to_throw) FROM participation_raw WHERE isfinite(time_to_throw)"
    times_by_group = dict(select(folder, f"{sql} GROUP BY ALL"))
    result = collect_sorted_rows(queries.approx_throw_time_quantiles(spark, folder))
    assert len(result) == 5 * len(times_by_group)
    for season, was_pressure, percentile, n_plays, estimate in result:
        times = times_by_group[season, was_pressure]
        assert n_plays == len(times) and estimate in times
        assert (
            sum(time < estimate for time in times)
            <= n_plays * (percentile + 1) / 100 + 1
        )
        assert (
            sum(time <= estimate for time in times)
            >= n_plays * (percentile - 1) / 100 - 1
        )
