"""Tests for the physical plan properties that keep the jobs fast on large, skewed data."""

import re

import pytest

from playframe.analytics import queries as analytics
from playframe.jobs.ingest import read_pull_responses
from playframe.operators.groups import repeat_rows
from playframe.operators.joins import lookup_join
from playframe.plans import feed
from playframe.plans import queries as plans
from playframe.plans.requests import filter_responses_for_games
from playframe.quality import repairs
from playframe.sources.tables import read_table
from tests.support import data_dir, create_df, collect_sorted_rows, table, utc


def executed_plan(df) -> str:
    """Run the query and return its final adaptive physical plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def like_a_large_table(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "100000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.mark.parametrize(
    "query",
    [
        plans.schedule_normalize,
        plans.charting_normalize,
        plans.participation_decode,
        plans.player_slots,
    ],
)
def test_conversions_avoid_shuffles_and_python_udfs(spark, query):
    assert not re.search(
        "Exchange|Python", executed_plan(query(spark, data_dir("sf0.1")))
    )


def test_personnel_scans_slot_columns_once_without_forcing_broadcast(spark, messy_dir):
    plan = executed_plan(plans.play_personnel(spark, messy_dir))
    assert len(re.findall("ReadSchema.*gsisid_1:", plan)) == 1
    assert not re.search("Broadcast|SinglePartition|Python|tmjers|play_desc", plan)


def test_lineups_prune_unused_player_columns(spark, messy_dir):
    assert "items_" not in executed_plan(analytics.top_lineups(spark, messy_dir))


def test_duplicate_plays_are_dropped_before_the_shuffle(spark, messy_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        executed_plan(plans.charting_dedupe(spark, messy_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [analytics.team_rolling_form, analytics.possession_drives, analytics.substitutions],
)
def test_no_window_sorts_all_rows_of_a_team_or_game(spark, messy_dir, query):
    windows = re.findall(r"\bWindow .*", executed_plan(query(spark, messy_dir)))
    assert windows and all("_block" in window for window in windows)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_with_aggregated_table_splits_skewed_partitions(
    spark, settings, how
):
    settings(
        {
            "spark.sql.shuffle.partitions": "50",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "xxhash64(id) AS value"
    )
    lookup_df = spark.range(30_000).selectExpr("id DIV 2 AS key").groupBy("key").count()
    assert "skew=true" in executed_plan(lookup_join(skewed_df, lookup_df, ["key"], how))


def test_refresh_prunes_other_weeks_but_keeps_stale_game_partitions(spark, tmp_path):
    for partition_dir in (
        "req_year=2024/req_week=1",
        "req_year=2024/req_week=2",
        "req_gid=7",
        "req_gid=8",
        "../schedule",
    ):
        (tmp_path / "charting" / partition_dir).mkdir(parents=True)
        (tmp_path / "charting" / partition_dir / "body.json").write_text("[]")
    stale_games_df = create_df(
        spark, "source_game_id long, season int, week int", [(7, 2024, 2)]
    )
    filtered_df = filter_responses_for_games(
        read_pull_responses(spark, str(tmp_path), utc(2024, 9, 1)), stale_games_df
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*req_year#\d+ = 2024[^]]*req_week#\d+ = 2",
        executed_plan(filtered_df),
    )
    assert collect_sorted_rows(filtered_df, "req_gid", "req_week") == [
        (None, 2),
        (7, None),
    ]


def test_only_duplicate_response_bodies_are_shuffled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    responses_df = read_table(spark, data_dir("sf0.01"), "feed_responses")
    plan = executed_plan(feed.deduplicate_responses_by_id(responses_df))
    assert re.findall("LeftAnti|LeftSemi|Exchange hash", plan) == [
        "LeftAnti",
        "Exchange hash",
        "LeftSemi",
    ]


def test_repeat_rows_distributes_a_hot_row_across_tasks(spark):
    counts_df = spark.range(1001).selectExpr(
        "id", "if(id = 0, 2000000L, 4000L) AS times"
    )
    repeated_df = repeat_rows(counts_df, "times").selectExpr(
        "id = 0 AS is_hot", "spark_partition_id() AS task"
    )
    task_sizes = collect_sorted_rows(repeated_df.groupBy("is_hot", "task").count())
    hot_sizes = [size for is_hot, _, size in task_sizes if is_hot]
    assert (
        sum(size for *_, size in task_sizes) == 6_000_000
        and sum(hot_sizes) == 2_000_000
        and max(hot_sizes) < 600_000
    )


def test_skewed_game_with_null_play_ids_is_not_sorted_in_one_window(spark, monkeypatch):
    window_row_counts = []
    original_accumulate = repairs.accumulate

    def accumulate_spy(df, *args, **kwargs):
        if "place" in df.columns:
            window_row_counts.append(df.count())
        return original_accumulate(df, *args, **kwargs)

    monkeypatch.setattr(repairs, "accumulate", accumulate_spy)
    charting_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS game_key",
        "id AS source_play_id",
        "if(id % 3 = 0, NULL, id) AS play_id",
    )
    play_by_play_df = table(
        spark, "play_by_play", [{"game_id": "hot", "play_id": 5, "play_type": "run"}]
    )
    assert (
        collect_sorted_rows(
            repairs.recover_play_ids(charting_df, play_by_play_df),
            "n_candidates",
            "play_id",
        )
        == [(1, 5)] * 3000
    )
    assert window_row_counts == [3]
