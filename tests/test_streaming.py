"""Tests for streaming job output across micro-batches and after batch replay."""

import json
import uuid
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playframe.errors import CheckpointError
from playframe.sources.keyed import KeyedTable
from playframe.sources.versioned import VersionedTable
from playframe.streaming.charting import ChartingIngest, GameUpsert
from playframe.streaming.monitors import FeedHealth, RetryBursts, StaleGames
from playframe.streaming.participation import PlayMatch, SnapTotals
from tests.support import arrow_table, collect_sorted_rows, table, utc

START = utc(2024, 9, 1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes landing files, runs a new job instance to completion and returns its result."""

    def run_job(job_class, checkpoint=None, **tables):
        job = job_class(spark, f"{tmp_path}/landing", f"{tmp_path}/job")
        job.checkpoint = checkpoint or job.checkpoint
        for table_name in job.inputs:
            landing_dir = tmp_path / "landing" / table_name
            landing_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                arrow_table(table_name, tables.get(table_name, [])),
                landing_dir / f"{uuid.uuid4().hex}.parquet",
            )
        job.start(state_partitions=2).awaitTermination()
        return job.result()

    return run_job


@pytest.fixture
def crash_after_next_commit(monkeypatch):
    """Provide a helper that injects a one-time failure after the next table commit, before the micro-batch commits."""
    original_append = VersionedTable.append

    def commit_and_crash(*args):
        monkeypatch.undo()
        original_append(*args)
        raise OSError("on purpose")

    return lambda: monkeypatch.setattr(VersionedTable, "append", commit_and_crash)


def make_response(response_id, offset_seconds, plays=(), status=200):
    """Build a synthetic charting response from (game ID, play ID) pairs."""
    body = json.dumps(
        [{"gid": game_id, "pid": play_id, "year": 2024} for game_id, play_id in plays]
    )
    request = {
        "endpoint": "charting",
        "fetched_at": START + timedelta(seconds=offset_seconds),
    }
    return request | {"response_id": response_id, "status": status, "body": body}


def test_redelivered_responses_are_ingested_and_quarantined_once(
    spark, deliver, tmp_path
):
    valid = make_response(1, 0, [(1, 1), (1, 1)])
    failed = make_response(2, 0, [(1, 2)], status=500)
    deliver(ChartingIngest, feed_responses=[valid, valid, failed])
    plays_df = deliver(
        ChartingIngest,
        feed_responses=[valid, failed, make_response(3, -(10**8), [(2, 3)])],
    )
    assert collect_sorted_rows(plays_df, "response_id", "record_no", "season") == [
        (1, 1, 2024),
        (1, 2, 2024),
        (3, 1, 2024),
    ]
    quarantine_df = ChartingIngest(
        spark, f"{tmp_path}/landing", f"{tmp_path}/job"
    ).quarantine()
    assert collect_sorted_rows(quarantine_df, "response_id", "body") == [
        (2, failed["body"])
    ]


def test_upsert_replaces_game_only_for_newer_fetch(spark, deliver, tmp_path):
    stored_rows = [
        {"source_game_id": 1, "source_play_id": play_id, "date_pulled": pulled_at}
        for play_id, pulled_at in [(1, START), (2, None)]
    ]
    GameUpsert(spark, f"{tmp_path}/landing", f"{tmp_path}/job").begin_with(
        table(spark, "charting_store", stored_rows)
    )

    def upsert_and_get_play_ids(*responses):
        return [
            play_id
            for (play_id,) in collect_sorted_rows(
                deliver(GameUpsert, feed_responses=responses), "source_play_id"
            )
        ]

    assert upsert_and_get_play_ids(
        make_response(1, 0, [(1, 3)]),
        make_response(2, 99),
        make_response(3, 99, [(1, 4)], status=500),
    ) == [1, 2]
    assert upsert_and_get_play_ids(
        make_response(5, 60, [(1, 5), (1, 5)]), make_response(4, 60, [(1, 6)])
    ) == [5, 5]
    assert upsert_and_get_play_ids(
        make_response(9, 30, [(1, 7), (2, 8)]), make_response(5, 60, [(1, 5), (1, 5)])
    ) == [5, 5, 8]


def test_late_attempt_merges_retry_bursts_despite_batch_replay(
    deliver, crash_after_next_commit
):
    bursts_df = deliver(
        RetryBursts,
        feed_responses=[
            make_response(1, 0, status=None),
            make_response(2, 1200),
            make_response(3, 1801),
        ],
    )
    assert bursts_df.count() == 3
    crash_after_next_commit()
    with pytest.raises(StreamingQueryException, match="on purpose"):
        deliver(RetryBursts, feed_responses=[make_response(4, 600, status=429)])
    assert collect_sorted_rows(
        deliver(RetryBursts), "n_attempts", "n_errors", "answered"
    ) == [(1, 0, True), (3, 2, True)]


def test_snap_totals_recover_from_crash_between_table_commits(
    deliver, crash_after_next_commit
):
    def make_play(game_id, play_id, *player_ids):
        return {"season": 2024, "gameid": game_id, "playid": play_id} | {
            f"gsisid_{slot}": player_id for slot, player_id in enumerate(player_ids, 1)
        }

    assert collect_sorted_rows(
        deliver(SnapTotals, participation_raw=[make_play(1, 1, "a", "a", "")])
    ) == [(2024, "a", 1, 1)]
    crash_after_next_commit()
    with pytest.raises(StreamingQueryException, match="on purpose"):
        deliver(
            SnapTotals,
            participation_raw=[
                make_play(1, 1, "b", "a"),
                make_play(1, 10**6, "a"),
                make_play(2, 1, "a"),
            ],
        )
    totals_df = deliver(
        SnapTotals, participation_raw=[make_play(2, 1, "a"), make_play(1, 2, "b")]
    )
    assert collect_sorted_rows(totals_df) == [(2024, "a", 3, 2), (2024, "b", 2, 1)]


def test_late_match_replaces_unmatched_row(deliver):
    initial_df = deliver(
        PlayMatch,
        participation_raw=[{"pid": 1}, {"pid": None}],
        charting_raw=[{"pid": 2}, {"pid": None}],
    )
    assert collect_sorted_rows(initial_df, "pid", "has_charting") == [
        (None, False),
        (1, False),
    ]
    updated_df = deliver(
        PlayMatch, participation_raw=[{"pid": 2}], charting_raw=[{"pid": 1}, {"pid": 1}]
    )
    assert collect_sorted_rows(updated_df, "pid", "has_charting") == [
        (None, False),
        (1, True),
        (1, True),
        (2, True),
    ]


def test_feed_health_recovers_after_restart_and_uses_rocksdb_state_store(
    spark, deliver, crash_after_next_commit, tmp_path
):
    on_time = make_response(1, 0, [(1, 1), (1, 2)]) | {
        "landed_at": START + timedelta(hours=1)
    }
    late = make_response(2, 0) | {"landed_at": START + timedelta(hours=1, seconds=1)}
    deliver(FeedHealth, feed_responses=[on_time, on_time])
    crash_after_next_commit()
    with pytest.raises(StreamingQueryException, match="on purpose"):
        deliver(FeedHealth, feed_responses=[on_time, late])
    daily_health_df = deliver(
        FeedHealth, feed_responses=[late, make_response(3, -1, [(1, 1)], status=500)]
    )
    assert collect_sorted_rows(
        daily_health_df,
        "fetch_day",
        "n_responses",
        "n_failed",
        "n_empty",
        "n_records",
        "n_late",
    ) == [
        (date(2024, 8, 31), 1, 1, 0, 0, 0),
        (date(2024, 9, 1), 2, 0, 1, 2, 1),
    ]
    assert "RocksDB" in (tmp_path / "job/checkpoint/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_staleness_tracks_schedule_updates_and_fetches_across_restarts(deliver):
    def make_schedule_response(response_id, *games):
        body = json.dumps(
            [{"gid": game_id, "updated": updated_at} for game_id, updated_at in games]
        )
        return make_response(response_id, 0) | {"endpoint": "schedule", "body": body}

    def run_and_get_staleness(*responses):
        return collect_sorted_rows(
            deliver(StaleGames, feed_responses=responses),
            "source_game_id",
            "last_pulled",
            "is_stale",
        )

    assert run_and_get_staleness(make_response(1, 0, [(1, 1)])) == []
    initial_schedule = make_schedule_response(
        2, *((game_id, "9/1/2024 0:00:00") for game_id in (1, 2, 6134))
    )
    assert run_and_get_staleness(initial_schedule) == [
        (1, START, False),
        (2, None, True),
    ]
    updated_schedule = make_schedule_response(3, (1, "9/1/2024 0:00:01"), (2, ""))
    assert run_and_get_staleness(updated_schedule, make_response(4, 99)) == [
        (1, START, True),
        (2, None, True),
    ]


@pytest.mark.parametrize("job_class", [RetryBursts, ChartingIngest])
def test_new_checkpoint_raises_instead_of_skipping_batches(
    deliver, tmp_path, job_class
):
    deliver(job_class, feed_responses=[make_response(1, 0, [(1, 1)])])
    with pytest.raises(
        (CheckpointError, StreamingQueryException), match="another checkpoint"
    ):
        deliver(
            job_class,
            checkpoint=f"{tmp_path}/new",
            feed_responses=[make_response(2, 0, [(2, 2)])],
        )


def test_upsert_writes_only_changed_rows_in_one_file_per_partition(spark, tmp_path):
    games_table = KeyedTable(
        VersionedTable(spark, str(tmp_path), "Test rows", "game DIV 1000"), ["game"]
    )
    games_table.upsert(
        spark.range(20_000)
        .selectExpr("nullif(id DIV 2, 5) AS game", "'old' AS value")
        .repartition(8)
    )
    assert [len(sizes) for sizes in games_table.files.file_sizes().values()] == [1] * 11
    initial_files = set(tmp_path.rglob("*.parquet"))
    for game_expr, value in [
        ("7L", "newer"),
        ("7L", "newest"),
        ("bigint(NULL)", "null"),
    ]:
        games_table.upsert(spark.sql(f"SELECT {game_expr} AS game, '{value}' AS value"))
    assert [
        pq.read_metadata(file).num_rows
        for file in set(tmp_path.rglob("*.parquet")) - initial_files
    ] == [1, 1, 1]

    expected = [("newest", 1), ("null", 1), ("old", 19_996)]
    assert collect_sorted_rows(games_table.read().groupBy("value").count()) == expected
    assert (
        games_table.compact(max_writes=2) == ["0"]
        and len(games_table.files.file_sizes()["0"]) == 1
    )
    assert collect_sorted_rows(games_table.read().groupBy("value").count()) == expected


def test_attempts_without_game_id_are_distributed_across_partitions(
    spark, deliver, tmp_path
):
    deliver(
        RetryBursts,
        feed_responses=[
            make_response(i, i * 86_400) | {"req_week": i % 22} for i in range(360)
        ],
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("job/attempts/**/*.parquet")
    ]
    assert sum(row_counts) == 360 and max(row_counts) < 60
