"""Tests for the published datasets as seen by external readers, and for the jobs that refresh them."""

import json

import duckdb
import pyarrow.parquet as pq
import pytest

from playframe.cli import main
from playframe.jobs import queries
from playframe.jobs.archive import CHARTING_DESCRIPTION, Archive
from playframe.jobs.charting import (
    compact_snapshot,
    import_snapshot,
    publish_charting,
    refresh_from_responses,
)
from playframe.jobs.participation import refresh_participation
from playframe.operators.columns import dataset_description
from playframe.sources.files import StoragePath
from playframe.sources.published import replacing
from playframe.sources.responses import write_landing_responses, read_response_log
from tests.support import (
    assert_same_rows,
    data_dir,
    definition,
    connect_duckdb,
    read_file_contents,
    collect_sorted_rows,
    table,
    utc,
)


def make_charting_store(spark, *plays):
    rows = [
        {"source_game_id": game_id, "season": season, "week": week}
        for game_id, season, week in plays
    ]
    return table(spark, "charting_store", rows)


def read_game_ids(directory):
    """Read all data files in a directory with DuckDB and return the sorted game IDs."""
    rows = duckdb.sql(
        f"SELECT source_game_id FROM '{directory}/*.{directory.parent.name}'"
    ).fetchall()
    return sorted(game_id for (game_id,) in rows)


def test_published_path_contains_exactly_the_current_rows(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    for plays in ([(1, 2023, 1), (2, 2026, 1)], [(3, 2023, 1), (4, None, 1)]):
        import_snapshot(archive, make_charting_store(spark, *plays))
        assert publish_charting(archive) == [2023, 2026]
    for file_format in ("parquet", "csv"):
        assert [
            path.name for path in (tmp_path / "charting" / file_format).iterdir()
        ] == ["2023"]
        assert read_game_ids(tmp_path / "charting" / file_format / "2023") == [3]
    assert len(pq.read_table(archive.charting.address(2023))) == 1
    assert (
        dataset_description(spark.read.parquet(archive.charting.address(2023)))
        == CHARTING_DESCRIPTION
    )
    assert len(archive.charting.superseded_folders()) == 4


def test_publish_rerun_recovers_from_failure_between_formats(
    spark, tmp_path, monkeypatch
):
    archive = Archive(spark, str(tmp_path))
    original_move_to = StoragePath.move_to
    import_snapshot(archive, make_charting_store(spark, (1, 2023, 1)))
    publish_charting(archive)
    import_snapshot(archive, make_charting_store(spark, (2, 2023, 1)))

    def move_or_fail_once(source, target):
        if target == archive.charting.address(2023, "csv"):
            monkeypatch.undo()
            raise OSError("on purpose")
        original_move_to(source, target)

    monkeypatch.setattr(StoragePath, "move_to", move_or_fail_once)
    with pytest.raises(OSError, match="on purpose"):
        publish_charting(archive)
    assert read_game_ids(tmp_path / "charting/csv/2023") == [1]
    assert publish_charting(archive) == [2023] and read_game_ids(
        tmp_path / "charting/csv/2023"
    ) == [2]


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError), replacing(
        spark, f"{tmp_path}/mine"
    ) as staging_path:
        spark.range(1).write.csv(staging_path)
    assert list(read_file_contents(tmp_path).values()) == [b"keep"]


def test_crosswalk_from_json_schedule_reruns_over_existing_output(
    spark, tmp_path, capsys
):
    (tmp_path / "schedule").mkdir()
    for game_ids, expected_wrote, expected_ids in [
        ([1], True, [1]),
        ([1], False, [1]),
        ([1, 2], True, [2, 1]),
        ([], None, [2, 1]),
    ]:
        schedule_rows = [
            {"gid": game_id, "seas": 2024, "wk": game_id, "v": "KC", "h": "LV"}
            for game_id in game_ids
        ]
        (tmp_path / "schedule" / "all.json").write_text(json.dumps(schedule_rows))
        main(
            f"game-ids --json --data {tmp_path} --out {tmp_path}/ids --single-file".split()
        )
        assert json.loads(capsys.readouterr().out).get("wrote") == expected_wrote
        (file,) = tmp_path.glob("ids/*.csv")
        assert file.read_text().split() == [
            "game_key,source_game_id",
            *(f"2024_0{n}_KC_LV,{n}" for n in expected_ids),
        ]


def test_compaction_merges_files_and_preserves_data_and_metadata(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    plays_df = make_charting_store(
        spark,
        (1, 2022, 1),
        (2, 2023, 1),
        (2, 2023, 2),
        (2, 2023, None),
        (3, None, 1),
        (3, None, 2),
    )
    import_snapshot(archive, plays_df, by_week=True)
    publish_charting(archive)
    season_2022_files = archive.snapshot.read(["2022"]).inputFiles()
    published_files = read_file_contents(tmp_path / "charting")

    assert compact_snapshot(archive, target_bytes=100) == []
    assert compact_snapshot(archive) == [2023, None]
    assert [len(sizes) for sizes in archive.snapshot.file_sizes().values()] == [1, 1, 1]
    assert collect_sorted_rows(archive.snapshot.read()) == collect_sorted_rows(plays_df)
    assert archive.snapshot.read(["2022"]).inputFiles() == season_2022_files
    assert dataset_description(archive.snapshot.read()) == CHARTING_DESCRIPTION
    assert (
        compact_snapshot(archive) == publish_charting(archive) == []
        and read_file_contents(tmp_path / "charting") == published_files
    )


def test_compaction_preserves_all_sample_rows(spark, messy_dir):
    result = queries.snapshot_compaction(spark, messy_dir).toArrow()
    assert (
        set(result["files_after"].to_pylist()) == {1}
        and max(result["files_before"].to_pylist()) > 1
    )
    with connect_duckdb(messy_dir) as connection:
        assert_same_rows(
            connection,
            result.drop_columns(["files_before", "files_after"]),
            "FROM charting_store",
        )


def test_refresh_from_landing_zone_reads_only_required_files_and_reports_failures(
    spark, tmp_path
):
    # The responses are synthetic. The week 2 file is deliberately corrupted to check that it is not read.
    schedule_rows = [
        {"gid": game_id, "seas": 2024, "wk": 1, "updated": "9/1/2024 0:00:00"}
        for game_id in (1, 2, 3)
    ]
    request_body_pairs = [
        ({"endpoint": "schedule"}, schedule_rows),
        (
            {"req_year": 2024, "req_week": 1},
            [{"gid": 1, "year": 2024}, {"gid": 9, "year": 2024}],
        ),
        ({"req_year": 2024, "req_week": 2}, []),
        ({"req_gid": 2}, [{"gid": 2, "year": 2024}]),
        ({"req_gid": 3}, {"message": "Forbidden"}),
        ({"req_gid": 9}, {"message": "Forbidden"}),
    ]
    defaults = {
        "endpoint": "charting",
        "status": 200,
        "fetched_at": utc(2024, 9, 2, 0, 0, 0, 123456),
    }
    responses = [
        defaults | request | {"response_id": n, "body": json.dumps(body)}
        for n, (request, body) in enumerate(request_body_pairs)
    ]
    write_landing_responses(
        table(spark, "feed_responses", responses * 2), f"{tmp_path}/landing"
    )
    for file in tmp_path.glob("landing/*/*/req_week=2/*.json"):
        file.write_text("not JSON")
    archive = Archive(spark, f"{tmp_path}/archive")
    responses_df = read_response_log(spark, f"{tmp_path}/landing", "json")
    import_snapshot(archive, make_charting_store(spark, (3, 2024, 1)))

    report = refresh_from_responses(archive, responses_df)
    assert collect_sorted_rows(report.failed, "req_gid", "reason") == [
        (3, "not_records")
    ]
    expected = [(1, defaults["fetched_at"]), (2, defaults["fetched_at"]), (3, None)]
    assert (
        collect_sorted_rows(archive.charting.read(), "source_game_id", "date_pulled")
        == expected
    )
    files_before = read_file_contents(tmp_path)
    assert (
        not refresh_from_responses(archive, responses_df).wrote
        and read_file_contents(tmp_path) == files_before
    )


def test_only_seasons_with_changed_links_are_rebuilt(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    seasons = (2023, 2024, 2025)
    raw_df = table(
        spark,
        "participation_raw",
        [{"season": season, "pid": season, "playid": 1} for season in seasons],
    )
    play_by_play_df = table(
        spark,
        "play_by_play",
        [{"season": season, "game_id": "g", "play_id": 1} for season in seasons],
    )

    def refresh(day, *plays):
        game_fields = {"game_key": "g", "date_pulled": utc(2026, 1, day)}
        rows = [
            game_fields | {"source_play_id": pid, "n_pass_rushers": n_rushers}
            for pid, n_rushers in plays
        ]
        import_snapshot(archive, table(spark, "charting_store", rows))
        return list(
            refresh_participation(
                archive, raw_df, play_by_play_df, latest_season=2026
            ).values()
        )

    assert refresh(1, (2023, 4), (2024, 4), (2025, 4)) == [
        "rebuilt",
        "rebuilt",
        "rebuilt",
        "no_input",
    ]
    unchanged_files = archive.participation.read([2023, 2025]).inputFiles()
    corrected_plays = [(2023, 4), (2024, 5), (2025, 5), (2025, 5)]
    assert refresh(2, *corrected_plays) == [
        "unchanged",
        "rebuilt",
        "not_one_to_one",
        "unchanged",
    ]
    assert archive.participation.read([2023, 2025]).inputFiles() == unchanged_files
    assert collect_sorted_rows(
        archive.participation.read([2024], "csv"), "number_of_pass_rushers"
    ) == [(5,)]
    files_before = read_file_contents(tmp_path / "participation")
    assert (
        refresh(3, *corrected_plays) == ["unchanged"] * 4
        and read_file_contents(tmp_path / "participation") == files_before
    )


def test_participation_refresh_after_reissued_charting(spark):
    input_dir = data_dir("sf0.001")
    with connect_duckdb(input_dir) as connection:
        for stage in ("before", "after"):
            connection.execute(
                f"CREATE TABLE links_{stage} AS {definition('participation_link')}"
            )
            connection.execute(
                f"CREATE TABLE built_{stage} AS {definition('season_participation')}"
            )
            connection.execute(
                "CREATE OR REPLACE VIEW charting_raw AS FROM charting_reissue"
            )
            connection.execute(
                f"CREATE TABLE IF NOT EXISTS refreshed AS {definition('charting_refresh')}"
            )
            connection.execute(
                "CREATE OR REPLACE VIEW charting_store AS FROM refreshed"
            )
        expected_sql = """
            WITH differing AS (
                (FROM links_before EXCEPT ALL FROM links_after)
                UNION ALL (FROM links_after EXCEPT ALL FROM links_before)
            ),
            anew AS (FROM built_after SEMI JOIN differing USING (season))
            SELECT season, true AS rebuilt, * EXCLUDE (season) FROM anew
            UNION ALL
            SELECT season, false, * EXCLUDE (season) FROM built_before ANTI JOIN anew USING (season)"""
        assert_same_rows(
            connection,
            queries.participation_refresh(spark, input_dir).toArrow(),
            expected_sql,
        )
