"""End-to-end CLI tests, from argument parsing to output files."""

import json

import pytest

from playframe.cli import main
from playframe.errors import DataQualityError
from playframe.jobs.archive import Archive
from tests.support import (
    assert_same_rows,
    definition,
    connect_duckdb,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(command):
        exit_code = main(command.split())
        return exit_code, json.loads(capsys.readouterr().out)

    return invoke_cli


def test_import_refresh_and_publish_end_to_end(spark, run, messy_dir, tmp_path):
    path_args = f"--data {messy_dir} --archive {tmp_path}"
    assert run(f"import {path_args}") == (
        0,
        {"published": [2022, 2023, 2024, 2025, 2026]},
    )
    assert run(f"refresh {path_args} --pulled-at 2026-03-01T00:00Z")[1]["wrote"]
    assert run(f"refresh {path_args} --pulled-at 2026-03-01T00:00Z") == (
        0,
        {"wrote": False, "published": []},
    )
    with connect_duckdb(messy_dir) as connection:
        snapshot = Archive(spark, str(tmp_path)).snapshot.read().toArrow()
        assert_same_rows(connection, snapshot, definition("charting_refresh"))

    rejection_report = {"published": [], "refused": {"2022": "unsupported"}}
    assert run(
        f"publish participation {path_args} --season 2022 --latest-season 2025"
    ) == (1, rejection_report)
    publish_command = (
        f"publish participation {path_args} --season 2023 --latest-season 2025"
    )
    assert run(f"{publish_command} --dedupe") == (0, {"published": [2023]})
    assert run(f"play-ids --archive {tmp_path} --out {tmp_path}/ids") == (
        0,
        {"rows": len(snapshot)},
    )
    assert run(f"superseded --archive {tmp_path}")[1]["folders"]


def test_rebuild_from_landed_json(spark, run, tmp_path):
    # The input files are synthetic.
    schedule_dir = tmp_path / "schedule"
    week_dir = tmp_path / "charting" / "req_year=2024" / "req_week=3"
    schedule_dir.mkdir()
    week_dir.mkdir(parents=True)
    (schedule_dir / "all.json").write_text(
        '[{"gid": 1, "seas": 2024, "wk": 3, "updated": "9/23/2024 8:00:00"}]'
    )
    (week_dir / "plays.json").write_text(
        '[{"gid": "1", "pid": 7, "year": 2024, "week": 3, "mot": true}]'
    )
    command = f"rebuild --json --data {tmp_path} --archive {tmp_path}/archive --pulled-at 2024-09-24T00:00Z"
    assert run(command) == (0, {"published": [2024]})

    (week_dir / "plays.json").write_text('[{"gid": "1", "pid": 8}, {"gi')
    with pytest.raises(DataQualityError, match="bad_json"):
        run(command)
    published_df = Archive(spark, f"{tmp_path}/archive").charting.read()
    assert collect_sorted_rows(
        published_df, "source_game_id", "source_play_id", "is_motion"
    ) == [(1, 7, True)]


def test_refresh_from_landed_json_and_downstream_jobs(spark, run, empty_dir, tmp_path):
    # The input files are synthetic; the last one is truncated.
    bodies_by_subdir = {
        "schedule": json.dumps(
            [
                {"gid": n, "seas": 2024, "wk": 3, "updated": "9/23/2024 8:00:00"}
                for n in (1, 2)
            ]
        ),
        "charting/req_gid=1": '[{"gid": 1, "pid": 7, "year": 2024}]',
        "charting/req_year=2024/req_week=3": '[{"gid": 2, "pi',
    }
    for subdir, body in bodies_by_subdir.items():
        (tmp_path / subdir).mkdir(parents=True)
        (tmp_path / subdir / "body.json").write_text(body)
    archive_arg = f"--archive {tmp_path}/archive"
    run(f"import --data {empty_dir} {archive_arg}")
    _, report = run(
        f"refresh --json --data {tmp_path} {archive_arg} --pulled-at 2024-09-24T00:00Z"
    )
    assert (
        report["published"],
        report["failed"],
        report["latest_failures"][0]["req_week"],
    ) == ([2024], 1, 3)

    (tmp_path / "landing").mkdir()
    assert not run(f"refresh-landed --landing {tmp_path}/landing {archive_arg}")[1][
        "wrote"
    ]
    assert run(f"compact {archive_arg}") == (0, {"compacted": []})
    expected_report = {"rebuilt": [], "unchanged": [], "refused": {"2023": "no_input"}}
    assert run(
        f"refresh-participation --data {empty_dir} {archive_arg} --latest-season 2023"
    ) == (1, expected_report)


def test_dictionary_ingest_and_query_commands(spark, run, messy_dir, tmp_path):
    assert run(f"dictionary --data {messy_dir} --out {tmp_path}/a") == (0, {"rows": 29})
    assert (
        run(f"ingest schedule --data {messy_dir} --out {tmp_path}/b")[1]["quarantined"]
        > 0
    )
    assert run(f"query input_gates --data {messy_dir} --out {tmp_path}/c") == (
        0,
        {"wrote": True},
    )
    assert spark.read.parquet(f"{tmp_path}/c").count() == 6


@pytest.mark.parametrize(
    "line",
    [
        "publish charting --season 2023 --latest-season 2025",
        "refresh --pulled-at 2026-03-01T00:00",
    ],
)
def test_rejects_unknown_job_type_or_naive_timestamp(run, line):
    with pytest.raises(SystemExit):
        run(f"{line} --data x --archive y")
