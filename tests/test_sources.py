"""Tests for the data source readers and writers."""

import csv
import json
from types import SimpleNamespace

import pytest

from playframe.errors import ConcurrentWriteError, SchemaError
from playframe.operators.columns import dataset_description
from playframe.plans.feed import get_rejected_responses, charting_plays
from playframe.schemas import GAME_IDS
from playframe.sources.csv_files import csv_writer, read_csv, write_ordered_csv
from playframe.sources.responses import read_response_files, read_response_log
from playframe.sources.scratch import CHECKPOINT_SETTING, create_scratch_folder
from playframe.sources.tables import read_table
from playframe.sources.versioned import VersionedTable
from tests.support import read_file_contents, create_df, collect_sorted_rows, utc


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        "NA",
        "null",
        " a ",
        "\t",
        "a\r\nb",
        "\r",
        "\n",
        "a,b",
        '"',
        '""',
        '\\"',
        "\\",
    ]
    texts += ["#x", "é😀", "text", "\ufeffx", "a\x00b", "long " * 300_000]
    numbers = [0.1 + 0.2, 1e-300, float("inf"), -0.0, None]
    rows = [
        (text, 2**63 - 1 - n, numbers[n % 5], utc(2024, 1, 1, 0, 0, 0, n), text)
        for n, text in enumerate(texts)
    ]
    source_df = create_df(
        spark, "text string, id long, number double, time timestamp, last string", rows
    )
    csv_writer(source_df).save(f"{tmp_path}/out")
    assert collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/out", source_df.schema, line_end="\n")
    ) == collect_sorted_rows(source_df)


def test_read_csv_parses_external_files_and_validates_header(spark, tmp_path):
    (tmp_path / "sheet.csv").write_bytes(b'row,text\r\n1,"a ""b""\nc"\r\n2,\r\n')
    assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == [
        (1, 'a "b"\nc'),
        (2, None),
    ]
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), GAME_IDS).collect()


@pytest.mark.parametrize("single_file", [False, True])
def test_write_ordered_csv_sorts_rows_across_files(
    spark, settings, tmp_path, single_file
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_ordered_csv(
        spark.range(500).repartition(5),
        f"{tmp_path}/out",
        "id",
        single_file=single_file,
    )
    files = sorted((tmp_path / "out").glob("*.csv"))
    assert (len(files) == 1) == single_file
    assert [
        int(row["id"])
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ] == [*range(500)]


def test_read_table_raises_on_missing_column(spark, tmp_path):
    spark.range(1).selectExpr("id AS gid").write.parquet(
        f"{tmp_path}/schedule_raw.parquet"
    )
    with pytest.raises(SchemaError, match="seas"):
        read_table(spark, str(tmp_path), "schedule_raw")


@pytest.fixture
def versioned(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "Test rows", "season")
    table.replace(
        create_df(
            spark,
            "season int, value string",
            [(1, "a"), (2, "b"), (3, ""), (None, "d")],
        )
    )
    return table


def test_partition_overwrite_preserves_other_partitions_and_old_files(
    spark, tmp_path, versioned
):
    files_before = read_file_contents(tmp_path)
    previous_version_df = versioned.read()
    versioned.replace(
        create_df(spark, "season int, value string", [(1, "new")]), ["1", "2"]
    )

    expected = [(None, "d"), (1, "new"), (3, "")]
    assert collect_sorted_rows(versioned.read()) == expected
    assert previous_version_df.count() == 4
    assert files_before.items() <= read_file_contents(tmp_path).items()
    superseded_partitions = [
        folder.rpartition("/")[2] for folder in versioned.superseded_folders()
    ]
    assert superseded_partitions == ["part=1", "part=2"]


def test_failed_write_leaves_table_unchanged(spark, versioned):
    rows_before = collect_sorted_rows(versioned.read())
    failing_df = spark.range(9).selectExpr(
        "1 AS season", "if(id < 8, 'x', raise_error('on purpose')) AS value"
    )
    with pytest.raises(Exception, match="on purpose"):
        versioned.replace(failing_df)
    with pytest.raises(ValueError, match="not being replaced"):
        versioned.replace(
            create_df(spark, "season int, value string", [(2, "stray")]), ["1"]
        )
    assert collect_sorted_rows(versioned.read()) == rows_before


def test_write_from_stale_version_raises_concurrent_write_error(versioned, monkeypatch):
    stale_version = versioned.current()
    versioned.replace(versioned.read())
    monkeypatch.setattr(VersionedTable, "current", lambda self: stale_version)
    with pytest.raises(ConcurrentWriteError):
        versioned.replace(versioned.read())


def test_description_is_stored_in_parquet_metadata(spark, versioned):
    assert (
        dataset_description(spark.read.parquet(versioned.read().inputFiles()[0]))
        == "Test rows"
    )
    assert dataset_description(versioned.read()) == "Test rows"


def test_read_response_files_from_partitioned_directory(spark, tmp_path):
    week_dir = tmp_path / "req_year=2024" / "req_week=3"
    week_dir.mkdir(parents=True)
    # Both response bodies are synthetic.
    (week_dir / "good.json").write_text(
        '[{"pid": 1, "read": "é"},\n {"pid": "2"}]', "utf-8"
    )
    (week_dir / "bad.json").write_text('{"message": "no"}')
    responses_df = read_response_files(
        spark, str(tmp_path), "charting", utc(2024, 9, 1)
    )
    plays = collect_sorted_rows(
        charting_plays(responses_df), "source_play_id", "read_thrown", "date_pulled"
    )
    assert plays == [(1, "é", utc(2024, 9, 1)), (2, None, utc(2024, 9, 1))]
    rejected_rows = collect_sorted_rows(
        get_rejected_responses(responses_df),
        "req_gid",
        "req_year",
        "req_week",
        "reason",
    )
    assert rejected_rows == [(None, 2024, 3, "not_records")]


def test_read_response_log_from_json_lines(spark, tmp_path):
    record = {
        "response_id": 1,
        "endpoint": "charting",
        "fetched_at": "2024-09-01T00:00:00Z",
    }
    (tmp_path / "log.json").write_text(
        json.dumps(record | {"status": 200, "body": "[{}]"})
    )
    plays_df = charting_plays(read_response_log(spark, str(tmp_path), "json"))
    assert collect_sorted_rows(plays_df, "response_id", "record_no", "date_pulled") == [
        (1, 1, utc(2024, 9, 1))
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "test"
        )
