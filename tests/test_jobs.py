"""Tests for batch job outputs, incremental writes and idempotency."""

import csv

import pytest

from playframe.errors import DataQualityError
from playframe.jobs import queries
from playframe.jobs.archive import (
    CHARTING_DESCRIPTION,
    PARTICIPATION_DESCRIPTION,
    Archive,
)
from playframe.jobs.charting import (
    import_snapshot,
    publish_charting,
    rebuild_charting,
    refresh_charting,
)
from playframe.jobs.crosswalks import publish_game_ids, read_game_ids
from playframe.jobs.dictionary import publish_dictionary
from playframe.jobs.ingest import ingest_charting, get_quarantine_table
from playframe.jobs.participation import publish_participation, refresh_and_link
from playframe.operators.columns import dataset_description
from playframe.plans.queries import LINK_INPUTS
from playframe.schemas import CHARTING
from playframe.sources import published
from playframe.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    data_dir,
    definition,
    connect_duckdb,
    read_file_contents,
    create_df,
    collect_sorted_rows,
    table,
    utc,
)

EARLY = utc(2025, 1, 1, 9)
CHANGED = utc(2025, 1, 1, 10)
NOW = utc(2025, 1, 2)


@pytest.fixture(scope="module")
def source(spark):
    """Games 1, 2 and 7 are stale, 3 is fresh, 4 has no source rows, 5 is not charted and 6134 was cancelled."""
    schedule_rows = [
        (game_id, 2023, 1, None if game_id == 5 else CHANGED)
        for game_id in (1, 2, 3, 4, 5, 7, 6134)
    ]
    plays = [(1, "a"), (2, "b"), (3, "d"), (3, "e"), (5, "g"), (6134, "i"), (7, "j")]
    return (
        create_df(
            spark,
            "source_game_id long, season int, week int, updated timestamp",
            schedule_rows,
        ),
        table(
            spark,
            "charting_raw",
            [
                {"gid": gid, "read": play, "year": "2023", "week": "1"}
                for gid, play in plays
            ],
        ),
    )


@pytest.fixture
def archive(spark, tmp_path):
    """Game 6 is no longer in the schedule, and game 7 is stored in the wrong season partition."""
    rows = [(2, "b", 2023), (2, "c", 2023), (3, "d", 2023), (4, "f", 2023)]
    rows += [(6, "h", 2022), (7, "j", 2026), (8, "k", None)]
    stored = [
        {
            "source_game_id": game_id,
            "read_thrown": play,
            "season": season,
            "date_pulled": CHANGED if game_id == 3 else EARLY,
        }
        for game_id, play, season in rows
    ]
    seeded_archive = Archive(spark, str(tmp_path))
    import_snapshot(seeded_archive, table(spark, "charting_store", stored))
    assert publish_charting(seeded_archive) == [2022, 2023, 2026]
    return seeded_archive


PUBLISHED_AFTER_REFRESH = [
    ("a", NOW),
    ("b", NOW),
    ("d", CHANGED),
    ("f", EARLY),
    ("h", EARLY),
    ("j", NOW),
]


def collect_plays(df):
    return collect_sorted_rows(df, "read_thrown", "date_pulled")


def test_refresh_replaces_whole_games_and_rewrites_only_affected_seasons(
    archive, source
):
    unaffected_files = archive.charting.read([2022]).inputFiles()
    report = refresh_charting(archive, *source, NOW)

    assert report.wrote and report.published == [2023, 2026]
    assert collect_plays(archive.snapshot.read()) == [
        *PUBLISHED_AFTER_REFRESH,
        ("k", EARLY),
    ]
    for file_format in ("parquet", "csv"):
        assert (
            collect_plays(archive.charting.read(file_format=file_format))
            == PUBLISHED_AFTER_REFRESH
        )
    assert archive.charting.read([2022]).inputFiles() == unaffected_files
    assert dataset_description(archive.charting.read()) == CHARTING_DESCRIPTION


def test_repeated_refresh_writes_nothing(archive, source, tmp_path):
    refresh_charting(archive, *source, NOW)
    files_before = read_file_contents(tmp_path)
    for pulled_at in (NOW, utc(2025, 2, 1)):
        assert not refresh_charting(archive, *source, pulled_at).wrote
    assert read_file_contents(tmp_path) == files_before


def test_late_arriving_game_is_loaded_at_the_same_pull_time(archive, source):
    schedule, raw = source
    refresh_charting(archive, schedule, raw.filter("gid <> 1"), NOW)
    assert refresh_charting(archive, schedule, raw, NOW).changes == {2023: (0, 1)}
    assert collect_plays(archive.charting.read()) == PUBLISHED_AFTER_REFRESH


def test_still_stale_game_is_rewritten_only_if_rows_differ(archive, source):
    schedule, raw = source
    assert refresh_charting(archive, schedule, raw, EARLY).wrote
    assert not refresh_charting(archive, schedule, raw, EARLY).wrote
    assert refresh_charting(
        archive, schedule, raw.replace("a", "z"), EARLY
    ).changes == {2023: (1, 1)}


def test_excluded_games_are_configurable(archive, source):
    refresh_charting(archive, *source, NOW, excluded=[1, 2, 7])
    assert [
        play
        for play, pulled_at in collect_plays(archive.snapshot.read())
        if pulled_at == NOW
    ] == ["i"]


def test_refresh_recovers_from_failed_publish(
    spark, archive, source, tmp_path, monkeypatch
):
    before = collect_plays(archive.charting.read())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(published, "csv_writer", lambda df: 1 / 0)
        refresh_charting(archive, *source, NOW)
    assert collect_plays(archive.charting.read()) == before

    report = refresh_charting(Archive(spark, str(tmp_path)), *source, NOW)
    assert (report.changes, report.published) == ({}, [2023, 2026])
    assert (
        collect_plays(archive.charting.read(file_format="csv"))
        == PUBLISHED_AFTER_REFRESH
    )


def test_rebuild_overwrites_all_rows_without_duplicates(archive, source):
    for _ in range(2):
        rebuild_charting(archive, *source, NOW)
    for df in (
        archive.snapshot.read(),
        archive.charting.read(),
        archive.charting.read(file_format="csv"),
    ):
        assert collect_plays(df) == [(play, NOW) for play in "abdegij"]


def test_sample_refresh_skips_unchanged_season(spark, monkeypatch):
    reports = []
    monkeypatch.setattr(
        queries,
        "refresh_charting",
        lambda *args: reports.append(refresh_charting(*args)),
    )
    queries.charting_refresh(spark, data_dir("sf0.01"))
    assert 2023 in reports[0].published and 2022 not in reports[0].published


def test_refresh_and_link_republishes_charting(spark, archive, source):
    refresh_and_link(
        archive,
        *source,
        table(spark, "participation_raw", []),
        table(spark, "play_by_play", []),
        NOW,
    )
    assert collect_plays(archive.charting.read()) == PUBLISHED_AFTER_REFRESH


def test_link_counts_before_and_after_refresh(spark, messy_dir):
    def build_counts_sql(stage):
        return f"""
            SELECT season, '{stage}' AS stage, count(*) AS n_rows,
                   count(*) FILTER (link_state = 'linked') AS n_linked,
                   count(*) FILTER (link_state = 'unmatched') AS n_unmatched,
                   count(*) FILTER (link_state = 'ambiguous') AS n_ambiguous,
                   count(*) FILTER (key_filled) AS n_key_filled, count(number_of_pass_rushers) AS n_with_rushers
            FROM ({definition("participation_link")}) GROUP BY season"""

    with connect_duckdb(messy_dir) as connection:
        connection.execute(f"CREATE TABLE earlier AS {build_counts_sql('before')}")
        connection.execute(
            f"CREATE TABLE refreshed AS {definition('charting_refresh')}"
        )
        connection.execute("CREATE OR REPLACE VIEW charting_store AS FROM refreshed")
        result = queries.refresh_then_link(spark, messy_dir).toArrow()
        assert_same_rows(
            connection, result, f"FROM earlier UNION ALL {build_counts_sql('after')}"
        )


def test_participation_overwrites_only_target_season_and_only_if_valid(
    spark, messy_dir, tmp_path
):
    archive = Archive(spark, str(tmp_path))
    raw, stored, play_by_play = read_tables(spark, messy_dir, *LINK_INPUTS)
    assert publish_participation(
        archive, raw, stored, play_by_play.limit(0), [2024], 2026
    ) == {2024: "published"}
    unaffected_files = archive.participation.read([2024]).inputFiles()
    assert publish_participation(archive, raw, stored, play_by_play, [2023], 2026) == {
        2023: "published"
    }

    assert archive.participation.read([2024]).inputFiles() == unaffected_files
    assert (
        dataset_description(archive.participation.read([2023]))
        == PARTICIPATION_DESCRIPTION
    )
    with connect_duckdb(messy_dir) as connection:
        expected = f"SELECT * EXCLUDE (season) FROM ({definition('season_participation')}) WHERE season = 2023"
        assert_same_rows(
            connection, archive.participation.read([2023], "csv").toArrow(), expected
        )

    files_before = read_file_contents(tmp_path)
    assert publish_participation(
        archive, raw.repartition(3), stored, play_by_play, [2023], 2026
    ) == {2023: "published"}
    assert publish_participation(
        archive, raw, stored, play_by_play.union(play_by_play), [2023], 2026
    ) == {2023: "not_one_to_one"}
    with pytest.raises(ValueError, match="job type"):
        publish_participation(
            archive, raw, stored, play_by_play, [2023], 2026, job_type="charting"
        )
    assert read_file_contents(tmp_path) == files_before


@pytest.mark.parametrize(
    "old_ids, new_ids, only_on_removal, wrote",
    [
        ([1], [1, 2], False, True),
        ([1], [1, 2], True, False),
        ([1, 2], [1], True, True),
        ([1, 2], [2, 1, 1], False, False),
        ([1], [2, None], False, False),
        ([1], [], False, False),
    ],
)
def test_game_crosswalk_write_conditions(
    spark, tmp_path, old_ids, new_ids, only_on_removal, wrote
):
    (tmp_path / "old.csv").write_text(
        "game_key,source_game_id\n" + "".join(f"old,{n}\n" for n in old_ids)
    )
    schedule = create_df(
        spark,
        "game_key string, source_game_id long, season int",
        [("key", n, 2022) for n in new_ids],
    )
    previous_crosswalk = read_game_ids(spark, f"{tmp_path}/old.csv")
    assert (
        publish_game_ids(
            schedule,
            f"{tmp_path}/new",
            previous_crosswalk,
            only_on_removal,
            single_file=True,
        ).wrote
        == wrote
    )

    lines = [
        line
        for file in tmp_path.glob("new/*.csv")
        for line in file.read_text().splitlines()
    ]
    assert lines == (
        ["game_key,source_game_id", *(f"key,{n}" for n in sorted(new_ids)[::-1])]
        if wrote
        else []
    )


def test_data_dictionary_is_written_in_schema_order(spark, messy_dir, tmp_path):
    inputs = read_tables(
        spark, messy_dir, "charting_store", "field_docs", "field_patches"
    )
    publish_dictionary(*inputs, f"{tmp_path}/out")
    (file,) = tmp_path.glob("out/*.csv")
    assert [
        row["field_name"] for row in csv.DictReader(file.read_text().splitlines())
    ] == CHARTING.names


@pytest.mark.parametrize("names", [["unknown"], ["week", "week"]])
def test_data_dictionary_rejects_invalid_patches(spark, tmp_path, names):
    patches = table(
        spark,
        "field_patches",
        [{"field_name": name, "description": "text"} for name in names],
    )
    charting = table(spark, "charting_store", [])
    field_docs = table(spark, "field_docs", [])
    with pytest.raises(DataQualityError):
        publish_dictionary(charting, field_docs, patches, f"{tmp_path}/out")
    assert not read_file_contents(tmp_path)


def test_invalid_responses_are_quarantined_in_full_and_fail_strict_ingest(
    spark, tmp_path
):
    # The response bodies are synthetic; the second is truncated.
    response_rows = [
        (1, 200, '[{"pid": 1}]'),
        (2, 200, '[{"pid": 2}, {"pi'),
        (3, 500, '[{"pid": 3}]'),
    ] * 2
    responses = table(
        spark,
        "feed_responses",
        [
            {"response_id": n, "endpoint": "charting", "status": status, "body": body}
            for n, status, body in response_rows
        ],
    )
    with pytest.raises(DataQualityError):
        ingest_charting(responses, str(tmp_path), strict=True)
    assert not (tmp_path / "plays").exists()

    assert collect_sorted_rows(
        ingest_charting(responses, str(tmp_path)).read(), "source_play_id"
    ) == [(1,)]
    assert (
        collect_sorted_rows(
            get_quarantine_table(spark, str(tmp_path)).read(),
            "response_id",
            "status",
            "body",
        )
        == response_rows[1:3]
    )
