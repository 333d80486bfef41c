"""Tests for shuffle, sort and storage costs, and that optimizations do not change results."""

import csv
import gzip
import re
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from playframe.analytics.lineups import find_substitutions
from playframe.functions import text
from playframe.jobs.archive import Archive
from playframe.jobs.charting import compact_snapshot, import_snapshot
from playframe.jobs.participation import refresh_participation
from playframe.operators import stretches
from playframe.plans import queries as plans
from playframe.plans.linking import aggregate_links, with_slot_arrays
from playframe.plans.personnel import with_personnel
from playframe.plans.players import (
    serialize_slot_arrays,
    slot_arrays,
    deserialize_slot_arrays,
)
from playframe.schemas import PARTICIPATION
from playframe.streaming.participation import SnapTotals
from playframe.streaming.replay import replay
from tests.support import (
    assert_same_rows,
    definition,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
    table,
    write_tables,
)
from tests.test_functions import evaluate
from tests.test_scaling import executed_plan


def test_player_sort_excludes_names(spark):
    slots = [
        ("a", "Al", "WR", "KC"),
        ("b", "Bo", None, "KC"),
        ("c", "Cy", "QB", None),
        ("d", None, "C", "KC"),
    ]
    attributes = "gsisid", "items_name", "items_position", "tmabbr"
    play = {
        f"{name}_{n}": value
        for n, slot in enumerate(slots, 1)
        for name, value in zip(attributes, slot)
    }
    plays = slot_arrays(table(spark, "participation_raw", [play]).repartition(2), [])
    result = with_personnel(plays.selectExpr("*", "'KC' AS possession_team"), [])
    assert collect_sorted_rows(
        result, "players_on_play", "offense_names", "n_offense"
    ) == [("d;c;a;b", "NA;NA;Al;Bo", 3)]
    (sort_expr,) = re.findall(r"sort_array\(.* AS everyone", executed_plan(result))
    assert "player_names" not in sort_expr


def test_compaction_uses_one_task_per_season(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    weeks = [
        {"season": season, "week": week}
        for season in (2023, 2024, None)
        for week in (1, 2)
    ]
    plays = table(spark, "charting_store", weeks)
    import_snapshot(archive, plays, by_week=True)
    compact_snapshot(archive)
    # A file is named after the task that wrote it.
    assert len({Path(file).name for file in archive.snapshot.read().inputFiles()}) == 3
    assert collect_sorted_rows(archive.snapshot.read()) == collect_sorted_rows(plays)


def test_publish_uses_concurrent_writers_instead_of_sorting(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []

    def spy_on(write):
        def wrapper(*args, **kwargs):
            writer_limits.append(int(spark.conf.get(conf_key)))
            write(*args, **kwargs)

        return wrapper

    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    dataset = Archive(spark, str(tmp_path)).charting
    plays = table(
        spark,
        "charting_store",
        [{"season": 2000 + n % 18, "week": n} for n in range(54)],
    ).coalesce(1)
    assert dataset.publish(plays) == list(range(2000, 2018))
    assert writer_limits == [16, 16] and spark.conf.get(conf_key) == "0"
    assert (
        collect_sorted_rows(dataset.read())
        == collect_sorted_rows(dataset.read(file_format="csv"))
        == collect_sorted_rows(plays)
    )


def test_snap_totals_store_play_rows_without_per_player_state(spark, tmp_path):
    lineup = {"season": 2024, "gameid": 1} | {
        f"gsisid_{n}": f"p;{n:02}" for n in range(1, 23)
    }
    plays = [lineup | {"playid": 1}] * 5 + [
        lineup | {"playid": 1, "gsisid_23": "x\ty"},
        lineup | {"playid": 2},
    ]
    job = SnapTotals(spark, f"{tmp_path}/landing", f"{tmp_path}/job")
    totals = replay(job, write_tables(tmp_path / "data", participation_raw=plays))
    assert collect_sorted_rows(totals) == [
        (2024, f"p;{n:02}", 2, 1) for n in range(1, 23)
    ] + [(2024, "x y", 1, 1)]
    assert not (tmp_path / "job/checkpoint/state").exists()
    assert job.plays.compact() == ["0"] and collect_sorted_rows(
        job.plays.read(), "playid"
    ) == [(1,), (1,), (2,)]


@pytest.mark.parametrize(("copies", "n_shuffles"), [(16, 0), (17, 1)])
def test_participation_output_is_shuffled_only_for_high_fanout(
    spark, tmp_path, copies, n_shuffles
):
    raw = [{"season": 2024, "pid": pid, "playid": pid} for pid in (1, 2, 2, 3)]
    stored = [{"source_play_id": pid} for pid in [1, 2, 2] + [3] * copies]
    result = plans.participation_build(
        spark, write_tables(tmp_path, participation_raw=raw, charting_store=stored)
    )
    assert collect_sorted_rows(result.groupBy("play_id").count()) == [
        (1, 1),
        (2, 4),
        (3, copies),
    ]
    assert (
        len(
            re.findall(
                "Exchange hashpartitioning.*offense_names", executed_plan(result)
            )
        )
        == n_shuffles
    )


def test_adjacent_plays_are_colocated_and_join_only_matching_links(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    join_keys = [(1, n, n) for n in range(40)] + [
        (1, 0, 1),
        (None, None, 1),
        (None, None, 2),
        (None, 1, None),
    ]
    slots = {"gsisid_1": "a\tb", "gsisid_2": "\n", "gsisid_24": ""}
    plays = [
        slots | {"season": 2024, "gameid": game_id, "pid": pid, "playid": play_id}
        for game_id, pid, play_id in join_keys
    ]
    raw = table(spark, "participation_raw", plays)
    links = raw.selectExpr(
        "season", "gameid", "pid", "playid AS play_id", "array(pid, playid) AS link"
    )
    joined = (
        with_slot_arrays(links, raw, [])
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert len(joined) == len(join_keys) and all(
        row.link == [row.pid, row.play_id] for row in joined
    )
    assert all(row.player_ids == ["a b", "", *[None] * 21, ""] for row in joined)
    assert len({row.task for row in joined if row.gameid == 1}) == 1


def test_lineups_are_sorted_once_and_only_after_the_shuffle(spark):
    plays = [
        (2024, 1, "KC", play_id, [player_id])
        for play_id, player_id in [(1, "a"), (2, "b"), (10**6, "c"), (10**7, "a")]
    ]
    lineups = create_df(
        spark,
        "season int, gameid long, team string, playid long, player_ids array<string>",
        plays,
    )
    substitutions = find_substitutions(lineups)
    expected = [(2, 1, "a"), (10**6, 2, "b"), (10**7, 10**6, "c")]
    assert (
        collect_sorted_rows(substitutions, "playid", "previous_playid", "players_out")
        == expected
    )
    assert re.findall(
        r"\bSort \[|Exchange hash|coalesced", executed_plan(substitutions)
    ) == ["Sort [", "Exchange hash"]


def test_fast_path_matches_exactly_the_clean_strings(spark):
    fragments = ["SL", "LS ", " é"]
    values = [
        "".join(chars) for n in range(5) for chars in product("aSLé- \n\xa0", repeat=n)
    ]
    values.append("S " * 50_000 + "a")
    expected = [
        " ".join(value.split()) == value
        and not any(fragment in value for fragment in fragments)
        for value in values
    ]
    assert evaluate(spark, text._is_clean("value", fragments), values) == expected


def test_refreshed_participation_is_compressed_and_readable_without_spark(
    spark, tmp_path
):
    lineup = {
        f"{name}_{n}": f"{name} {n}"
        for name in ("gsisid", "items_name", "tmabbr")
        for n in range(1, 23)
    }
    raw = table(
        spark,
        "participation_raw",
        [lineup | {"season": 2023, "pid": n, "playid": n} for n in range(100)],
    )
    play_by_play = table(
        spark,
        "play_by_play",
        [dict(season=2023, game_id="g", play_id=n, posteam="KC") for n in range(100)],
    )
    archive = Archive(spark, str(tmp_path))
    import_snapshot(
        archive,
        table(spark, "charting_store", [{"source_play_id": 1, "game_key": "g"}]),
    )
    assert refresh_participation(archive, raw, play_by_play, latest_season=2023) == {
        2023: "rebuilt"
    }

    (csv_file,), (parquet_file,) = (
        tmp_path.glob(f"participation/{file_format}/2023/part-*")
        for file_format in ("csv", "parquet")
    )
    decompressed = gzip.decompress(csv_file.read_bytes())
    assert (
        csv_file.name.endswith(".csv.gz")
        and csv_file.stat().st_size < len(decompressed) / 10
    )
    header, *rows = csv.reader(decompressed.decode().splitlines())
    assert header == PARTICIPATION.names and len(rows) == 100
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "ZSTD"
    assert collect_sorted_rows(
        archive.participation.read(file_format="csv")
    ) == collect_sorted_rows(pq.read_table(parquet_file))


def test_links_are_deduplicated_without_shuffling_on_play_id(spark):
    raw = table(
        spark,
        "participation_raw",
        [{"season": 2024, "pid": n, "playid": n} for n in (1, 2, 2, 2, 3)],
    )
    stored = table(
        spark,
        "charting_store",
        [{"source_play_id": n, "game_key": "g"} for n in (1, 2, 2)],
    )
    play_by_play = table(
        spark,
        "play_by_play",
        [{"season": 2024, "game_id": "g", "play_id": n} for n in (1, 2)],
    )
    links = aggregate_links(
        raw,
        stored,
        play_by_play.withColumn("play_id", play_by_play.play_id.cast("int")),
    )
    assert not re.search(r"Exchange hashpartitioning.*play_id", executed_plan(links))
    expected = [
        (1, "linked", 1, 1, 1),
        (2, "ambiguous", 2, 6, 6),
        (3, "unmatched", 1, 1, None),
    ]
    assert (
        collect_sorted_rows(
            links, "pid", "link_state", "n_stored", "n_copies", "n_link_rows"
        )
        == expected
    )


@pytest.mark.parametrize("limit", [0, 2])
@pytest.mark.parametrize("name", ["participation_link", "participation_build"])
def test_skewed_buckets_do_not_change_results(
    spark, messy_dir, monkeypatch, name, limit
):
    monkeypatch.setattr(stretches, "_ROWS_PER_STRETCH", limit)
    with connect_duckdb(messy_dir) as connection:
        assert_same_rows(
            connection,
            getattr(plans, name)(spark, messy_dir).toArrow(),
            definition(name),
        )


def test_skewed_bucket_is_not_shuffled_to_one_partition(spark):
    def with_partition_id(left, right):
        return left.selectExpr(
            "*", "_stretch AS stretch", "spark_partition_id() AS task"
        )

    df = spark.range(0, 40_000, 1, 8).selectExpr("if(id % 100 = 0, 1L, 2L) AS _stretch")
    partition_counts = (
        stretches.combine_by_bucket(df, df, with_partition_id, with_partition_id)
        .groupBy("stretch", "task")
        .count()
    )
    assert collect_sorted_rows(partition_counts, "stretch", "count") == [
        (1, 400),
        *[(2, 4950)] * 8,
    ]


def test_slot_serialization_groups_fields_by_player_and_round_trips(spark):
    player = {
        "gsisid_1": "a",
        "items_name_1": "Al",
        "items_position_1": "",
        "items_uniformnumber_1": -7,
    }
    arrays = slot_arrays(
        table(
            spark, "participation_raw", [player | {"gsisid_2": "b", "tmabbr_24": ""}]
        ),
        [],
    )
    serialized = serialize_slot_arrays(arrays)
    assert serialized.first()[0].startswith("a\tAl\t\t-7\t\n\tb\t")
    assert deserialize_slot_arrays(serialized).collect() == arrays.collect()
