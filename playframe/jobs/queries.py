"""Dry runs of the jobs. Each reads from a data directory, writes to scratch space and returns its result."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.functions.sql import literal
from playframe.jobs.archive import Archive
from playframe.jobs.charting import (
    compact_snapshot,
    import_snapshot,
    publish_charting,
    rebuild_charting,
    refresh_charting,
    refresh_from_responses,
    refresh_snapshot,
)
from playframe.jobs.crosswalks import (
    export_play_ids,
    number_game_ids,
    publish_game_ids,
    read_game_ids,
    write_game_ids,
)
from playframe.jobs.dictionary import publish_dictionary
from playframe.jobs.ingest import ingest_charting, ingest_schedule, report_rejects
from playframe.jobs.participation import (
    REBUILT,
    publish_participation,
    refresh_and_link,
    refresh_participation,
)
from playframe.operators.columns import literal_table, named, with_columns
from playframe.operators.joins import lookup_join
from playframe.plans.feed import latest_schedule
from playframe.plans.queries import (
    LATEST_SEASON,
    LINK_INPUTS,
    PULL_TIME,
    schedule_normalize,
)
from playframe.schemas import PARTICIPATION_PLAY
from playframe.session import run_concurrently
from playframe.sources.csv_files import csv_writer, read_csv
from playframe.sources.published import FORMATS, PublishedSeasons
from playframe.sources.responses import write_landing_responses, read_response_log
from playframe.sources.scratch import materialize, create_scratch_folder
from playframe.sources.tables import read_table, read_tables
from playframe.sources.versioned import NULL_PARTITION

# Deliberately starts before the first supported season and ends after the latest.
_REQUESTED_SEASONS = range(2022, 2028)


def schedule_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each game from the landed schedule responses."""
    responses = read_table(spark, data_dir, "feed_responses")
    return ingest_schedule(responses, create_scratch_folder(spark, "ingest")).read()


def charting_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed plays from all valid charting responses."""
    responses = read_table(spark, data_dir, "feed_responses")
    return ingest_charting(responses, create_scratch_folder(spark, "ingest")).read()


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected responses with their rejection reason and whether a later request succeeded."""
    return report_rejects(
        read_table(spark, data_dir, "feed_responses"),
        create_scratch_folder(spark, "ingest"),
    )


def charting_full_rebuild(
    spark: SparkSession, data_dir: str, pulled_at: datetime = PULL_TIME
) -> DataFrame:
    """Return the snapshot after rebuilding it from the source and publishing every season."""
    archive = Archive(spark, create_scratch_folder(spark, "archive"))
    rebuild_charting(archive, *_load_source_tables(spark, data_dir), pulled_at)
    return archive.snapshot.read()


def charting_refresh(
    spark: SparkSession, data_dir: str, pulled_at: datetime = PULL_TIME
) -> DataFrame:
    """Return the snapshot after replacing its stale games and publishing."""
    archive = _create_published_archive(spark, data_dir)
    refresh_charting(archive, *_load_source_tables(spark, data_dir), pulled_at)
    return archive.snapshot.read()


def charting_refresh_restart(
    spark: SparkSession, data_dir: str, pulled_at: datetime = PULL_TIME
) -> DataFrame:
    """Simulate a refresh interrupted before publishing, rerun it and summarize the published games."""
    archive = _create_published_archive(spark, data_dir)
    schedule, raw = _load_source_tables(spark, data_dir)
    refresh_snapshot(archive, schedule, raw, pulled_at)
    refresh_charting(archive, schedule, raw, pulled_at)
    agg_exprs = named(
        n_rows="count(*)",
        first_pulled="min(date_pulled)",
        last_pulled="max(date_pulled)",
    )
    return archive.charting.read().groupBy("season", "source_game_id").agg(*agg_exprs)


def landed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot after a refresh that reads only the landed responses for stale weeks and games."""
    landing_path = f"{create_scratch_folder(spark, 'landing')}/responses"
    write_landing_responses(read_table(spark, data_dir, "feed_responses"), landing_path)
    archive = _create_published_archive(spark, data_dir)
    refresh_from_responses(archive, read_response_log(spark, landing_path, "json"))
    return archive.snapshot.read()


def snapshot_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a snapshot of weekly files and return it with each season's file count before and after."""
    archive = _create_published_archive(spark, data_dir, by_week=True)
    sizes_before = archive.snapshot.file_sizes()
    compact_snapshot(archive)
    file_counts = literal_table(
        spark,
        {"season": "string", "files_before": "bigint", "files_after": "bigint"},
        [
            (season, len(sizes_before[season]), len(sizes))
            for season, sizes in archive.snapshot.file_sizes().items()
        ],
    )
    file_counts = with_columns(
        file_counts, season=f"int(nullif(season, '{NULL_PARTITION}'))"
    )
    return lookup_join(
        archive.snapshot.read(), file_counts, ["season"], nulls_match=True
    )


def season_republish(
    spark: SparkSession, data_dir: str, pulled_at: datetime = PULL_TIME
) -> DataFrame:
    """Run a refresh and return each published season's row counts: before, removed, added and after."""
    archive = _create_published_archive(spark, data_dir)
    before = materialize(
        archive.charting.read().groupBy("season").agg(*named(n_before="count(*)")),
        "seasons",
    )
    report = refresh_charting(archive, *_load_source_tables(spark, data_dir), pulled_at)
    after = archive.charting.read().groupBy("season").agg(*named(n_after="count(*)"))

    changes = literal_table(
        spark,
        {"season": "int", "n_removed": "bigint", "n_added": "bigint"},
        [(season, *report.changes[season]) for season in report.published],
    )
    outcome = "CASE WHEN n_removed + n_added = 0 THEN 'untouched' WHEN n_after = 0 THEN 'emptied' ELSE 'rewritten' END"
    return with_columns(
        before.join(changes, "season", "full").join(after, "season", "left").fillna(0),
        outcome=outcome,
    )


def refresh_then_link(
    spark: SparkSession, data_dir: str, pulled_at: datetime = PULL_TIME
) -> DataFrame:
    """Count each season's participation links to the official play-by-play before and after a charting refresh."""
    archive = _create_published_archive(spark, data_dir)
    participation, play_by_play = read_tables(
        spark, data_dir, "participation_raw", "play_by_play"
    )
    return refresh_and_link(
        archive,
        *_load_source_tables(spark, data_dir),
        participation,
        play_by_play,
        pulled_at,
    )


def participation_publish(
    spark: SparkSession,
    data_dir: str,
    seasons: range = _REQUESTED_SEASONS,
    latest_season: int = LATEST_SEASON,
) -> DataFrame:
    """Publish participation and return each season's outcome, with row counts read back from its files."""
    archive = Archive(spark, create_scratch_folder(spark, "archive"))
    outcomes = publish_participation(
        archive, *read_tables(spark, data_dir, *LINK_INPUTS), seasons, latest_season
    )
    count_exprs = named(
        parquet_rows="count_if(file_format = 'parquet')",
        csv_rows="count_if(file_format = 'csv')",
        n_no_possession="count_if(file_format = 'csv' AND possession_team = '')",
        n_no_personnel="count_if(file_format = 'csv' AND players_on_play IS NULL)",
    )
    counts_df = (
        _read_published(archive.participation).groupBy("season").agg(*count_exprs)
    )
    outcomes_df = literal_table(
        spark, {"season": "int", "outcome": "string"}, outcomes.items()
    )
    return outcomes_df.join(counts_df, "season", "left").fillna(0)


def participation_refresh(
    spark: SparkSession,
    data_dir: str,
    pulled_at: datetime = PULL_TIME,
    latest_season: int = LATEST_SEASON,
) -> DataFrame:
    """Load reissued charting, rebuild the seasons whose links changed and return the published participation."""
    archive = _create_published_archive(spark, data_dir)
    raw, play_by_play, reissue = read_tables(
        spark, data_dir, "participation_raw", "play_by_play", "charting_reissue"
    )
    refresh_participation(archive, raw, play_by_play, latest_season)
    refresh_charting(archive, schedule_normalize(spark, data_dir), reissue, pulled_at)
    outcomes = refresh_participation(archive, raw, play_by_play, latest_season)
    published_df = _read_published(archive.participation).filter(
        "file_format = 'parquet'"
    )
    is_rebuilt = published_df.season.isin(
        [season for season, outcome in outcomes.items() if outcome == REBUILT]
    )
    return published_df.select(
        "season", is_rebuilt.alias("rebuilt"), *archive.participation.schema.names
    )


def season_addresses(
    spark: SparkSession, data_dir: str, pulled_at: datetime = PULL_TIME
) -> DataFrame:
    """Summarize each season's published paths after an import, two participation runs, a refresh and a rebuild."""
    archive = Archive(spark, create_scratch_folder(spark, "archive"))
    import_snapshot(archive, read_table(spark, data_dir, "charting_store"))
    source_tables = _load_source_tables(spark, data_dir)
    link_inputs = read_tables(spark, data_dir, *LINK_INPUTS)
    publish_seasons = partial(
        publish_participation, archive, *link_inputs, _REQUESTED_SEASONS, LATEST_SEASON
    )
    runs = [
        ("charting", lambda: publish_charting(archive)),
        ("participation", publish_seasons),
        ("participation", publish_seasons),
        ("charting", lambda: refresh_charting(archive, *source_tables, pulled_at)),
        ("charting", lambda: rebuild_charting(archive, *source_tables, pulled_at)),
    ]
    summaries = []
    for run_no, (dataset, job) in enumerate(runs, 1):
        job()
        summary = materialize(_summarize_addresses(archive, dataset), "addresses")
        summaries.append(summary.selectExpr(f"{run_no} AS run_no", "*"))
    return reduce(DataFrame.union, summaries)


def game_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered crosswalk of game keys and source ids, with the results of its publish checks."""
    previous_ids = read_table(spark, data_dir, "published_game_ids")
    path = f"{create_scratch_folder(spark, 'export')}/game_ids"
    report = publish_game_ids(schedule_normalize(spark, data_dir), path, previous_ids)
    return with_columns(
        report.rows,
        is_complete=literal(report.is_complete),
        n_added=f"bigint({report.n_added})",
        n_removed=f"bigint({report.n_removed})",
    )


def lookup_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published crosswalk after each run: one on the schedule table, two on landed schedule responses."""
    folder = create_scratch_folder(spark, "lookups")
    crosswalk_path = f"{folder}/game_ids"
    landing_path = f"{folder}/landing"
    write_game_ids(
        number_game_ids(read_table(spark, data_dir, "published_game_ids")),
        crosswalk_path,
    )
    write_landing_responses(
        read_table(spark, data_dir, "feed_responses").filter("endpoint = 'schedule'"),
        landing_path,
    )
    landed_schedule = latest_schedule(read_response_log(spark, landing_path, "json"))
    dictionary_inputs = read_tables(
        spark, data_dir, "charting_store", "field_docs", "field_patches"
    )

    def publish_lookups(run_no: int, schedule: DataFrame) -> DataFrame:
        report, _ = run_concurrently(
            lambda: publish_game_ids(schedule, crosswalk_path),
            lambda: publish_dictionary(*dictionary_inputs, f"{folder}/dictionary"),
        )
        game_ids = number_game_ids(
            materialize(read_game_ids(spark, crosswalk_path), "game-ids")
        )
        return game_ids.select(
            *named(run_no=literal(run_no), outcome=literal(report.outcome)), "*"
        )

    schedules = schedule_normalize(spark, data_dir), landed_schedule, landed_schedule
    return reduce(
        DataFrame.union,
        [
            publish_lookups(run_no, schedule)
            for run_no, schedule in enumerate(schedules, 1)
        ],
    )


def ordered_play_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of all stored plays, numbered in export order."""
    path = f"{create_scratch_folder(spark, 'export')}/play_ids"
    return export_play_ids(read_table(spark, data_dir, "charting_store"), path)


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, source field and description of every charting column."""
    inputs = read_tables(
        spark, data_dir, "charting_store", "field_docs", "field_patches"
    )
    return publish_dictionary(
        *inputs, f"{create_scratch_folder(spark, 'export')}/dictionary"
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw participation plays to CSV, partitioned by season, and read them back."""
    plays = read_table(spark, data_dir, "participation_raw").selectExpr(
        *PARTICIPATION_PLAY.names, "season AS part"
    )
    path = f"{create_scratch_folder(spark, 'export')}/plays"
    csv_writer(plays).partitionBy("part").save(path)
    return read_csv(spark, path, PARTICIPATION_PLAY, line_end="\n").drop("part")


def _load_source_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return schedule_normalize(spark, data_dir), read_table(
        spark, data_dir, "charting_raw"
    )


def _create_published_archive(
    spark: SparkSession, data_dir: str, by_week: bool = False
) -> Archive:
    archive = Archive(spark, create_scratch_folder(spark, "archive"))
    import_snapshot(archive, read_table(spark, data_dir, "charting_store"), by_week)
    publish_charting(archive)
    return archive


def _read_published(published: PublishedSeasons) -> DataFrame:
    """Read all published files, tagging each row with its source ``season``, ``file_format`` and ``address``."""

    def read_tagged(seasons: list[int], season: int, file_format: str) -> DataFrame:
        tags = {
            "season": season,
            "file_format": file_format,
            "address": published.address(season, file_format),
        }
        return published.read(seasons, file_format).withColumns(
            {name: F.lit(value) for name, value in tags.items()}
        )

    dfs = [
        read_tagged([season], season, fmt)
        for fmt in FORMATS
        for season in published.seasons(fmt)
    ]
    return reduce(DataFrame.union, dfs, read_tagged([], 0, "parquet"))


def _summarize_addresses(archive: Archive, dataset: str) -> DataFrame:
    df = _read_published(getattr(archive, dataset))
    df = with_columns(
        df,
        dataset=literal(dataset),
        address=f"substr(address, {len(archive.root) + 2})",
    )
    last_pulled = (
        "max(date_pulled)" if "date_pulled" in df.columns else "timestamp(NULL)"
    )
    return df.groupBy("dataset", "season", "file_format", "address").agg(
        *named(
            n_rows="count(*)",
            n_games="count(DISTINCT game_key)",
            last_pulled=last_pulled,
        )
    )
