"""Command-line interface. Each command prints a single-line JSON summary of its result."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from playframe.catalog import discover_queries
from playframe.codes import CANCELLED_GAMES
from playframe.jobs.archive import Archive
from playframe.jobs.charting import (
    TARGET_FILE_BYTES,
    compact_snapshot,
    import_snapshot,
    publish_charting,
    rebuild_charting,
    refresh_charting,
    refresh_from_responses,
)
from playframe.jobs.crosswalks import export_play_ids, publish_game_ids, read_game_ids
from playframe.jobs.dictionary import publish_dictionary
from playframe.jobs.ingest import (
    decode_pull,
    ingest_charting,
    ingest_schedule,
    read_pull_responses,
    get_quarantine_table,
)
from playframe.jobs.participation import (
    JOB_TYPE,
    PUBLISHED,
    REBUILT,
    UNCHANGED,
    publish_participation,
    refresh_participation,
)
from playframe.plans.charting import get_latest_plays
from playframe.plans.feed import REQUEST_KEYS, latest_schedule
from playframe.plans.queries import schedule_normalize
from playframe.session import get_session
from playframe.sources.csv_files import csv_writer
from playframe.sources.responses import read_response_files, read_response_log
from playframe.sources.tables import read_table, read_tables
from playframe.streaming.charting import ChartingIngest, GameUpsert
from playframe.streaming.monitors import FeedHealth, RetryBursts, StaleGames
from playframe.streaming.participation import PlayMatch, SnapTotals

Arguments = argparse.Namespace

_MAX_FAILURES_SHOWN = 20

INGESTS = {"charting": ingest_charting, "schedule": ingest_schedule}
STREAMS = {
    "charting-ingest": ChartingIngest,
    "game-upsert": GameUpsert,
    "stale-games": StaleGames,
    "feed-health": FeedHealth,
    "retry-bursts": RetryBursts,
    "snap-totals": SnapTotals,
    "play-match": PlayMatch,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if a failed check blocked publishing."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    report = args.run(SparkSession.getActiveSession() or get_session(), args)
    print(json.dumps(report))
    return int("refused" in report)


def _ingest(spark: SparkSession, args: Arguments) -> dict:
    """Load landed responses into a typed table and quarantine the bad ones."""
    table = INGESTS[args.endpoint](
        read_table(spark, args.data, "feed_responses"), args.out, args.strict
    )
    return {
        "rows": table.read().count(),
        "quarantined": get_quarantine_table(spark, args.out).read().count(),
    }


def _import(spark: SparkSession, args: Arguments) -> dict:
    """Start an archive from the charting_store table and publish it."""
    archive = Archive(spark, args.archive)
    import_snapshot(archive, read_table(spark, args.data, "charting_store"))
    return {"published": publish_charting(archive)}


def _rebuild(spark: SparkSession, args: Arguments) -> dict:
    """Rebuild all charting from the source and publish every season."""
    inputs = (
        decode_pull(read_pull_responses(spark, args.data, args.pulled_at))
        if args.json
        else _load_source_tables(spark, args)
    )
    return {
        "published": rebuild_charting(
            Archive(spark, args.archive), *inputs, args.pulled_at
        )
    }


def _refresh(spark: SparkSession, args: Arguments) -> dict:
    """Reload the stale games and republish the seasons that they touch."""
    if args.json:
        return _run_refresh(read_pull_responses(spark, args.data, args.pulled_at), args)
    report = refresh_charting(
        Archive(spark, args.archive),
        *_load_source_tables(spark, args),
        args.pulled_at,
        args.exclude,
    )
    return {"wrote": report.wrote, "published": report.published}


def _refresh_landed(spark: SparkSession, args: Arguments) -> dict:
    """Refresh from the landed log of responses, reading only the stale weeks and games."""
    return _run_refresh(read_response_log(spark, args.landing, "json"), args)


def _run_refresh(responses_df: DataFrame, args: Arguments) -> dict:
    report = refresh_from_responses(
        Archive(responses_df.sparkSession, args.archive), responses_df, args.exclude
    )
    latest_failures_df = report.failed.orderBy(
        "fetched_at", "response_id", ascending=False
    ).select(*REQUEST_KEYS, "reason")
    return {
        "wrote": report.wrote,
        "published": report.published,
        "failed": report.failed.count(),
        "latest_failures": [
            row.asDict() for row in latest_failures_df.take(_MAX_FAILURES_SHOWN)
        ],
    }


def _compact(spark: SparkSession, args: Arguments) -> dict:
    """Merge the small files of each season of the snapshot."""
    return {
        "compacted": compact_snapshot(Archive(spark, args.archive), args.target_bytes)
    }


def _publish(spark: SparkSession, args: Arguments) -> dict:
    """Build seasons of participation against the archive's snapshot and publish them."""
    archive = Archive(spark, args.archive)
    raw_df = (
        spark.read.parquet(args.delivery)
        if args.delivery
        else read_table(spark, args.data, "participation_raw")
    )
    play_by_play_df = read_table(spark, args.data, "play_by_play")
    snapshot_df = (
        get_latest_plays(archive.snapshot.read())
        if args.dedupe
        else archive.snapshot.read()
    )
    outcomes = publish_participation(
        archive,
        raw_df,
        snapshot_df,
        play_by_play_df,
        args.season,
        args.latest_season,
        args.type,
    )
    return _build_season_report(outcomes, PUBLISHED)


def _refresh_participation(spark: SparkSession, args: Arguments) -> dict:
    """Rebuild and republish the participation seasons whose links to the snapshot have changed."""
    inputs = read_tables(spark, args.data, "participation_raw", "play_by_play")
    outcomes = refresh_participation(
        Archive(spark, args.archive), *inputs, args.latest_season
    )
    return _build_season_report(outcomes, REBUILT, UNCHANGED)


def _build_season_report(outcomes: dict[int, str], *success_statuses: str) -> dict:
    report = {
        status: [season for season, outcome in outcomes.items() if outcome == status]
        for status in success_statuses
    }
    failures = {
        season: outcome
        for season, outcome in outcomes.items()
        if outcome not in success_statuses
    }
    return report | {"refused": failures} if failures else report


def _game_ids(spark: SparkSession, args: Arguments) -> dict:
    """Publish the game crosswalk if it is complete and its ids have changed."""
    if args.landing:
        schedule_df = latest_schedule(read_response_log(spark, args.landing, "json"))
    elif args.json:
        schedule_df = latest_schedule(
            read_response_files(
                spark, f"{args.data}/schedule", "schedule", datetime.now(UTC)
            )
        )
    else:
        schedule_df = schedule_normalize(spark, args.data)
    previous_df = read_game_ids(spark, args.earlier or args.out)
    report = publish_game_ids(
        schedule_df, args.out, previous_df, args.only_on_removal, args.single_file
    )
    if not report.is_complete:
        return {"refused": "incomplete"}
    return {"wrote": report.wrote, "added": report.n_added, "removed": report.n_removed}


def _play_ids(spark: SparkSession, args: Arguments) -> dict:
    """Export the ids of all plays in the snapshot as ordered CSV."""
    snapshot_df = Archive(spark, args.archive).snapshot.read()
    return {"rows": export_play_ids(snapshot_df, args.out, args.single_file).count()}


def _dictionary(spark: SparkSession, args: Arguments) -> dict:
    """Write the charting table's data dictionary as CSV."""
    inputs = read_tables(
        spark, args.data, "charting_store", "field_docs", "field_patches"
    )
    return {"rows": publish_dictionary(*inputs, args.out).count()}


def _superseded(spark: SparkSession, args: Arguments) -> dict:
    """List the archive's folders that no current table uses."""
    return {"folders": Archive(spark, args.archive).superseded_folders()}


def _query(spark: SparkSession, args: Arguments) -> dict:
    """Write the result of a named query to a new folder."""
    result_df = discover_queries()[args.name](spark, args.data)
    (
        csv_writer(result_df)
        if args.format == "csv"
        else result_df.write.format("parquet")
    ).save(args.out)
    return {"wrote": True}


def _stream(spark: SparkSession, args: Arguments) -> dict:
    """Run a streaming job, or resume it from its checkpoint."""
    job = STREAMS[args.name](spark, args.landing, args.out)
    if args.start_from:
        if not isinstance(job, GameUpsert):
            raise SystemExit("--start-from is for game-upsert only")
        job.begin_with(Archive(spark, args.start_from).snapshot.read())
    job.start(
        args.every, args.files_per_batch, args.state_partitions
    ).awaitTermination()
    return {"stopped": args.name}


def _load_source_tables(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    return schedule_normalize(spark, args.data), read_table(
        spark, args.data, "charting_raw"
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.utcoffset() is None:
        raise argparse.ArgumentTypeError(f"{text} has no time zone")
    return timestamp


_SHARED_OPTIONS = {
    "--data": {"required": True, "help": "folder with the input tables"},
    "--archive": {
        "required": True,
        "help": "folder with the snapshot and the published seasons",
    },
    "--out": {"required": True, "help": "folder to write to"},
    "--pulled-at": {
        "required": True,
        "type": _parse_timestamp,
        "help": "when the fetch began, with its zone, such as 2026-03-01T00:00Z",
    },
    "--json": {
        "action": "store_true",
        "help": "--data holds a pull as JSON files below schedule/ and charting/",
    },
    "--exclude": {
        "type": int,
        "nargs": "*",
        "default": CANCELLED_GAMES,
        "help": "game ids to skip",
    },
    "--latest-season": {
        "required": True,
        "type": int,
        "help": "the newest season that has begun",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write one file; for small tables only",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playframe", description="Football play data on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_SHARED_OPTIONS[option])
        return subparser

    ingest_parser = add_command("ingest", _ingest, "--data", "--out")
    ingest_parser.add_argument("endpoint", choices=INGESTS)
    ingest_parser.add_argument(
        "--strict", action="store_true", help="fail on any bad response"
    )

    add_command("import", _import, "--data", "--archive")
    add_command("rebuild", _rebuild, "--data", "--archive", "--pulled-at", "--json")
    add_command(
        "refresh", _refresh, "--data", "--archive", "--pulled-at", "--json", "--exclude"
    )
    refresh_landed_parser = add_command(
        "refresh-landed", _refresh_landed, "--archive", "--exclude"
    )
    refresh_landed_parser.add_argument(
        "--landing",
        required=True,
        help="folder with the log of responses as JSON lines",
    )
    add_command("compact", _compact, "--archive").add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES
    )

    add_command(
        "refresh-participation",
        _refresh_participation,
        "--data",
        "--archive",
        "--latest-season",
    )
    publish_parser = add_command(
        "publish", _publish, "--data", "--archive", "--latest-season"
    )
    publish_parser.add_argument("type", choices=[JOB_TYPE])
    publish_parser.add_argument("--season", type=int, nargs="+", required=True)
    publish_parser.add_argument(
        "--delivery", help="Parquet in any slot layout, in place of participation_raw"
    )
    publish_parser.add_argument(
        "--dedupe",
        action="store_true",
        help="use only the latest stored row of each play",
    )

    game_ids_parser = add_command(
        "game-ids", _game_ids, "--out", "--json", "--single-file"
    )
    source_group = game_ids_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder with the input tables")
    source_group.add_argument(
        "--landing", help="folder with the log of responses as JSON lines"
    )
    game_ids_parser.add_argument(
        "--earlier", help="the last crosswalk as CSV; by default the one at --out"
    )
    game_ids_parser.add_argument(
        "--only-on-removal",
        action="store_true",
        help="do not write for added ids alone",
    )

    add_command("play-ids", _play_ids, "--archive", "--out", "--single-file")
    add_command("dictionary", _dictionary, "--data", "--out")
    add_command("superseded", _superseded, "--archive")

    query_parser = add_command("query", _query, "--data", "--out")
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    stream_parser = add_command("stream", _stream, "--out")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="folder with a subfolder for each input table"
    )
    stream_parser.add_argument(
        "--every",
        help="batch interval such as '5 minutes'; by default stop when caught up",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--state-partitions", type=int, help="kept for good from the first start"
    )
    stream_parser.add_argument(
        "--start-from",
        help="for game-upsert: the archive whose snapshot it starts from",
    )
    return parser
