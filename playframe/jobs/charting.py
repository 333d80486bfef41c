"""Keep the charting snapshot and its published seasons up to date.

Each job commits the snapshot before publishing from it. A published season is stamped with the snapshot state
it was built from, so the next run completes any run that was interrupted between the two steps.
"""

import logging
from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from playframe.codes import CANCELLED_GAMES
from playframe.functions.sql import literal, row_digest
from playframe.jobs.archive import Archive
from playframe.operators.columns import conform_to_schema, named, with_columns
from playframe.operators.joins import semi_join, upsert_groups
from playframe.plans import feed
from playframe.plans.charting import normalize_charting
from playframe.plans.requests import (
    RequestGrid,
    fetch_games,
    filter_responses_for_games,
)
from playframe.plans.schedule import GAME_KEYS, find_stale_games
from playframe.schemas import CHARTED_COLUMNS, CHARTING
from playframe.sources.scratch import materialize
from playframe.sources.versioned import NULL_PARTITION, part_name, parse_partition_value

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


class SeasonChange(NamedTuple):
    """Counts of rows removed from and added to a season by a refresh."""

    n_removed: int
    n_added: int


class RefreshReport(NamedTuple):
    """Result of a refresh: snapshot changes, republished seasons and any failed responses."""

    changes: dict[int | None, SeasonChange]
    published: list[int]
    failed: DataFrame | None = None

    @property
    def wrote(self) -> bool:
        return bool(self.changes or self.published)


def import_snapshot(
    archive: Archive, snapshot_df: DataFrame, by_week: bool = False
) -> None:
    """Initialize the archive from previously pulled charting data, optionally writing separate files per week."""
    archive.snapshot.replace(
        conform_to_schema(snapshot_df, CHARTING), files_by="week" if by_week else None
    )


def rebuild_charting(
    archive: Archive, schedule_df: DataFrame, raw_df: DataFrame, pulled_at: datetime
) -> list[int]:
    """Replace the snapshot with a pull of all charted seasons and weeks; return the republished seasons."""
    request_grid = RequestGrid.covering(schedule_df.filter("updated IS NOT NULL"))
    archive.snapshot.replace(request_grid.fetch(normalize_charting(raw_df, pulled_at)))
    return publish_charting(archive)


def refresh_charting(
    archive: Archive,
    schedule_df: DataFrame,
    raw_df: DataFrame,
    pulled_at: datetime,
    excluded: Collection[int] = CANCELLED_GAMES,
) -> RefreshReport:
    """Reload stale games and republish the affected seasons."""
    changes = refresh_snapshot(archive, schedule_df, raw_df, pulled_at, excluded)
    return RefreshReport(changes, publish_charting(archive))


def refresh_snapshot(
    archive: Archive,
    schedule_df: DataFrame,
    raw_df: DataFrame,
    pulled_at: datetime,
    excluded: Collection[int] = CANCELLED_GAMES,
) -> dict[int | None, SeasonChange]:
    """Replace all rows of each stale game in the snapshot, rewriting only the affected season partitions.

    Plays deleted at the source are removed, but a stale game with no fetched rows is left unchanged.
    Games identical to their stored rows, including pull time, are also skipped, so a rerun writes nothing.
    """
    snapshot_df = archive.snapshot.read()
    stale_games_df = materialize(
        find_stale_games(schedule_df, snapshot_df, excluded), "stale-games"
    )
    fetched_df = materialize(
        fetch_games(normalize_charting(raw_df, pulled_at), stale_games_df),
        "fetched-plays",
    )
    return _find_changed_games(
        archive,
        snapshot_df,
        fetched_df,
        snapshot_df.filter(f"date_pulled = {literal(pulled_at)}"),
    )


def refresh_from_responses(
    archive: Archive,
    responses_df: DataFrame,
    excluded: Collection[int] = CANCELLED_GAMES,
) -> RefreshReport:
    """Refresh from landed responses, reading only the charting data requested for stale weeks or games.

    Each stale game is loaded from the latest response that contains plays for it, unless its stored pull time is
    at or after that fetch. Empty and invalid responses delete nothing; invalid ones are reported as ``failed``.
    """
    snapshot_df = archive.snapshot.read()
    stale_games_df = materialize(
        find_stale_games(feed.latest_schedule(responses_df), snapshot_df, excluded),
        "stale-games",
    )
    # Deduplicate after decoding so that each landed file is opened only once.
    decoded_df = feed.decode_charting(
        filter_responses_for_games(responses_df, stale_games_df)
    ).dropDuplicates(["response_id", "record_no"])
    plays_df, failed_df = feed.split_plays_and_rejects(
        materialize(decoded_df, "decoded-responses")
    )
    newer_plays_df = feed.newer_fetches(
        snapshot_df, semi_join(plays_df, stale_games_df, GAME_KEYS, nulls_match=False)
    )
    fetched_df = materialize(newer_plays_df.select(*CHARTING.names), "fetched-plays")
    changes = _find_changed_games(
        archive, snapshot_df, fetched_df, maybe_equal=snapshot_df.limit(0)
    )
    return RefreshReport(changes, publish_charting(archive), failed_df)


def publish_charting(archive: Archive) -> list[int]:
    """Republish every season that differs from the snapshot, and return those seasons.

    Seasons no longer in the snapshot are unpublished. Rows with a null season are never published.
    """
    snapshot = archive.snapshot.current()
    if snapshot is None:
        return []
    snapshot_stamps = {
        int(partition): stamp
        for partition, stamp in snapshot.stamps.items()
        if partition != NULL_PARTITION
    }
    published_stamps = archive.charting.stamps()
    stale_seasons = {
        season
        for season, stamp in snapshot_stamps.items()
        if published_stamps.get(season) != stamp
    }
    if stale_seasons:
        archive.charting.publish(
            archive.snapshot.read([*map(part_name, stale_seasons)]), snapshot_stamps
        )
    removed_seasons = published_stamps.keys() - snapshot_stamps.keys()
    archive.charting.withdraw(removed_seasons)
    return sorted(stale_seasons | removed_seasons)


def compact_snapshot(
    archive: Archive, target_bytes: int = TARGET_FILE_BYTES
) -> list[int | None]:
    """Compact small snapshot files and return the rewritten seasons. No rows change and nothing is republished."""
    return [
        parse_partition_value(partition)
        for partition in archive.snapshot.compact(target_bytes)
    ]


def _find_changed_games(
    archive: Archive,
    snapshot_df: DataFrame,
    fetched_df: DataFrame,
    maybe_equal: DataFrame,
) -> dict[int | None, SeasonChange]:
    changed_games_df = materialize(
        _changed_games(snapshot_df, fetched_df, maybe_equal), "replaced-games"
    )
    season_totals = (
        changed_games_df.groupBy("season").sum("n_removed", "n_added").collect()
    )
    changes = {season: SeasonChange(*counts) for season, *counts in season_totals}
    if changes:
        affected_partitions = [part_name(season) for season in changes]
        updates_df = semi_join(fetched_df, changed_games_df, GAME_KEYS)
        archive.snapshot.replace(
            upsert_groups(
                archive.snapshot.read(affected_partitions), updates_df, GAME_KEYS
            ),
            affected_partitions,
        )
    logger.info("refresh changed %d seasons of the snapshot", len(changes))
    return changes


def _changed_games(
    snapshot_df: DataFrame, fetched_df: DataFrame, maybe_equal: DataFrame
) -> DataFrame:
    """Count rows removed and added per season for each fetched game that differs from the snapshot.

    Only the snapshot rows in ``maybe_equal`` are read in full; the rest need only their key columns.
    """
    digest = row_digest(CHARTED_COLUMNS)
    deltas_df = (
        snapshot_df.selectExpr(
            *GAME_KEYS,
            "season",
            "1L AS n_removed",
            "0L AS n_added",
            "0BD AS difference",
        )
        .union(fetched_df.selectExpr(*GAME_KEYS, "season", "0L", "1L", digest))
        .union(maybe_equal.selectExpr(*GAME_KEYS, "season", "0L", "0L", f"-{digest}"))
        .groupBy(*GAME_KEYS, "season")
        .agg(
            *named(
                n_removed="sum(n_removed)",
                n_added="sum(n_added)",
                difference="sum(difference)",
            )
        )
    )
    game_window = f"OVER (PARTITION BY {', '.join(GAME_KEYS)})"
    is_changed = f"any(n_added > 0) {game_window} AND any(n_added <> n_removed OR difference <> 0) {game_window}"
    return (
        with_columns(deltas_df, changed=is_changed)
        .filter("changed")
        .drop("changed", "difference")
    )
