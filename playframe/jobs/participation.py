"""Publish participation by season and keep it in sync with the charting snapshot."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from playframe.functions.sql import literal
from playframe.jobs.archive import Archive
from playframe.jobs.charting import refresh_charting
from playframe.operators.columns import named
from playframe.operators.groups import group_digests
from playframe.plans.linking import LINK_COLUMNS, aggregate_links
from playframe.plans.participation import (
    build_from_links,
    season_links,
    supported_seasons,
)
from playframe.session import run_concurrently

JOB_TYPE = "participation"
PUBLISHED = "published"
REBUILT = "rebuilt"
UNCHANGED = "unchanged"


def publish_participation(
    archive: Archive,
    raw: DataFrame,
    stored: DataFrame,
    log: DataFrame,
    seasons: Iterable[int],
    latest_season: int,
    job_type: str = JOB_TYPE,
) -> dict[int, str]:
    """Build one or more seasons and overwrite their published files.

    Returns a mapping from each season to ``published`` or its rejection reason. Validation runs before any write,
    so a rejected season keeps its existing files. A season whose rows are unchanged is not rewritten either.
    """
    if job_type != JOB_TYPE:
        raise ValueError(f"job type must be {JOB_TYPE!r}, got {job_type!r}")
    seasons = set(seasons)
    links = season_links(raw, stored, log, seasons & supported_seasons(latest_season))
    rejections = _publish_from_links(
        archive, raw, stored, links, seasons, latest_season
    )
    return {season: rejections.get(season, PUBLISHED) for season in sorted(seasons)}


def refresh_participation(
    archive: Archive, raw: DataFrame, log: DataFrame, latest_season: int
) -> dict[int, str]:
    """Rebuild the seasons whose links to the saved snapshot changed since the last run, or all on the first run.

    Returns a mapping from each supported season to ``rebuilt``, ``unchanged`` or its failure reason. A failed season
    keeps its existing files. Player changes that affect no link are not detected; use ``publish_participation``
    for those.
    """
    stored = archive.snapshot.read()
    seasons = sorted(supported_seasons(latest_season))
    links = season_links(raw, stored, log, seasons)
    digests_by_season = group_digests(
        links.select(*LINK_COLUMNS, "n_copies"), "season", times="n_copies"
    )
    digests = {str(season): digests_by_season.get(season, "") for season in seasons}
    version, previous_digests = archive.link_digests.latest()
    changed_seasons = {
        int(season)
        for season, digest in digests.items()
        if previous_digests.get(season) != digest
    }
    outcomes = dict.fromkeys(seasons, UNCHANGED) | dict.fromkeys(
        changed_seasons, REBUILT
    )
    if changed_seasons:
        outcomes |= _publish_from_links(
            archive, raw, stored, links, changed_seasons, latest_season
        )
        archive.link_digests.add(version + 1, previous_digests | digests)
    return outcomes


def refresh_and_link(
    archive: Archive,
    schedule: DataFrame,
    charting_raw: DataFrame,
    participation_raw: DataFrame,
    log: DataFrame,
    pulled_at: datetime,
) -> DataFrame:
    """Refresh and republish charting, and count each season's links ``before`` and ``after`` the refresh."""
    stored = archive.snapshot.read()

    def count_links_before() -> DataFrame:
        return _count_links(aggregate_links(participation_raw, stored, log), "before")

    def refresh_and_count_links() -> DataFrame:
        refresh_charting(archive, schedule, charting_raw, pulled_at)
        return _count_links(
            aggregate_links(participation_raw, archive.snapshot.read(), log), "after"
        )

    counts_before, counts_after = run_concurrently(
        count_links_before, refresh_and_count_links
    )
    return counts_before.unionByName(counts_after)


def _publish_from_links(
    archive: Archive,
    raw: DataFrame,
    stored: DataFrame,
    links: DataFrame,
    seasons: set[int],
    latest_season: int,
) -> dict[int, str]:
    """Publish the seasons that pass validation and return the reason for each rejected season."""
    valid_df, rejections = build_from_links(
        raw, links, seasons, latest_season, has_charting=not stored.isEmpty()
    )
    if seasons - rejections.keys():
        archive.participation.publish(valid_df)
    return {season: reason.value for season, reason in rejections.items()}


def _count_links(links: DataFrame, stage: str) -> DataFrame:
    conditions = {
        "n_rows": "true",
        "n_linked": "link_state = 'linked'",
        "n_unmatched": "link_state = 'unmatched'",
        "n_ambiguous": "link_state = 'ambiguous'",
        "n_key_filled": "key_filled",
        "n_with_rushers": "number_of_pass_rushers IS NOT NULL",
    }
    count_exprs = {
        name: f"sum(if({condition}, n_copies, 0))"
        for name, condition in conditions.items()
    }
    return links.groupBy("season").agg(*named(stage=literal(stage), **count_exprs))
