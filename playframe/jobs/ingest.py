"""Ingest landed responses into typed tables and quarantine the invalid ones."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playframe.errors import DataQualityError
from playframe.operators.columns import named
from playframe.plans import feed
from playframe.schemas import CHARTING_FIELDS
from playframe.sources.responses import read_response_files
from playframe.sources.scratch import materialize
from playframe.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

ENDPOINTS = ("schedule", "charting")


def get_quarantine_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the quarantine table in ``folder``, which stores each rejected response in full with its ``reason``."""
    return VersionedTable(
        spark,
        f"{folder}/quarantine",
        "Responses of the source that could not be loaded",
    )


def quarantine(rejects: DataFrame, folder: str, strict: bool = False) -> DataFrame:
    """Write rejected responses to the quarantine table and return them. In strict mode, raise if there are any."""
    table = get_quarantine_table(rejects.sparkSession, folder)
    if table.replace(rejects).parts:
        message = f"some responses cannot be loaded; their status and body are in {table.path}"
        if strict:
            raise DataQualityError(message)
        logger.warning(message)
    return table.read()


def report_rejects(responses: DataFrame, folder: str) -> DataFrame:
    """Quarantine invalid responses and report each one's rejection reason and whether a later request succeeded."""
    rejects = feed.with_recovery(
        quarantine(feed.get_rejected_responses(responses), folder), responses
    )
    return rejects.selectExpr(
        "response_id",
        "endpoint",
        "status",
        "fetched_at",
        "reason",
        "length(body) AS body_chars",
        "recovered",
    )


def ingest_charting(
    responses: DataFrame, folder: str, strict: bool = False
) -> VersionedTable:
    """Write the plays from all valid charting responses, partitioned by season.

    In strict mode, any invalid charting response fails the job before plays are written.
    """
    charting = feed.deduplicate_responses_by_id(
        responses.filter("endpoint = 'charting'")
    )
    plays, rejects = feed.split_plays_and_rejects(
        materialize(feed.decode_charting(charting), "decoded-responses")
    )
    quarantine(rejects, folder, strict)
    table = VersionedTable(
        responses.sparkSession, f"{folder}/plays", "Charted plays as fetched", "season"
    )
    table.replace(plays)
    return table


def ingest_schedule(
    responses: DataFrame, folder: str, strict: bool = False
) -> VersionedTable:
    """Write the latest schedule record for each game.

    In strict mode, any invalid schedule response fails the job before the schedule is written.
    """
    quarantine(
        feed.get_rejected_responses(responses.filter("endpoint = 'schedule'")),
        folder,
        strict,
    )
    schedule = VersionedTable(
        responses.sparkSession, f"{folder}/schedule", "The newest listing of each game"
    )
    schedule.replace(feed.latest_schedule(responses))
    return schedule


def read_pull_responses(
    spark: SparkSession, folder: str, pulled_at: datetime
) -> DataFrame:
    """Read a pull's responses, one JSON file per request, from ``schedule`` and ``charting`` under ``folder``."""
    schedule, charting = (
        read_response_files(spark, f"{folder}/{name}", name, pulled_at)
        for name in ENDPOINTS
    )
    return schedule.union(charting)


def decode_pull(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode a pull for a rebuild, returning the typed schedule and the plays with their source column names.

    Raises ``DataQualityError`` on an invalid response, since skipping it would drop its games from the rebuild.
    """
    plays, rejects = feed.split_plays_and_rejects(
        materialize(feed.decode_charting(responses), "decoded-responses")
    )
    rejects = rejects.union(
        feed.get_rejected_responses(responses.filter("endpoint = 'schedule'"))
    )
    if first_reject := rejects.select(*feed.REQUEST_KEYS, "reason").first():
        raise DataQualityError(f"the pull has a bad response: {first_reject.asDict()}")
    raw = plays.select(
        *named(**{field.source: field.name for field in CHARTING_FIELDS})
    )
    return feed.latest_schedule(responses), raw
