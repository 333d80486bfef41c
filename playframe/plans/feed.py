"""Decode landed source responses into plays and games.

A response is valid when its status is below 400 and its body is a well-formed JSON array of objects. An invalid
response is rejected entirely: games are replaced as a unit, so loading a partial response would delete plays.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from playframe.functions.json_text import (
    is_well_formed,
    quote_numbers,
    parse_typed_records,
)
from playframe.functions.sql import let, quoted
from playframe.operators.columns import named, with_columns
from playframe.operators.groups import first_per_group, split_duplicate_keys
from playframe.operators.joins import lookup_join
from playframe.plans.charting import converted_columns
from playframe.plans.schedule import GAME_KEYS, normalize_schedule
from playframe.schemas import (
    CHARTED_COLUMNS,
    CHARTING_FIELDS,
    CHARTING_RECORD,
    FETCHED_CHARTING,
    SCHEDULE_RAW,
)

REQUEST_KEYS = ["endpoint", "req_gid", "req_year", "req_week"]
IS_HTTP_SUCCESS = "coalesce(status < 400, false)"


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``response_id``. Also supports streaming DataFrames."""
    return responses.dropDuplicates(["response_id"])


def deduplicate_responses_by_id(responses: DataFrame) -> DataFrame:
    """Batch variant of ``deduplicate_responses`` that finds duplicate ids first and aggregates only their rows."""
    unique, duplicates = split_duplicate_keys(responses, ["response_id"])
    return unique.union(deduplicate_responses(duplicates))


def parse_valid_records(schema: StructType | None = None, body: str = "body") -> str:
    """Return a SQL expression for a response's records, or null if invalid. Without a schema, no fields are decoded."""
    return f"if({IS_HTTP_SUCCESS}, {parse_typed_records(body, schema or StructType())}, NULL)"


def with_reject_reason(responses: DataFrame) -> DataFrame:
    """Add ``reason``: why a response cannot be loaded, or null if it is valid."""
    return with_columns(
        responses,
        reason=f"if({parse_valid_records()} IS NULL, {_reject_reason_expr()}, NULL)",
    )


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the deduplicated invalid responses with all their columns and a reject ``reason``."""
    return deduplicate_responses(
        with_reject_reason(responses).filter("reason IS NOT NULL")
    )


def with_recovery(rejects: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``recovered``: whether the same request later received a valid response.

    ``rejects`` must contain every invalid response in ``responses``, which avoids parsing the bodies again.
    """
    attempts = responses.select("response_id", *REQUEST_KEYS, "fetched_at").distinct()
    valid_attempts = attempts.join(rejects, "response_id", "left_anti")
    latest_valid = valid_attempts.groupBy(*REQUEST_KEYS).agg(
        *named(last_good="max(fetched_at)")
    )
    joined = lookup_join(rejects, latest_valid, REQUEST_KEYS, nulls_match=True)
    return with_columns(
        joined, recovered="coalesce(last_good > fetched_at, false)"
    ).drop("last_good")


def charting_records(
    responses: DataFrame, columns: Collection[str] = CHARTED_COLUMNS
) -> DataFrame:
    """Explode valid charting responses into one row per record, with the source fields of ``columns`` as strings."""
    pruned_schema = StructType(
        [
            CHARTING_RECORD[field.source]
            for field in CHARTING_FIELDS
            if field.name in columns
        ]
    )
    return _explode_records(
        responses, "charting", parse_valid_records(pruned_schema, quote_numbers("body"))
    )


def charting_plays(
    responses: DataFrame, columns: Collection[str] = CHARTED_COLUMNS
) -> DataFrame:
    """Return one typed play per record of the valid charting responses, with the fetch time as ``date_pulled``."""
    records = charting_records(responses, columns)
    return records.select(
        "response_id",
        "record_no",
        *converted_columns(records, columns),
        *named(date_pulled="fetched_at"),
    )


def decode_charting(responses: DataFrame) -> DataFrame:
    """Parse each charting response once, into typed plays if valid or a single row with a ``reject`` if not."""
    reject_expr = f"struct({', '.join(map(quoted, responses.columns))}, {_reject_reason_expr()} AS reason)"
    result_expr = (
        f"array(struct(records, if(records IS NULL, {reject_expr}, NULL) AS reject))"
    )
    parse_expr = let(
        "records",
        parse_valid_records(CHARTING_RECORD, quote_numbers("body")),
        result_expr,
    )
    parsed = responses.filter("endpoint = 'charting'").selectExpr(
        "response_id", "fetched_at", f"inline({parse_expr})"
    )
    exploded = parsed.selectExpr(
        "response_id",
        "fetched_at",
        "reject",
        "posexplode_outer(records) AS (place, record)",
    )
    rows = exploded.filter("place IS NOT NULL OR reject IS NOT NULL").selectExpr(
        "response_id",
        "place + 1 AS record_no",
        "record.*",
        "fetched_at AS date_pulled",
        "reject",
    )
    return rows.select(
        "response_id", "record_no", *converted_columns(rows), "date_pulled", "reject"
    )


def split_plays_and_rejects(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``decode_charting`` output into ``charting_plays`` and ``get_rejected_responses`` results."""
    plays = decoded.filter("record_no IS NOT NULL").select(*FETCHED_CHARTING.names)
    return plays, decoded.filter("record_no IS NULL").select("reject.*")


def newer_fetches(held: DataFrame, plays: DataFrame) -> DataFrame:
    """Return the ``plays`` from each game's latest fetch, if it supersedes the existing rows in ``held``.

    Fetches are ordered by pull time, then response id. Existing rows without a response id count as one fetch at
    their game's latest pull time, which takes precedence in a tie.
    """
    existing_id_expr = (
        "response_id"
        if "response_id" in held.columns
        else "bigint(NULL) AS response_id"
    )
    fetches = held.selectExpr(
        *GAME_KEYS, "date_pulled", existing_id_expr, "true AS is_held"
    ).union(plays.selectExpr(*GAME_KEYS, "date_pulled", "response_id", "false"))
    sort_key = "struct(date_pulled, response_id IS NULL, response_id, is_held)"
    latest = fetches.groupBy(*GAME_KEYS).agg(*named(fetch=f"max({sort_key})"))
    newer_fetch_keys = latest.filter("NOT fetch.is_held").select(
        *GAME_KEYS, "fetch.response_id"
    )
    return lookup_join(
        plays, newer_fetch_keys, [*GAME_KEYS, "response_id"], "left_semi"
    )


def schedule_records(responses: DataFrame) -> DataFrame:
    """Explode valid schedule responses into one raw schedule row per record."""
    return _explode_records(responses, "schedule", parse_valid_records(SCHEDULE_RAW))


def latest_schedule(responses: DataFrame) -> DataFrame:
    """Build the typed schedule from each game's latest record, keeping its ``response_id``."""
    records = schedule_records(responses).filter("gid IS NOT NULL")
    latest = first_per_group(
        records, ["gid"], ["fetched_at DESC", "response_id DESC", "record_no DESC"]
    )
    return normalize_schedule(latest, keep=["response_id"])


def _reject_reason_expr() -> str:
    return f"""CASE
        WHEN status IS NULL THEN 'no_answer'
        WHEN NOT {IS_HTTP_SUCCESS} THEN 'http_error'
        WHEN {is_well_formed("body")} THEN 'not_records'
        ELSE 'bad_json'
    END"""


def _explode_records(
    responses: DataFrame, endpoint: str, records_expr: str
) -> DataFrame:
    # Parse inside the generator: with a separate column, inferred filters would evaluate the parse again.
    exploded = responses.filter(f"endpoint = '{endpoint}'").selectExpr(
        "response_id", "fetched_at", f"posexplode({records_expr}) AS (place, record)"
    )
    return exploded.selectExpr(
        "response_id", "fetched_at", "place + 1 AS record_no", "record.*"
    )
