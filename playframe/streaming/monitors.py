"""Streaming jobs that monitor the feed: daily health metrics, retry bursts and stale games."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from playframe.functions.times import period_number, utc_date
from playframe.operators.columns import named, with_columns
from playframe.plans.feed import (
    IS_HTTP_SUCCESS,
    REQUEST_KEYS,
    charting_plays,
    deduplicate_responses,
    parse_valid_records,
    schedule_records,
)
from playframe.plans.schedule import (
    GAME_KEYS,
    chartable_games,
    is_stale,
    normalize_schedule,
)
from playframe.schemas import FEED_RESPONSES, only
from playframe.sources.keyed import KeyedTable
from playframe.streaming.base import (
    MAX_PARTITIONS,
    StreamJob,
    game_partition_expr,
    merge_into,
)

LATE_AFTER = "INTERVAL 1 HOUR"
BURST_GAP_SECONDS = 600

# Attempts are partitioned by quarter, then bucketed by a hash of all request keys.
_PERIODS_PER_QUARTER = 91 * 86_400 // BURST_GAP_SECONDS
_PARTITIONS_PER_QUARTER = 4
_ATTEMPT_PARTITION_EXPR = (
    f"pmod(period DIV {_PERIODS_PER_QUARTER} * {_PARTITIONS_PER_QUARTER}"
    f" + pmod(xxhash64({', '.join(REQUEST_KEYS)}), {_PARTITIONS_PER_QUARTER}), {MAX_PARTITIONS})"
)


class FeedHealth(StreamJob):
    """Counts responses, failures, empty responses, records and late arrivals per endpoint and day."""

    inputs = {"feed_responses": FEED_RESPONSES}

    @property
    def table(self) -> KeyedTable:
        return self.keyed_table(
            "days", "Daily health of the source's feed", ["endpoint", "fetch_day"]
        )

    def writer(self, responses_df: DataFrame) -> DataStreamWriter:
        # Compute metrics before deduplicating to avoid shuffling the response bodies.
        metrics_df = responses_df.select(
            "response_id",
            "endpoint",
            *named(
                fetch_day=utc_date("fetched_at"),
                n_records=f"array_size({parse_valid_records()})",
                is_late=f"landed_at > fetched_at + {LATE_AFTER}",
            ),
        )
        daily_metrics_df = (
            deduplicate_responses(metrics_df)
            .groupBy(*self.table.keys)
            .agg(
                *named(
                    n_responses="count(*)",
                    n_failed="count_if(n_records IS NULL)",
                    n_empty="count_if(n_records = 0)",
                    n_records="sum(coalesce(n_records, 0))",
                    n_late="count_if(is_late)",
                )
            )
        )
        return merge_into(self.table, daily_metrics_df)

    def result(self) -> DataFrame:
        return self.table.read()


class StaleGames(StreamJob):
    """Tracks each game's latest update and pull times. Both are monotonic, so arrival order does not matter."""

    inputs = {"feed_responses": FEED_RESPONSES}

    @property
    def table(self) -> KeyedTable:
        description = "When each game last changed and was last pulled"
        return self.keyed_table(
            "games", description, GAME_KEYS, game_partition_expr("source_game_id")
        )

    def writer(self, responses_df: DataFrame) -> DataStreamWriter:
        schedule_df = normalize_schedule(schedule_records(responses_df)).select(
            *GAME_KEYS, "updated"
        )
        pulls_df = charting_plays(responses_df, GAME_KEYS).select(
            *GAME_KEYS, "date_pulled"
        )
        events_df = schedule_df.unionByName(pulls_df, allowMissingColumns=True)
        games_df = events_df.groupBy(*GAME_KEYS).agg(
            *named(updated="max(updated)", last_pulled="max(date_pulled)")
        )
        return merge_into(self.table, games_df)

    def result(self) -> DataFrame:
        return with_columns(
            chartable_games(self.table.read()),
            is_stale=is_stale("last_pulled", "updated"),
        )


class RetryBursts(StreamJob):
    """Sessionizes each request's attempts into bursts and reports whether each burst ended in success.

    Attempts in the same ``BURST_GAP_SECONDS`` period share a burst, so the table stores one aggregate per request
    and period. Rows per request are bounded by elapsed time, not attempt count, and are merged into bursts on read.
    """

    inputs = {
        "feed_responses": only(
            FEED_RESPONSES, "response_id", *REQUEST_KEYS, "fetched_at", "status"
        )
    }

    @property
    def table(self) -> KeyedTable:
        return self.keyed_table(
            "attempts",
            "Attempts per request and period",
            [*REQUEST_KEYS, "period"],
            _ATTEMPT_PARTITION_EXPR,
        )

    def writer(self, responses_df: DataFrame) -> DataStreamWriter:
        attempts_df = deduplicate_responses(responses_df).select(
            *REQUEST_KEYS,
            *named(
                period=period_number("fetched_at", BURST_GAP_SECONDS),
                started_at="fetched_at",
                last=f"struct(fetched_at, response_id, {IS_HTTP_SUCCESS} AS answered)",
                n_attempts="1L",
                n_errors=f"bigint(NOT {IS_HTTP_SUCCESS})",
            ),
        )
        return merge_into(
            self.table,
            attempts_df,
            lambda old, new: _aggregate_attempts(old.unionByName(new), "period"),
        )

    def result(self) -> DataFrame:
        window_prefix = f"PARTITION BY {', '.join(REQUEST_KEYS)} ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND"
        burst_cutoff = f"max(last.fetched_at) OVER ({window_prefix} 1 PRECEDING) + INTERVAL {BURST_GAP_SECONDS} SECONDS"
        flagged_df = with_columns(
            self.table.read(), is_start=f"started_at > {burst_cutoff}"
        )
        sessionized_df = with_columns(
            flagged_df, burst=f"count_if(is_start) OVER ({window_prefix} CURRENT ROW)"
        )
        return _aggregate_attempts(sessionized_df, "burst").selectExpr(
            *REQUEST_KEYS,
            "started_at",
            "last.fetched_at AS ended_at",
            "n_attempts",
            "n_errors",
            "last.answered",
        )


def _aggregate_attempts(attempts_df: DataFrame, group_col: str) -> DataFrame:
    return attempts_df.groupBy(*REQUEST_KEYS, group_col).agg(
        *named(
            started_at="min(started_at)",
            last="max(last)",
            n_attempts="sum(n_attempts)",
            n_errors="sum(n_errors)",
        )
    )
