"""Data quality reports computed from the input tables in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from playframe.functions.sql import literal
from playframe.plans.charting import convert_charting
from playframe.plans.queries import LINK_INPUTS, charting_normalize, schedule_normalize
from playframe.plans.schedule import game_id_pairs
from playframe.quality import audits, changes, coverage, gates, profiles, repairs
from playframe.sources.tables import read_table, read_tables

TABLE_KEYS = {
    "schedule_raw": ["gid"],
    "charting_raw": ["pid"],
    "charting_store": ["source_play_id"],
    "participation_raw": ["gameid", "playid"],
    "play_by_play": ["game_id", "play_id"],
    "published_game_ids": ["source_game_id"],
}

# The columns that hold the source's game id and play id in each table.
ID_COLUMNS = {
    "game": {
        "schedule_raw": "gid",
        "charting_raw": "gid",
        "charting_store": "source_game_id",
        "participation_raw": "gameid",
        "published_game_ids": "source_game_id",
    },
    "play": {
        "charting_raw": "pid",
        "charting_store": "source_play_id",
        "participation_raw": "pid",
    },
}


def input_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each input table is non-empty and has complete keys, and count duplicate keys."""
    reports = (
        gates.check_keys(read_table(spark, data_dir, name), keys).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name, keys in TABLE_KEYS.items()
    )
    return reduce(DataFrame.union, reports)


def key_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, for each pair of sources, whether all game ids or play ids in one exist in the other."""
    tables = {name: read_table(spark, data_dir, name) for name in ID_COLUMNS["game"]}
    reports = []
    for id_kind, columns in ID_COLUMNS.items():
        ids_by_table = {
            name: tables[name].select(column) for name, column in columns.items()
        }
        reports.append(
            gates.check_containment(ids_by_table).selectExpr(
                f"{literal(id_kind)} AS id_kind", "*"
            )
        )
    return reduce(DataFrame.union, reports)


def one_to_one_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays that violate the one-to-one constraint and block publishing a participation season."""
    return gates.one_to_one_violations(*read_tables(spark, data_dir, *LINK_INPUTS))


def charting_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type class, completeness, distinct count and range of each stored charting column."""
    return profiles.profile_columns(read_table(spark, data_dir, "charting_store"))


def slot_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each player slot and attribute by season."""
    return profiles.profile_slots(read_table(spark, data_dir, "participation_raw"))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON fields in source payloads, with their types and when they were first and last seen."""
    return profiles.profile_payload_fields(
        read_table(spark, data_dir, "feed_responses")
    )


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw charting values that change or become null when cast."""
    return audits.audit_cast_losses(read_table(spark, data_dir, "charting_raw"))


def team_code_damage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names, positions, routes and descriptions that are also altered by replacing legacy team codes."""
    return audits.audit_team_code_replacements(
        read_table(spark, data_dir, "participation_raw")
    )


def game_key_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored game's most frequent game key, and the plays with a different or missing key."""
    return audits.game_key_votes(read_table(spark, data_dir, "charting_store"))


def misfiled_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored games that are missing from the schedule or differ from it in season, week or key."""
    return audits.misfiled_games(
        read_table(spark, data_dir, "charting_store"),
        schedule_normalize(spark, data_dir),
    )


def player_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays with too many or too few players, a player without a team, or a duplicate player."""
    return audits.player_count_anomalies(*read_tables(spark, data_dir, *LINK_INPUTS))


def game_flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games in which a flag's rate is far above or below its season rate."""
    return audits.game_flag_outliers(read_table(spark, data_dir, "charting_store"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays and columns that differ between the stored snapshot and the source."""
    return changes.diff_plays(
        read_table(spark, data_dir, "charting_store"),
        charting_normalize(spark, data_dir),
    )


def crosswalk_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending changes to the published game crosswalk, including changed keys."""
    published = read_table(spark, data_dir, "published_game_ids")
    return changes.diff_game_ids(
        published, game_id_pairs(schedule_normalize(spark, data_dir))
    )


def play_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's charting revision history across fetches."""
    return changes.revision_history(read_table(spark, data_dir, "feed_responses"))


def withdrawn_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays that the source previously sent and has since removed from their game."""
    return changes.withdrawn_plays(read_table(spark, data_dir, "feed_responses"))


def schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scheduled games covered by each source per week."""
    table_names = "schedule_raw", "charting_raw", "charting_store", "participation_raw"
    return coverage.schedule_coverage(*read_tables(spark, data_dir, *table_names))


def play_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive official plays that are missing from stored charting."""
    return coverage.find_charting_gaps(
        *read_tables(spark, data_dir, "play_by_play", "charting_store")
    )


def box_count_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the defenders-in-box counts from participation and charting."""
    return coverage.box_count_agreement(
        *read_tables(spark, data_dir, "participation_raw", "charting_store")
    )


def charting_patch_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored box counts with nulls filled from participation."""
    filled = repairs.fill_box_counts(
        *read_tables(spark, data_dir, "charting_store", "participation_raw")
    )
    return filled.select("source_game_id", "source_play_id", "n_defense_box", "patched")


def play_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer official play ids for stored plays that are missing one."""
    return repairs.recover_play_ids(
        *read_tables(spark, data_dir, "charting_store", "play_by_play")
    )


def game_id_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster game ids that are linked by conflicting game keys across sources."""
    raw, stored, published = read_tables(
        spark, data_dir, "charting_raw", "charting_store", "published_game_ids"
    )
    charted = convert_charting(raw, ["source_game_id", "game_key"])
    return repairs.cluster_game_ids(
        [schedule_normalize(spark, data_dir), charted, stored, published]
    )
