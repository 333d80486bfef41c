"""Table schemas and the column mapping from raw to stored charting."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DOUBLE = DoubleType()
TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def only(schema: StructType, *prefixes: str) -> StructType:
    """Return a schema with only the fields whose names start with one of ``prefixes``."""
    return StructType([field for field in schema if field.name.startswith(prefixes)])


class ChartingField(NamedTuple):
    """Mapping from a charting feed field to its stored column name and type."""

    source: str
    name: str
    type: DataType


# Charting feed fields in column order. Conversion, schemas and the data dictionary are derived from this mapping.
CHARTING_FIELDS = (
    ChartingField("gid", "source_game_id", ID),
    ChartingField("game_id", "game_key", TEXT),
    ChartingField("year", "season", INT),
    ChartingField("week", "week", INT),
    ChartingField("pid", "source_play_id", ID),
    ChartingField("play_id", "play_id", ID),
    ChartingField("hash", "starting_hash", TEXT),
    ChartingField("qb_pos", "qb_location", TEXT),
    ChartingField("back", "n_offense_backfield", INT),
    ChartingField("box", "n_defense_box", INT),
    ChartingField("nh", "is_no_huddle", FLAG),
    ChartingField("mot", "is_motion", FLAG),
    ChartingField("pap", "is_play_action", FLAG),
    ChartingField("scre", "is_screen_pass", FLAG),
    ChartingField("rpo", "is_rpo", FLAG),
    ChartingField("trick", "is_trick_play", FLAG),
    ChartingField("oop", "is_qb_out_of_pocket", FLAG),
    ChartingField("intw", "is_interception_worthy", FLAG),
    ChartingField("qbta", "is_throw_away", FLAG),
    ChartingField("read", "read_thrown", TEXT),
    ChartingField("cball", "is_catchable_ball", FLAG),
    ChartingField("cnb", "is_contested_ball", FLAG),
    ChartingField("crr", "is_created_reception", FLAG),
    ChartingField("drp", "is_drop", FLAG),
    ChartingField("sneak", "is_qb_sneak", FLAG),
    ChartingField("blz", "n_blitzers", INT),
    ChartingField("pru", "n_pass_rushers", INT),
    ChartingField("qbsk", "is_qb_fault_sack", FLAG),
)
CHARTED_COLUMNS = tuple(field.name for field in CHARTING_FIELDS)
FLAGS = tuple(field.name for field in CHARTING_FIELDS if field.type == FLAG)

CHARTING_RAW = _build_schema(
    **{field.source: ID if field.type == ID else TEXT for field in CHARTING_FIELDS}
)
CHARTING_RECORD = _build_schema(**{field.source: TEXT for field in CHARTING_FIELDS})
CHARTING = _build_schema(
    **{field.name: field.type for field in CHARTING_FIELDS}, date_pulled=TIME
)
FETCHED_CHARTING = StructType(
    [*_build_schema(response_id=ID, record_no=INT), *CHARTING]
)

SCHEDULE_RAW = _build_schema(
    gid=ID,
    seas=INT,
    wk=INT,
    day=TEXT,
    date=TEXT,
    v=TEXT,
    h=TEXT,
    stad=TEXT,
    surf=TEXT,
    updated=TEXT,
)

PARTICIPATION_PLAY = _build_schema(
    pid=ID,
    gameid=ID,
    playid=ID,
    season=INT,
    offense_formation=TEXT,
    route=TEXT,
    defense_coverage_type=TEXT,
    defense_man_zone_type=TEXT,
    defenders_in_box=INT,
    time_to_throw=DOUBLE,
    was_pressure=FLAG,
    play_desc=TEXT,
)

# Eleven players per side, plus two slots for plays with too many men on the field.
SLOT_COUNT = 24
_SLOT_SCHEMA = _build_schema(
    items_name=TEXT,
    items_position=TEXT,
    items_uniformnumber=INT,
    tmabbr=TEXT,
    tmjers=TEXT,
    gsisid=TEXT,
)
PARTICIPATION_RAW = _build_schema(
    **{field.name: field.dataType for field in PARTICIPATION_PLAY},
    **{
        f"{field.name}_{slot}": field.dataType
        for slot in range(1, SLOT_COUNT + 1)
        for field in _SLOT_SCHEMA
    },
)

# The published participation table.
PARTICIPATION = _build_schema(
    game_key=TEXT,
    old_game_id=TEXT,
    play_id=ID,
    possession_team=TEXT,
    offense_formation=TEXT,
    offense_personnel=TEXT,
    defenders_in_box=INT,
    defense_personnel=TEXT,
    number_of_pass_rushers=INT,
    players_on_play=TEXT,
    offense_players=TEXT,
    defense_players=TEXT,
    n_offense=INT,
    n_defense=INT,
    ngs_air_yards=DOUBLE,
    time_to_throw=DOUBLE,
    was_pressure=FLAG,
    route=TEXT,
    defense_man_zone_type=TEXT,
    defense_coverage_type=TEXT,
    offense_names=TEXT,
    defense_names=TEXT,
    offense_positions=TEXT,
    defense_positions=TEXT,
    offense_numbers=TEXT,
    defense_numbers=TEXT,
)

DELIVERED_PLAYERS = _build_schema(
    season=INT,
    gameid=ID,
    playid=ID,
    slot=INT,
    player_id=TEXT,
    player_name=TEXT,
    player_position=TEXT,
    uniform_number=TEXT,
    team=TEXT,
)

PLAY_BY_PLAY = _build_schema(
    game_id=TEXT,
    play_id=ID,
    old_game_id=TEXT,
    season=INT,
    week=INT,
    posteam=TEXT,
    defteam=TEXT,
    qtr=INT,
    down=INT,
    ydstogo=INT,
    yardline_100=INT,
    play_type=TEXT,
    yards_gained=INT,
    points=INT,
)

FEED_RESPONSES = _build_schema(
    response_id=ID,
    endpoint=TEXT,
    req_gid=ID,
    req_year=INT,
    req_week=INT,
    fetched_at=TIME,
    landed_at=TIME,
    status=INT,
    body=TEXT,
)

GAME_IDS = _build_schema(game_key=TEXT, source_game_id=ID)
FIELD_DOCS = _build_schema(sheet_row=ID, source_name=TEXT, source_description=TEXT)
FIELD_PATCHES = _build_schema(field_name=TEXT, description=TEXT)

TABLES = {
    "schedule_raw": SCHEDULE_RAW,
    "charting_raw": CHARTING_RAW,
    "charting_reissue": CHARTING_RAW,
    "charting_store": CHARTING,
    "participation_raw": PARTICIPATION_RAW,
    "play_by_play": PLAY_BY_PLAY,
    "feed_responses": FEED_RESPONSES,
    "published_game_ids": GAME_IDS,
    "field_docs": FIELD_DOCS,
    "field_patches": FIELD_PATCHES,
}
