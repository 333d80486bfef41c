"""Generate a small league dataset with frequent data quality issues of every kind.

All data is synthetic, including the corrupted responses. IDs are sparse and include negative and very large
values, so that order-dependent operations cross block boundaries.
"""

import json
import random
from collections import defaultdict
from datetime import timedelta

from playframe.schemas import CHARTING_FIELDS, FLAG, INT
from tests.support import utc

TEAM_ALIASES = {
    "LA": ["LA", "STL", " LAR"],
    "JAX": ["JAX", "JAC"],
    "KC": ["KC"],
    "Ø": ["Ø"],
}
PLAY_NUMBERS = [-70_000, -3, 0, 7, 8, 65_535, 65_536, 65_540, 200_000, 2**40, 2**62]
NUMERIC_STRINGS = [
    "0",
    "0",
    "1",
    "1",
    "4",
    "6",
    "",
    " ",
    "x",
    "3.7",
    "-0.4",
    " 4 ",
    "1e1",
    "3000000000",
    "true",
    "06",
]
UPDATE_TIMESTAMPS = [
    "9/8/2024 13:02:03",
    "9/8/24 1:02:03 PM",
    "09-09-2024 0:00:00",
    "4/1/2026 12:00:00 AM",
    "2/30/2024 1:02:03",
    "",
]
PULL_TIMESTAMPS = [
    utc(2024, 9, 1),
    utc(2024, 9, 8, 13, 2, 3),
    utc(2024, 9, 9, 0, 10),
    utc(2025, 1, 1),
]
INVALID_BODIES = [
    None,
    "",
    " ",
    "[]",
    "[null]",
    '["x"]',
    "{}",
    "7",
    '[{"gid": 1}',
    '[{"gid": 1}] x',
    "[{}]",
]
TEXTS = [
    "",
    "NA",
    " a\r\n b\u00a0",
    'say "hi", \\n',
    "JACKSON to CLARK",
    "\u2003",
    "é😀 SD\t",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables, published_ids = defaultdict(list), []
    for game_index, gid in enumerate(
        [-5, 1, 2, 3, 4, 5, 6, 6134, 70_000, 70_001, 2**40, 2**53 + 1]
    ):
        season, week, (away, home) = (
            2022 + game_index % 4,
            1 + game_index // 4,
            rng.sample(sorted(TEAM_ALIASES), 2),
        )
        game = {
            "gid": gid,
            "key": f"{season}_{week:02d}_{away}_{home}",
            "season": season,
            "week": week,
        }
        schedule_row = {
            "gid": gid,
            "seas": season,
            "wk": week,
            "v": rng.choice(TEAM_ALIASES[away]),
            "h": home,
            "day": "",
        }
        tables["schedule_raw"] += [
            schedule_row | {"updated": timestamp}
            for timestamp in rng.sample(UPDATE_TIMESTAMPS, rng.randint(1, 2))
        ]
        published_ids.append(
            {"game_key": game["key"], "source_game_id": gid + rng.choice([0, 0, 1])}
        )
        pulled_at = rng.choice(PULL_TIMESTAMPS)
        offense = away
        defense = home
        for play_index, play_id in enumerate(PLAY_NUMBERS):
            if rng.random() < 0.3:
                offense, defense = defense, offense
            play = game | {
                "pid": 2**53 + game_index * 10**6 + play_index * 30_001,
                "play_id": play_id,
            }
            tables["charting_raw"].append(_make_raw_play(rng, play))
            tables["charting_store"].append(
                _make_stored_play(rng, play) | {"date_pulled": pulled_at}
            )
            tables["participation_raw"].append(
                _make_participation_row(rng, play, offense, defense)
            )
            tables["play_by_play"].append(
                _make_logged_play(rng, play, offense, defense)
            )

    tables = {name: _corrupt_rows(rng, name, rows) for name, rows in tables.items()}
    return tables | {
        "charting_reissue": [
            play for play in tables["charting_raw"] if play.get("year") == "2024"
        ],
        "published_game_ids": published_ids + published_ids[:2],
        "feed_responses": _make_responses(
            rng, tables["schedule_raw"], tables["charting_raw"]
        ),
        "field_docs": [
            {"sheet_row": 2, "source_name": "ye\nar", "source_description": "late\nr"},
            {"sheet_row": 1, "source_name": "year", "source_description": None},
            {"sheet_row": 3, "source_name": "week", "source_description": ""},
            {"sheet_row": 4, "source_name": None, "source_description": "nothing"},
        ],
        "field_patches": [
            {"field_name": name, "description": "patched"}
            for name in ("season", "week")
        ],
    }


def _make_raw_play(rng: random.Random, play: dict) -> dict:
    values = {field.source: rng.choice(NUMERIC_STRINGS) for field in CHARTING_FIELDS}
    year = rng.choice(["{}", " {}", "{}.0"]).format(play["season"])
    ids = {name: play[name] for name in ("gid", "pid", "play_id")}
    return (
        values
        | ids
        | {
            "game_id": rng.choice([play["key"], ""]),
            "year": year,
            "week": str(play["week"]),
        }
    )


def _make_stored_play(rng: random.Random, play: dict) -> dict:
    counts = {
        field.name: rng.randint(-1, 6) for field in CHARTING_FIELDS if field.type == INT
    }
    flags = {
        field.name: rng.random() < 0.2
        for field in CHARTING_FIELDS
        if field.type == FLAG
    }
    return {
        **counts,
        **flags,
        "is_trick_play": play["gid"] == 4,
        "source_game_id": play["gid"],
        "game_key": rng.choices([play["key"], play["key"].lower(), None], [8, 1, 2])[0],
        "season": 2026 if play["gid"] == 3 else play["season"],
        "week": play["week"],
        "source_play_id": play["pid"],
        "play_id": play["play_id"] if rng.random() < 0.8 else None,
        "qb_location": rng.choice("SUP"),
    }


def _make_participation_row(rng: random.Random, play: dict, *teams: str) -> dict:
    row = {
        "pid": play["pid"],
        "gameid": play["gid"],
        "playid": play["play_id"],
        "season": play["season"],
        "offense_formation": rng.choice(["S", " U\n", "p", ""]),
        "route": rng.choice(["8 - Post", "8  -\r\nPost", "2 - SLANT", "9-Go", " "]),
        "defense_coverage_type": rng.choice(["1", "2M ", "C", "5"]),
        "defense_man_zone_type": rng.choice(["MAN", " ZONE", ""]),
        "defenders_in_box": rng.randint(5, 7),
        "time_to_throw": rng.choice(
            [2.5, 2.5, 0.1 + 0.2, 3.001, 0.0, -1.0, 1e9, float("nan"), float("-inf")]
        ),
        "was_pressure": rng.random() < 0.4,
        "play_desc": rng.choice(TEXTS),
    }
    for slot in rng.sample(range(1, 25), rng.choice([0, 3, 6, 6, 22, 24])):
        team = rng.choice(teams)
        row |= {
            f"gsisid_{slot}": rng.choice(
                [f"{team}-{rng.randint(1, 4)}"] * 8
                + ["", " ", "SD 1", "LAC\u00a01", None]
            ),
            f"tmabbr_{slot}": rng.choice(TEAM_ALIASES[team] * 5 + ["", None]),
            f"items_name_{slot}": rng.choice(
                ["Ann Lee", "Ann  Lee", "OAKES", "Zoë", "", None]
            ),
            f"items_position_{slot}": rng.choice(["QB", "WR", "WR ", "SLB", "", None]),
            f"items_uniformnumber_{slot}": rng.choice([0, 7, 12, None]),
            f"tmjers_{slot}": rng.choice(["07", "", "SD"]),
        }
    return row


def _make_logged_play(
    rng: random.Random, play: dict, offense: str, defense: str
) -> dict:
    return {
        **{name: play[name] for name in ("play_id", "season", "week")},
        "game_id": play["key"],
        "old_game_id": str(play["gid"]),
        "posteam": rng.choices([offense, ""], [9, 1])[0],
        "defteam": defense,
        "qtr": rng.randint(1, 5),
        "down": rng.choice([0, 1, 1, 2, 2]),
        "ydstogo": rng.choice([1, 11, 30]),
        "yardline_100": rng.choice([10, 11, 20]),
        "play_type": rng.choice(["pass", "pass", "run", "run", "punt"]),
        "yards_gained": rng.randint(-5, 20),
        "points": rng.choice([0, 0, 0, 7]),
    }


def _corrupt_rows(rng: random.Random, table_name: str, rows: list[dict]) -> list[dict]:
    """Randomly drop rows, duplicate rows and null out values.

    Rows with ``season`` 2023 are never duplicated, so that season can pass validation.
    """
    required_cols = (
        {"season"} if table_name in ("participation_raw", "play_by_play") else set()
    )
    corrupted_rows = []
    for row in rows:
        for _ in range(
            rng.choices([0, 1, 2], [1, 12, 0 if row.get("season") == 2023 else 2])[0]
        ):
            null_rate = rng.choice([0, 0, 0.1])
            corrupted_rows.append(
                {
                    key: value
                    for key, value in row.items()
                    if key in required_cols or rng.random() >= null_rate
                }
            )
    rng.shuffle(corrupted_rows)
    return corrupted_rows


def _make_responses(
    rng: random.Random, schedule_rows: list[dict], plays: list[dict]
) -> list[dict]:
    responses = []
    for response_id in rng.sample(range(1000), 60):
        endpoint, gid = rng.choice(
            [("schedule", None), ("charting", 1), ("charting", 2), ("charting", 70_000)]
        )
        if gid is None:
            records = [
                row | rng.choice([{}, {}, {"wk": "3"}, {"gid": 2.5}])
                for row in rng.sample(schedule_rows, 4)
            ]
        else:
            overrides = [
                {},
                {},
                {},
                {"box": 5},
                {"mot": True, "crew": [1]},
                {"gid": str(gid), "extra": {"a": None}},
            ]
            game_plays = [row for row in plays if row.get("gid") in (gid, None)]
            records = [
                row | rng.choice(overrides) for row in rng.choices(game_plays, k=6)
            ]
        fetched_at = utc(2024, 9, 9) + timedelta(
            days=rng.choice([0, 0, 90]), seconds=300 * rng.randint(-6, 6)
        )
        responses.append(
            {
                "response_id": response_id,
                "endpoint": endpoint,
                "req_gid": gid,
                "fetched_at": fetched_at
                + timedelta(microseconds=rng.choice([0, 0, 1])),
                "landed_at": fetched_at + timedelta(hours=rng.randint(0, 2)),
                "status": rng.choice([200] * 6 + [399, 400, None]),
                "body": (
                    json.dumps(records)
                    if rng.random() < 0.7
                    else rng.choice(INVALID_BODIES)
                ),
            }
        )
    return responses + rng.choices(responses, k=10)
