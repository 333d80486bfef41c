"""Football codes and their published labels."""

# Maps legacy and alternative team codes to current ones. Replacements are applied in this order.
TEAM_CODES = {
    "JAC": "JAX",
    "STL": "LA",
    "SL": "LA",
    "LAR": "LA",
    "ARZ": "ARI",
    "BLT": "BAL",
    "CLV": "CLE",
    "HST": "HOU",
    "SD": "LAC",
    "OAK": "LV",
}

# Quarterback alignments.
FORMATIONS = {"P": "PISTOL", "S": "SHOTGUN", "U": "UNDER CENTER"}

# Pass coverages.
COVERAGES = {
    "0": "COVER_0",
    "1": "COVER_1",
    "2": "COVER_2",
    "2M": "2_MAN",
    "3": "COVER_3",
    "4": "COVER_4",
    "6": "COVER_6",
    "9": "COVER_9",
    "C": "COMBO",
    "N": "BLOWN",
}

# Games that remain in the source schedule but will never be charted.
CANCELLED_GAMES = (6134,)

FIRST_CHARTING_SEASON = 2022
FIRST_PARTICIPATION_SEASON = 2023
PLAYERS_PER_SIDE = 11
