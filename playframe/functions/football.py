"""Game keys, team codes and play labels."""

from playframe.codes import COVERAGES, FORMATIONS, TEAM_CODES
from playframe.functions.sql import recode
from playframe.functions.text import tidy

# Matches plays from scrimmage in the official play-by-play, excluding kicks and stoppages.
IS_SCRIMMAGE = "play_type IN ('pass', 'run')"


def normalize_team_code(code: str) -> str:
    """Map a team code to its current form, using exact matches only."""
    return recode(code, TEAM_CODES, otherwise=code)


def game_key(season: str, week: str, away: str, home: str) -> str:
    """Build the official game key, such as ``2023_01_JAX_LV``, or null if any component is null."""
    padded_week = f"if({week} BETWEEN 0 AND 9, concat('0', {week}), string({week}))"
    return f"concat({season}, '_', {padded_week}, '_', {normalize_team_code(away)}, '_', {normalize_team_code(home)})"


def clean_text(text: str) -> str:
    """Replace legacy team codes, including substring matches, then normalize whitespace.

    The published tables have always been cleaned this way, although it also turns the position ``SLB``
    into ``LAB``. ``quality.audits.audit_team_code_replacements`` lists every such case.
    """
    return tidy(text, TEAM_CODES)


def formation_label(code: str) -> str:
    """Return the published formation label, or null for an unknown code."""
    return recode(code, FORMATIONS)


def coverage_label(code: str) -> str:
    """Return the published coverage label, or null for an unknown code."""
    return recode(code, COVERAGES)


def route_label(route: str) -> str:
    """Uppercase a route and strip its route-tree numbers: ``8 - Post`` becomes ``POST``."""
    return f"upper(regexp_replace({route}, '(?<![0-9])[0-9]+ - ', ''))"
