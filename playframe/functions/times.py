"""Date and timestamp expressions. All use UTC regardless of the session time zone."""

from playframe.functions.sql import let

_DATE = r"\d{1,2}[/-]\d{1,2}[/-](?!0000)(\d{4}|\d{2})"
_CLOCK_24 = r"([01]?\d|2[0-3]):[0-5]\d:[0-5]\d"
_CLOCK_12 = r"(0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M"

SECONDS_PER_DAY = 86_400


def parse_month_first(text: str) -> str:
    """Read ``9/8/2023 13:02:03`` or ``09-08-23 1:02:03 PM``; other text and impossible dates give null."""
    year = "int(piece[2]) + if(length(piece[2]) = 2, 2000, 0)"
    hour = "if(size(piece) = 6, int(piece[3]), int(piece[3]) % 12 + if(piece[6] = 'PM', 12, 0))"
    timestamp = f"""try_make_timestamp(
        {year}, int(piece[0]), int(piece[1]), {hour}, int(piece[4]), int(piece[5]), 'UTC')"""
    parsed = let("piece", f"split({text}, '[-/ :]')", timestamp)
    return rf"if({text} RLIKE r'^{_DATE} ({_CLOCK_24}|{_CLOCK_12})\z', {parsed}, NULL)"


def period_number(timestamp: str, period_seconds: int) -> str:
    """Return the number of complete periods of the given length between the Unix epoch and ``timestamp``."""
    return f"floor(unix_seconds({timestamp}) / {period_seconds})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_number(timestamp, SECONDS_PER_DAY)}))"
