"""Rule-based PII detection using regular expressions and validators. Each search is linear in the text length."""

import re
import string
from collections.abc import Iterator

BASE_KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGIT_COUNT_RANGES = {
    "card": (12, 19),
    "phone": (9, 15),
    "national_id": (9, 9),
    "iban": (12, 32),
    "birth_date": (4, 8),
    "address": (1, 12),
}
_AT_SIGNS = ("@", "[at]", "(at)")
_MAX_NAME_WORDS = 6
_NOT_DIGIT = re.compile("[^0-9]")
_LUHN_DOUBLED_DIGITS = str.maketrans("0123456789", "0246813579")


def find_base_spans(text: str) -> list[tuple[int, int, str]]:
    """Return (start, end, kind) for each kind's leftmost non-overlapping matches, dropping any that fail validation."""
    spans = [(start, end, "email") for start, end in _find_emails(text)]
    for kind, pattern in _NUMBER_PATTERNS.items():
        spans += [
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid_value(kind, match[0])
        ]
    return spans


def is_valid_value(kind: str, value: str) -> bool:
    """Return whether ``value`` is valid for ``kind``. Kinds without a validation rule always pass."""
    digits = _NOT_DIGIT.sub("", value)
    if kind == "ip":
        octets = [
            octet.lstrip("0").zfill(3)
            for octet in value.split(".")
            if octet.isascii() and octet.isdigit()
        ]
        return len(octets) == 4 and all(
            len(octet) == 3 and octet <= "255" for octet in octets
        )
    if kind == "name":
        return len(set(value.split())) == len(value.split()) <= _MAX_NAME_WORDS
    if kind == "email":
        return any(sign in value for sign in _AT_SIGNS)
    min_digits, max_digits = _DIGIT_COUNT_RANGES.get(kind, (0, len(digits)))
    if not min_digits <= len(digits) <= max_digits:
        return False
    return (
        kind != "card"
        or sum(map(int, digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLED_DIGITS)))
        % 10
        == 0
    )


def has_multiple_values(kind: str, value: str) -> bool:
    """Return whether ``value`` exceeds the limits for a single value of ``kind``.

    A single repeated word is treated as spam rather than a list of names.
    """
    if kind == "name":
        return len(set(value.split())) > 1 and not is_valid_value(kind, value)
    if kind == "ip":
        return value.count(".") > 3
    if kind == "email":
        return (
            sum(any(sign in word for sign in _AT_SIGNS) for word in value.split()) > 1
        )
    return (
        kind in _DIGIT_COUNT_RANGES
        and len(_NOT_DIGIT.sub("", value)) > _DIGIT_COUNT_RANGES[kind][1]
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning outwards from each @ to avoid attempting a match at every character."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        if start < domain.start():
            yield start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()
