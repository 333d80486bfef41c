"""Helpers for safely building SQL expression strings."""

from collections.abc import Iterable, Mapping
from datetime import datetime


def quoted(name: str) -> str:
    """Quote a column name so that dots and spaces are treated as part of the identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | datetime) -> str:
    """Convert a Python value to a SQL literal.

    Datetimes must be timezone-aware so that the result is independent of the session time zone.
    """
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        if value.utcoffset() is None:
            raise ValueError(f"{value} has no time zone")
        return f"TIMESTAMP '{value.isoformat()}'"
    return f"{value}D" if isinstance(value, float) else str(value)


def is_in(value: str, choices: Iterable[str | int | float]) -> str:
    """Build an ``IN`` predicate for ``value``, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(literal(choice) for choice in choices)
    return f"({value} IN ({in_list}))" if in_list else "false"


def recode(value: str, labels: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Map a value to its label by exact, case-sensitive match, falling back to ``otherwise``."""
    branches = " ".join(
        f"WHEN {literal(code)} THEN {literal(label)}" for code, label in labels.items()
    )
    return f"CASE {value} {branches} ELSE {otherwise} END"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def row_digest(columns: Iterable[str]) -> str:
    """Compute a 64-bit hash of the columns as a decimal that can be summed.

    A null flag is hashed with each column to distinguish nulls from values in any position.
    """
    hash_inputs = ", ".join(
        f"{quoted(name)}, {quoted(name)} IS NULL" for name in columns
    )
    return f"CAST(xxhash64({hash_inputs}) AS decimal(28))"


def join_matching_names(conditions: Mapping[str, str]) -> str:
    """Return the names whose condition is true as a comma-separated string, in input order."""
    name_exprs = ", ".join(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {name_exprs})"
