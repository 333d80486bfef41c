"""Lenient numeric parsing. Invalid values become null instead of failing the job."""

from playframe.functions.sql import let

# Capture groups: sign, integer digits, fraction digits, exponent. At least one digit precedes the exponent.
_DECIMAL = r"r'^\s*([+-]?)(?=\.?\d)(\d*)(?:\.(\d*))?(?:[eE]([+-]?\d+))?\s*\z'"

# No signed 64-bit integer has this many digits.
_OVERFLOW_DIGITS = 20


def parse_lenient_integer(text: str, sql_type: str = "int") -> str:
    """Parse a decimal number and truncate it toward zero.

    A sign, a fraction, an exponent and surrounding ASCII whitespace are allowed; ``true`` and ``false``
    map to 1 and 0. Any other input returns null, as does a value that overflows ``sql_type``.
    """
    return rf"""CASE
        WHEN {text} = '0' THEN 0
        WHEN {text} = '1' THEN 1
        WHEN {text} RLIKE r'^\d+\z' THEN try_cast({text} AS {sql_type})
        WHEN {text} = 'false' THEN 0
        WHEN {text} = 'true' THEN 1
        WHEN {text} RLIKE {_DECIMAL} THEN try_cast({_extract_integer_part(text)} AS {sql_type})
    END"""


def parse_lenient_boolean(text: str) -> str:
    """Cast the result of ``parse_lenient_integer`` to boolean: 0 is false, nonzero is true and null stays null."""
    return f"CAST({parse_lenient_integer(text)} AS boolean)"


def finite_or_null(number: str) -> str:
    """Replace infinite and NaN values with null."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def _extract_integer_part(text: str) -> str:
    """Extract the integer part by shifting the decimal point. A double would lose precision for IDs above 2**53."""
    sign, integer_part, fraction, exponent = (
        f"regexp_extract({text}, {_DECIMAL}, {group})" for group in (1, 2, 3, 4)
    )
    shift = f"if({exponent} = '', 0, double({exponent}))"
    decimal_position = f"int(least(greatest(length(digits) - length({fraction}) + {shift}, 0), {_OVERFLOW_DIGITS}))"
    significant_digits = f"trim(LEADING '0' FROM concat({integer_part}, {fraction}))"
    return let(
        "digits",
        significant_digits,
        f"concat({sign}, '0', rpad(digits, {decimal_position}, '0'))",
    )
