"""Text cleaning."""

import re
import string
from collections.abc import Collection, Iterable, Mapping

from playframe.functions.sql import literal

# Regex character class that covers Latin, Greek and Cyrillic text and excludes whitespace.
_WORD_CHARACTER = r"[!-~\u00a1-\u167f]"


def blank_to_null(text: str) -> str:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return f"if({text} = '', NULL, {text})"


def remove_line_feeds(text: str) -> str:
    """Remove line feeds without inserting spaces. Carriage returns are preserved."""
    return f"replace({text}, chr(10), '')"


def squish(text: str) -> str:
    """Collapse consecutive Unicode whitespace into a single space and trim both ends."""
    return rf"trim(regexp_replace({text}, r'(?U)\s+', ' '))"


def has_content(text: str) -> str:
    """Check whether ``text`` contains a non-whitespace character, and so is non-empty after ``squish``."""
    return rf"(ascii({text}) BETWEEN 33 AND 126 OR {text} RLIKE r'(?U)\S')"


def contains_any(text: str, substrings: Iterable[str]) -> str:
    """Check whether ``text`` contains any of the substrings."""
    return (
        "("
        + " OR ".join(
            f"contains({text}, {literal(substring)})" for substring in substrings
        )
        + ")"
    )


def replace_in_order(text: str, replacements: Mapping[str, str]) -> str:
    """Apply substring replacements in order, each in a single pass over the previous result."""
    for old, new in replacements.items():
        text = f"replace({text}, {literal(old)}, {literal(new)})"
    return text


def tidy(text: str, replacements: Mapping[str, str]) -> str:
    """Apply ``replace_in_order``, then ``squish``. Most values are already clean and skip both after one check."""
    return f"if({_is_clean(text, replacements)}, {text}, {squish(replace_in_order(text, replacements))})"


def clean_text_array(text_array: str, replacements: Mapping[str, str]) -> str:
    """Apply ``tidy`` to each array element. Most arrays skip this after one check of the concatenated elements."""
    all_clean = _is_clean(f"concat_ws(' ', {text_array})", replacements)
    return f"if({all_clean}, {text_array}, transform({text_array}, item -> {tidy('item', replacements)}))"


def _is_clean(text: str, substrings: Collection[str]) -> str:
    """Check that the text consists of words separated by single spaces and contains none of the substrings."""
    safe_chars = set(string.ascii_letters + string.digits) - {
        substring[0] for substring in substrings
    }
    # Java's regex engine is fastest on a greedy character class, so only other characters are checked individually.
    safe_pattern = f"(?>[{''.join(sorted(safe_chars))}]*)"
    space_pattern = (
        _negative_lookahead(
            ["  ", *(substring for substring in substrings if substring[0] == " ")]
        )
        + r" (?!\z)"
    )
    pattern = rf"^(?! ){safe_pattern}(?:\z|(?:(?:{space_pattern}|{_negative_lookahead(substrings)}{_WORD_CHARACTER}){safe_pattern})++\z)"
    return f"{text} RLIKE {literal(pattern)}"


def _negative_lookahead(substrings: Iterable[str]) -> str:
    return f"(?!{'|'.join(map(re.escape, substrings))})"
