"""Split a run of words tagged with the same PII kind into individual values."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from playframe.llm.pii_patterns import has_multiple_values, is_valid_value

OPENING_PUNCTUATION = "\"'<[{"

# A full stop after a single letter marks an initial, so it is not a delimiter.
_PART = re.compile(r"(?:[^,;|!?.\r\n]++|\.(?!\s)|(?<!\w\w)\.)++")
_WORD = re.compile(r"[^\s/]+")
_SHAPES = str.maketrans(
    string.digits + string.ascii_uppercase, "0" * 10 + "X" * 26, string.ascii_lowercase
)

# Word count of the longest possible value: an IBAN with a space between every character.
_MAX_SEGMENTS = 34


class _Segment(NamedTuple):
    """An indivisible span of text. ``opens`` is true if it looks like the start of a value."""

    start: int
    end: int
    opens: bool


def find_valid_spans(
    kind: str, text: str, start: int, end: int
) -> list[tuple[int, int]]:
    """Return the spans of valid ``kind`` values between ``start`` and ``end``.

    Values are split on line breaks and delimiters, unless the parts are only valid together, as in ``May 3, 1980``.
    A part that contains multiple values is split further at word boundaries.
    """

    def is_single_value(span_start: int, span_end: int) -> bool:
        return is_valid_value(
            kind, text[span_start:span_end]
        ) and not has_multiple_values(kind, text[span_start:span_end])

    parts = list(_iter_trimmed_matches(_PART, text, start, end))
    if all(is_single_value(*part) for part in parts):
        return parts
    if is_single_value(parts[0][0], parts[-1][1]):
        return [(parts[0][0], parts[-1][1])]
    return _select_best_spans(
        kind,
        text,
        [segment for part in parts for segment in _split_segments(kind, text, *part)],
    )


def _iter_trimmed_matches(
    pattern: re.Pattern, text: str, start: int, end: int
) -> Iterator[tuple[int, int]]:
    for match in pattern.finditer(text, start, end):
        value = match[0].lstrip(OPENING_PUNCTUATION + string.whitespace)
        value_start = match.end() - len(value)
        value = value.rstrip(string.punctuation + string.whitespace)
        if value:
            yield value_start, value_start + len(value)


def _split_segments(kind: str, text: str, start: int, end: int) -> Iterator[_Segment]:
    """Split a multi-value span into words and flag those likely to start a value. Other spans are yielded whole.

    Values in a list tend to start with the same word shape, and names tend to have two words, excluding initials.
    """
    if not has_multiple_values(kind, text[start:end]):
        yield _Segment(start, end, True)
        return
    first_shape, n_words = None, 0
    for word_start, word_end in _iter_trimmed_matches(_WORD, text, start, end):
        shape = text[word_start:word_end].translate(_SHAPES)
        is_full_word = word_end - word_start > 1
        shape = shape[:1] if kind == "address" else shape
        first_shape = first_shape or shape
        yield _Segment(
            word_start,
            word_end,
            (
                is_full_word and n_words % 2 == 0
                if kind == "name"
                else shape == first_shape
            ),
        )
        n_words += is_full_word


def _select_best_spans(
    kind: str, text: str, segments: list[_Segment]
) -> list[tuple[int, int]]:
    """Merge segments into valid spans using dynamic programming.

    Minimises the number of uncovered characters, breaking ties by the fewest mismatches with the ``opens`` flags.
    """
    costs = [(0, 0)] * (len(segments) + 1)
    ends = [None] * len(segments)
    for first, segment in reversed(list(enumerate(segments))):
        n_uncovered, mismatches = costs[first + 1]
        costs[first], span_mismatches = (
            n_uncovered + segment.end - segment.start,
            mismatches,
        ), 0
        for last in range(first, min(first + _MAX_SEGMENTS, len(segments))):
            value = text[segment.start : segments[last].end]
            if has_multiple_values(kind, value):
                break
            span_mismatches += segments[last].opens != (last == first)
            n_uncovered, mismatches = costs[last + 1]
            if (cost := (n_uncovered, mismatches + span_mismatches)) < costs[
                first
            ] and is_valid_value(kind, value):
                costs[first], ends[first] = cost, segments[last].end
    spans = []
    for segment, end in zip(segments, ends):
        if end and (not spans or spans[-1][1] <= segment.start):
            spans.append((segment.start, end))
    return spans
