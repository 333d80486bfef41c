"""Small statistical expressions shared by the reports."""

from collections.abc import Sequence


def true_rate(condition: str) -> str:
    """Aggregate to the fraction of non-null values that are true, or null if there are no non-null values."""
    return f"avg(int({condition}))"


def euclidean_distance(left: Sequence[str], right: Sequence[str]) -> str:
    """Compute the Euclidean distance between two points from their coordinates."""
    squared_diffs = (
        f"({a} - {b}) * ({a} - {b})" for a, b in zip(left, right, strict=True)
    )
    return f"sqrt({' + '.join(squared_diffs)})"
