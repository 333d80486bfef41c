"""Brute-force reference implementations used to verify the operators."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np


def connected_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: node for node in ids}
    while any(components[a] != components[b] for a, b in edges):
        for a, b in edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_rows(
    texts: dict[int, str | None], width: int, threshold: str
) -> list[tuple]:
    """Return (id, shingle count, component id, degree) for each text in the Jaccard similarity graph."""
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if not sets[a].isdisjoint(sets[b])
        and len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b])
    ]
    components = connected_components(list(sets), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (doc_id, len(sets[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in sets
    )


def cosine_rows(
    vectors: np.ndarray, labels: np.ndarray, threshold: float
) -> list[tuple]:
    """Return (row index, degree, component id) for each vector in the per-label cosine similarity graph."""
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (normalized @ normalized.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    components = connected_components(
        list(range(len(normalized))), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (row, int(adjacency[row].sum()), components[row])
        for row in range(len(normalized))
    ]


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    return _find_validated_spans(
        text,
        assign=(f"(?ai){assignment_pattern}", lambda match: len(match[2]) >= 12),
        access=("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
        hex=("[0-9a-f]+", lambda match: len(match[0]) >= 16),
    )


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(match: re.Match) -> list[int]:
        return [int(character) for character in match[0] if character.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + index % 2), 10))
                for index, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    return _find_validated_spans(
        text,
        email=(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ip=(
            r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        card=(
            "[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(get_digits(match)) <= 19
            and is_luhn_valid(get_digits(match)),
        ),
        phone=(
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(get_digits(match)) <= 15,
        ),
    )


def span_digest(spans: list[tuple[str, int, int]]) -> str:
    return hashlib.sha256(
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
    ).hexdigest()


def first_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Return (bin, offset) for each item using first-fit decreasing bin packing."""
    bin_loads, placements = defaultdict(int), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_id = next(
            n for n in range(len(lengths)) if bin_loads[n] + lengths[item] <= capacity
        )
        placements[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += lengths[item]
    return [placements[item] for item in range(len(lengths))]


def _find_validated_spans(
    text: str | None, **detectors: tuple
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
