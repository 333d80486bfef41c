"""SQL expressions over arrays of spans: structs with ``kind``, ``start`` and an exclusive ``end`` in code points."""

from collections.abc import Sequence

from pyspark.sql import Column

from playframe.functions.sql import let, literal
from playframe.operators.columns import named


def format_spans(spans: str) -> str:
    """Build SQL that formats spans as a comma-separated list of ``kind:start:end``."""
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def span_summary(spans: str, kinds: Sequence[str]) -> list[Column]:
    """Return columns with per-kind counts and a digest of the ``base`` spans, plus a formatted list of all spans."""
    counts = {
        f"n_{kind}": f"CAST(size(filter({spans}, span -> span.base AND span.kind = {literal(kind)})) AS bigint)"
        for kind in kinds
    }
    digest = f"sha2({format_spans(f'filter({spans}, span -> span.base)')}, 256)"
    return named(**counts, base_sha256=digest, spans=format_spans(spans))


def redact_spans(text: str, spans: str, marker: str) -> str:
    """Build SQL that replaces each covered range of ``text`` with ``marker``. Spans may overlap or be unsorted."""
    # With starts and ends sorted independently, no span covers the text between the n-th end and the (n+1)-th start.
    gap_bounds = f"""arrays_zip(
        array_prepend(sort_array(({spans}).end), 0), array_append(sort_array(({spans}).start), length({text})))"""
    segments = f"""transform({gap_bounds}, (gap, n) -> if(n IN (0, n_spans) OR gap.`0` < gap.`1`,
        array_join(slice(characters, gap.`0` + 1, gap.`1` - gap.`0`), ''), NULL))"""
    redacted = let(
        "n_spans", f"size({spans})", f"array_join({segments}, {literal(marker)})"
    )
    characters = f"split({text}, '')"
    return f"if(size({spans}) > 0, {let('characters', characters, redacted)}, {text})"
