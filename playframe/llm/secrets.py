"""Secret scanning that classifies values by their prevalence in the corpus, using only DataFrame functions.

Regexes find candidates, then distinct repositories and owners are counted per value hash across the corpus. A
value shared by many owners is treated as an example copied from documentation, while a random-looking value with
few owners is probably live. Only hashes and positions are shuffled or stored, never the raw values.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playframe.functions.sql import let, literal, is_in, quoted
from playframe.llm.corpus import TEXT_KEY, unique_column_name, join_on_text_key
from playframe.llm.spans import redact_spans
from playframe.operators.columns import named, with_columns
from playframe.operators.joins import lookup_join
from playframe.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A regex that captures a credential in group ``value_group``. Values shorter than ``shortest`` are rejected."""

    pattern: str
    value_group: int = 0
    shortest: int = 1


# Matches are always reported, regardless of verdict.
BASE_DETECTORS = {
    "assign": Detector(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": Detector(r"AKIA[A-Z0-9]{14,}"),
    "hex": Detector(r"[0-9a-f]{16,}"),
}

# Looser patterns, reported only when the verdict is live. The prefixes come from well-known token formats.
EXTRA_DETECTORS = {
    "prefixed": Detector(
        r"(?=[gxsAe])(?<!\w)(?:gh[pousr]_|glpat-|xox[abprs]-|sk[-_]|AIza|eyJ)[\w.-]{20,}"
    ),
    "url_password": Detector(r"://[^\s:/@]{1,100}:([^\s/@]{8,200})@", 1),
    "private_key": Detector(
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,})", 1
    ),
    "opaque": Detector(
        r"(?<![\w+/])(?=[\w+/]{32})(?=[a-zA-Z]*+\d)(?=[a-z\d]*+[A-Z])(?=[A-Z\d]*+[a-z])[\w+/]++=*"
    ),
}

_PLACEHOLDER_PATTERN = (
    r"(?i)example|placeholder|changeme|redacted|dummy|your[_.-]|x{6}|0{8}|12345678"
)
_MIN_DISTINCT_CHARS = 6


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    example_repositories: int = 10,
    example_owners: int = 5,
    output: str = "secrets",
) -> DataFrame:
    """Scan each ``text`` in full and add its credential spans, sorted by start offset and then detector order.

    A span covers the full match and has ``start``, ``end``, ``kind``, ``base``, ``n_repositories``, ``n_owners``
    and a ``verdict``: ``example`` if its value meets both the ``example_repositories`` and ``example_owners``
    thresholds, else ``placeholder`` if it looks like a dummy value, else ``live``. ``repository`` and ``owner``
    name the columns that identify a document's origin; null counts as one distinct value in each.

    Null or empty text has no spans. All rows and columns are preserved; an existing ``output`` column is
    overwritten. Duplicate rows get the same spans and do not inflate the counts.
    """
    findings = _find_secret_spans(
        docs, repository, owner, example_repositories, example_owners
    )
    return with_columns(
        join_on_text_key(docs, findings, output),
        **{output: f"coalesce({quoted(output)}, array())"},
    )


def redact_secrets(docs: DataFrame, marker: str = "<SECRET>", **options) -> DataFrame:
    """Replace the secrets found by ``scan_secrets`` with ``marker``, except for widely copied examples.

    All rows, columns and null texts are preserved. ``n_chars``, if present, is recomputed for redacted texts.
    """
    spans_col = unique_column_name(docs, "_secrets")
    to_redact = f"filter({spans_col}, span -> span.verdict <> 'example')"
    result = with_columns(
        scan_secrets(docs, output=spans_col, **options),
        text=redact_spans("text", to_redact, marker),
    )
    if "n_chars" in docs.columns:
        result = with_columns(
            result, n_chars=f"if(size({to_redact}) > 0, length(text), n_chars)"
        )
    return result.drop(spans_col)


def _find_secret_spans(
    docs: DataFrame,
    repository: str,
    owner: str,
    example_repositories: int,
    example_owners: int,
) -> DataFrame:
    """Return the sorted secret spans per text key, omitting texts with no findings."""
    detectors = BASE_DETECTORS | EXTRA_DETECTORS
    match_exprs = ", ".join(
        _detector_matches_expr(rank, kind, detector)
        for rank, (kind, detector) in enumerate(detectors.items())
    )
    texts = docs.select(
        *named(
            repository=quoted(repository),
            owner=quoted(owner),
            text="coalesce(text, '')",
        )
    )
    # Compute the key once per text rather than once per match.
    keyed = texts.selectExpr("*", f"{TEXT_KEY} AS text_key")
    matches = materialize(
        keyed.selectExpr(
            "text_key", "repository", "owner", f"inline(concat({match_exprs}))"
        ),
        "secrets",
    )

    occurrences = (
        matches.filter("accepted")
        .select("value_hash", "owner", "repository")
        .distinct()
    )
    per_owner = occurrences.groupBy("value_hash", "owner").count()
    prevalence = per_owner.groupBy("value_hash").agg(
        *named(n_repositories="sum(count)", n_owners="count(*)")
    )

    deduped = matches.drop("repository", "owner").distinct()
    with_offsets = with_columns(
        deduped,
        end="CAST(sum(gap + width) OVER (PARTITION BY text_key, rank ORDER BY n) AS int)",
    )
    classified = with_columns(
        lookup_join(
            with_offsets.filter("accepted"), prevalence, ["value_hash"], "inner"
        ),
        start="end - width",
        base=is_in("kind", BASE_DETECTORS),
        verdict=f"""CASE WHEN n_repositories >= {example_repositories} AND n_owners >= {example_owners} THEN 'example'
                         WHEN made_up THEN 'placeholder' ELSE 'live' END""",
    )
    span = "struct(start, end, kind, base, verdict, n_repositories, n_owners)"
    return (
        classified.filter("base OR verdict = 'live'")
        .groupBy("text_key")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(start, rank, {span} AS span))).span"
            )
        )
    )


def _detector_matches_expr(rank: int, kind: str, detector: Detector) -> str:
    """Build SQL for a detector's matches. Each has a ``width`` and preceding ``gap``; a running sum gives offsets."""
    pattern = literal(detector.pattern)
    match = f"""struct(
        {rank} AS rank, {literal(kind)} AS kind, n, length(gaps[n]) AS gap, length(wholes[n]) AS width,
        length(value) >= {detector.shortest} AS accepted,
        unhex(left(sha2(value, 256), 32)) AS value_hash,
        value RLIKE {literal(_PLACEHOLDER_PATTERN)}
            OR size(array_distinct(split(value, ''))) < {_MIN_DISTINCT_CHARS} AS made_up)"""
    matches = f"transform(regexp_extract_all(text, {pattern}, {detector.value_group}), (value, n) -> {match})"
    with_gaps = let("gaps", f"split(text, {pattern})", matches)
    return let(
        "wholes",
        f"regexp_extract_all(text, {pattern}, 0)",
        f"if(size(wholes) = 0, array(), {with_gaps})",
    )
