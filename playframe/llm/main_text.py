"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, WWW 2009).

Words have positive weights and tags negative ones. Each weight is learnt from labelled pages as the log odds that a
token type belongs to the main content. A single pass then finds the contiguous token span with the highest score.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from playframe.llm.corpus import limit_arrow_batches, sanitize_text
from playframe.llm.markup import (
    UNMARKED,
    Token,
    extract_readable_tokens,
    tokenize_html,
    assign_zones,
)

# Keyed by (is_text, zone, token type). A token type of None is the fallback for all other types.
Weights = Mapping[tuple[bool, str, str | None], float]

# Minimum word weight and maximum tag weight, chosen so that a one-word paragraph still offsets its enclosing tags.
_LEAST_WORD, _LEAST_TAG = 0.001, -0.01
_MIN_OCCURRENCES = 20
_MAX_WEIGHTS = 10_000

_COUNTS_TYPE = pa.struct(
    {
        "is_text": pa.bool_(),
        "zone": pa.string(),
        "sort": pa.string(),
        "main": pa.bool_(),
        "n": pa.int64(),
    }
)


def fit_token_weights(*labelled_dfs: DataFrame, max_pages: int = 150) -> Weights:
    """Fit token weights on ``html`` pages whose main content spans the character range [``start``, ``end``).

    Samples at most ``max_pages`` from each DataFrame by hash to balance the datasets. Rows with nulls are ignored.
    Every token is also counted in the ``UNMARKED`` zone, which provides weights for pages without article markup.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for html, start, end in zip(*batch.to_pydict().values()):
                tokens = list(tokenize_html(html))
                for token, assigned_zone in zip(tokens, assign_zones(tokens)):
                    for zone, token_type in product(
                        {assigned_zone, UNMARKED}, (token.sort, None)
                    ):
                        counts[
                            token.is_text,
                            zone,
                            token_type,
                            start <= token.position < end,
                        ] += token.count
        yield pa.RecordBatch.from_struct_array(
            pa.array([(*key, n) for key, n in counts.items()], _COUNTS_TYPE)
        )

    counts = Counter()
    for df in labelled_dfs:
        pages = df.dropna(subset=["html", "start", "end"]).select(
            sanitize_text("html").alias("html"), "start", "end"
        )
        sampled = (
            pages.withColumn("rank", F.xxhash64("html", "start", "end"))
            .orderBy("rank")
            .limit(max_pages)
        )
        counts_df = sampled.drop("rank").mapInArrow(
            count_tokens, from_arrow_type(_COUNTS_TYPE)
        )
        counts.update(
            {
                row[:-1]: row.n
                for row in counts_df.orderBy(F.desc("n"), "sort")
                .limit(_MAX_WEIGHTS)
                .collect()
            }
        )
    return _compute_log_odds(counts)


def extract_main_text(
    pages: DataFrame, weights: Weights, output: str = "text"
) -> DataFrame:
    """Add the main text of the full ``html``, with character references decoded and whitespace collapsed.

    Elements marked as boilerplate (menus, adverts, forms, reader comments) are excluded, even within the
    highest-scoring span. Forms and sidebar containers are included only if the page has no body text outside them.
    Ties resolve to the first span. Null pages, empty pages and pages without main text produce an empty string. All
    rows, including duplicates, and all input columns are preserved; an existing ``output`` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract_udf(column: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py(), weights) for html in column), pa.string()
        )

    limit_arrow_batches(pages.sparkSession)
    return pages.withColumn(output, extract_udf(sanitize_text("html")))


def extract_page_text(html: str, weights: Weights) -> str:
    """Return the text of a page's highest-scoring span. Missing weights default to 1 for words and -1 for tags."""

    def score_token(token: Token, zone: str) -> float:
        default_weight = weights.get(
            (token.is_text, zone, None), 1 if token.is_text else -1
        )
        return token.count * weights.get(
            (token.is_text, zone, token.sort), default_weight
        )

    tokens = extract_readable_tokens(html)
    span = find_max_subarray(map(score_token, tokens, assign_zones(tokens)))
    return " ".join("".join(token.text for token in tokens[span]).split())


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice using Kadane's algorithm, or an empty slice if no sum is positive."""
    best_span = slice(0, 0)
    best_total = 0
    start = 0
    total = 0
    for position, score in enumerate(scores):
        if total <= 0:
            start, total = position, 0
        total += score
        if total > best_total:
            best_span = slice(start, position + 1)
            best_total = total
    return best_span


def _compute_log_odds(counts: Counter) -> Weights:
    weights = {}
    for key in {key[:-1] for key in counts}:
        main_count = counts[*key, True]
        other_count = counts[*key, False]
        if main_count + other_count >= _MIN_OCCURRENCES:
            log_odds = math.log((main_count + 1) / (other_count + 1))
            weights[key] = (
                max(log_odds, _LEAST_WORD) if key[0] else min(log_odds, _LEAST_TAG)
            )
    return weights
