"""Synthetic texts and tables for the corpus tests."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.llm.corpus import TABLES
from tests.support import create_df

# Names that the operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """score _score lang_pred secrets _secrets leaks _leaks pii _pii licenses _sentence_names _fields
    node group key _text_key _text_key_ text_key _row_key _place component_id n_shingles words span spans n_spans
    characters gap n sentence stated rule run start length offset sequence_id owner repository hash position value
    a.b""".split()


def random_text(seed: int, n_words: int, alphabet: str = string.ascii_lowercase) -> str:
    """Generate random words, so that texts with different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def make_near_duplicate(text: str, n_edits: int, rng: random.Random) -> str:
    """Return a near-duplicate of ``text`` with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def documents(spark: SparkSession, texts: dict | list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ids and texts."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return create_df(
        spark,
        TABLES["documents"],
        [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in rows],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_documents(spark: SparkSession, text: str) -> DataFrame:
    """Create edge-case documents with null metadata and conflicting column names.

    ``text`` appears twice with id 1, once with a null id, and at the end of the very long document 4.
    Document 2 has null text and document 3 has empty text.
    """
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, ""),
        (4, f"{random_text(4, 60_000)}\n{text}"),
    ]
    null_columns = {
        name: F.nullif(name, name) for name in ("lang", "source", "n_chars")
    }
    return with_conflicting_columns(documents(spark, rows).withColumns(null_columns))


def preserves_other_columns(
    input_df: DataFrame, result_df: DataFrame, *replaced_cols: str
) -> bool:
    """Return whether each input or replaced column appears once and the other conflicting columns are unchanged."""
    passthrough_cols = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in replaced_cols
    ]
    values = {
        value for row in result_df.select(*passthrough_cols).collect() for value in row
    }
    return sorted(result_df.columns) == sorted(
        {*input_df.columns, *replaced_cols}
    ) and values == {"theirs"}
