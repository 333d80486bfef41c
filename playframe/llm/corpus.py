"""Corpus table schemas and helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playframe.operators.columns import conform_to_schema

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# 128-bit content hash. Exact duplicates share it, and it works as a join key even when ids are null or duplicated.
TEXT_KEY = "unhex(left(sha2(coalesce(text, ''), 256), 32))"

# The 20% holdout split, which no model is trained on. It includes all documents with a null id.
IS_HOLDOUT = "coalesce(crc32(CAST(doc_id AS string)) % 5 = 0, true)"

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and enforce its declared schema."""
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"),
        StructType.fromDDL(TABLES[name]),
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at 4 MB, unless the session already sets a limit.

    Spark defaults to 64 MB, and every task holds several copies of a batch off-heap. DataFrames are evaluated
    lazily, so the setting must remain in place.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "4m")


def sanitize_text(column: str = "text") -> Column:
    """Make a text column safe for Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    name = unique_column_name(df, "_fields")
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def join_on_text_key(docs: DataFrame, lookup: DataFrame, name: str) -> DataFrame:
    """Left join a (text key, value) lookup table with unique keys, adding column ``name`` (null if unmatched).

    Both sides are shuffled only for this join, so adaptive execution can split partitions skewed by a heavily
    duplicated text. The text column itself is shuffled only if it is used downstream.
    """
    docs = docs.drop(name)
    key = unique_column_name(docs, "_text_key")
    keyed = docs.withColumn(key, F.expr(TEXT_KEY))
    lookup_key = unique_column_name(keyed, key)
    return keyed.join(
        lookup.toDF(lookup_key, name), F.expr(f"{key} <=> {lookup_key}"), "left"
    ).drop(key, lookup_key)
