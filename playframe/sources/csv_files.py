"""Lossless reading and writing of UTF-8 CSV with a header row.

Nulls are written as empty fields and empty strings as ``""``, so no string is reserved as a null marker.
Whitespace, line breaks, quotes and backslashes round-trip unchanged.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"'}
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"

# Multiline CSV is not splittable (one task reads each file), so limit the file size.
ROWS_PER_FILE = 1_000_000


def csv_writer(df: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrameWriter:
    """Return a writer configured for the lossless CSV dialect. ``rows_per_file=0`` writes one file per task."""
    return df.write.format("csv").options(
        **_CSV_OPTIONS,
        lineSep="\n",
        timestampFormat=TIME_FORMAT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=rows_per_file,
    )


def write_ordered_csv(
    df: DataFrame,
    path: str,
    sort_column: str,
    columns: Sequence[str] = ("*",),
    single_file: bool = False,
) -> None:
    """Write CSV to a new directory, sorted by ``sort_column`` when the files are read in name order.

    ``single_file`` sends all rows through one task, so use it only for small tables.
    """
    if single_file:
        sorted_df = df.repartition(1).sortWithinPartitions(sort_column)
        rows_per_file = 0
    else:
        sorted_df = df.orderBy(sort_column)
        rows_per_file = ROWS_PER_FILE
    csv_writer(sorted_df.select(*columns), rows_per_file).save(path)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV with a header row, failing if the header or a value does not match ``schema``.

    If ``schema`` is omitted, types are inferred at the cost of a second pass. If ``line_end`` is omitted, the
    line separator is detected per file, which is useful for spreadsheets exported by other tools.
    """
    # The reader converts unquoted empty fields to this marker, then the marker to null. The default marker,
    # the empty string, would also turn quoted empty strings into null.
    null_marker = uuid.uuid4().hex
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=null_marker
    )
    return reader.csv(
        paths, schema, inferSchema=schema is None, enforceSchema=False, lineSep=line_end
    )
