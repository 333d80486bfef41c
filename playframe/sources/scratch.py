"""Scratch storage in the cluster's shared checkpoint directory."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from playframe.session import session_settings
from playframe.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder accessible to all executors. It is retained until the application exits."""
    return _create_temp_folder(spark, label).path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so they are computed once and survive executor loss.

    Unlike a checkpoint, Parquet allows downstream column pruning and gives the planner accurate size statistics.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def materialized(
    rows: DataFrame, label: str, reader: SparkSession
) -> Iterator[DataFrame]:
    """Streaming variant of ``materialize`` that reads the copy in the ``reader`` session and deletes it on exit."""
    folder = _create_temp_folder(reader, label)
    try:
        yield _write_and_read_back(rows, folder.path, reader)
    finally:
        folder.remove()


class ScratchTables:
    """Manages materialized intermediate results. Each is deleted on release or when the ``with`` block exits."""

    def __init__(self, label: str):
        self._label = label
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._folders)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and track the result for cleanup."""
        folder = _create_temp_folder(rows.sparkSession, self._label)
        materialized_df = _write_and_read_back(rows, folder.path)
        self._folders[materialized_df] = folder
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by ``keep``. They must not be read afterwards."""
        for df in dfs:
            self._folders.pop(df).remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which shuffle files are deleted when their query ends, not on garbage collection.

    For a chain of materialized steps, peak disk usage is then that of the largest step rather than their sum.
    """
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _write_and_read_back(
    rows: DataFrame, folder: str, reader: SparkSession | None = None
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return (
        (reader or rows.sparkSession).read.schema(rows.schema).parquet(f"{folder}/rows")
    )


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return TemporaryFolder(spark, _get_scratch_root(spark), f"playframe-{label}")


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()
