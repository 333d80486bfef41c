"""SparkSession configuration and a helper for running steps concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The feeds are highly compressed, so even a small input split takes significant work to process.
    "spark.sql.files.openCostInBytes": "256k",
    # Capturing the Python call site costs several JVM calls per column, and there are over a hundred slot columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Model fitting and streaming rerun the same plans, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master, memory and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("playframe")
        .config(map=SETTINGS | (overrides or {}))
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which each task keeps one file writer open per output partition.

    This avoids sorting the task's rows by partition first. Spark falls back to sorting from the 16th partition on.
    """
    return session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "16"})


def run_concurrently(*steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to make use of idle cores.

    Returns results in input order. If a step fails, its exception is raised after the other steps finish.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(SparkSession.active())(step))
            for step in steps
        ]
    return [future.result() for future in futures]
