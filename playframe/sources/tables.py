"""Readers for the input tables, each stored as a Parquet file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from playframe.operators.columns import conform_to_schema
from playframe.schemas import TABLES
from playframe.sources.files import StoragePath


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and conform it to its declared schema."""
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), TABLES[name]
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each of the named tables with ``read_table``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_deliveries(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read each Parquet file or subfolder of ``folder`` as a separate DataFrame with its own schema."""
    names = [
        name
        for name in StoragePath(spark, folder).names()
        if not name.startswith(("_", "."))
    ]
    return [spark.read.parquet(f"{folder}/{name}") for name in names]
