"""I/O for fetched responses in their three landing formats: Parquet, JSON Lines and raw response body files."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from playframe.functions.sql import literal
from playframe.operators.columns import conform_to_schema, empty_table, named
from playframe.schemas import FEED_RESPONSES
from playframe.sources.csv_files import TIME_FORMAT
from playframe.sources.files import StoragePath


def read_response_log(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the response log from a Parquet table or a directory of JSON Lines files (one response per line)."""
    return spark.read.load(path, file_format, FEED_RESPONSES, mode="FAILFAST").select(
        *FEED_RESPONSES.names
    )


def write_landing_responses(responses: DataFrame, path: str) -> None:
    """Write responses to a new landing directory as JSON Lines, partitioned by endpoint, season and week."""
    responses.write.partitionBy("endpoint", "req_year", "req_week").json(
        path, timestampFormat=TIME_FORMAT
    )


def read_response_files(
    spark: SparkSession, base_path: str, endpoint: str, fetched_at: datetime
) -> DataFrame:
    """Read a directory in which each ``.json`` file holds one response body.

    Partition directories encode the request parameters, e.g. ``req_year=2024/req_week=3`` or ``req_gid=6001``, and
    support partition pruning. Other subdirectories are ignored. The response id is a hash of the file path.
    """
    if not StoragePath(spark, base_path).exists():
        raise FileNotFoundError(f"there is no folder {base_path}")
    # Spark supports only one partition layout per read.
    layouts = [
        f"{base_path}/{pattern}"
        for pattern in ("*.json", "req_year=*", "req_week=*", "req_gid=*")
    ]
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.json", basePath=base_path
    )
    file_dfs = (
        reader.load(path) for path in layouts if StoragePath(spark, path).has_match()
    )
    response_dfs = (_as_responses(files, endpoint, fetched_at) for files in file_dfs)
    return reduce(DataFrame.union, response_dfs, empty_table(spark, FEED_RESPONSES))


def _as_responses(files: DataFrame, endpoint: str, fetched_at: datetime) -> DataFrame:
    request_exprs = {
        name: name if name in files.columns else "NULL"
        for name in ("req_gid", "req_year", "req_week")
    }
    columns = named(
        response_id="xxhash64(path)",
        endpoint=literal(endpoint),
        **request_exprs,
        fetched_at=literal(fetched_at),
        landed_at="modificationTime",
        status="200",
        body="content",
    )
    return conform_to_schema(files.select(*columns), FEED_RESPONSES)
