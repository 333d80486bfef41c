"""File operations on any filesystem accessible to Spark, using the session's Hadoop configuration."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._system, self._path = _resolve(spark, path)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def parent_and_name(self) -> tuple[str, str]:
        qualified_path = self._system.makeQualified(self._path)
        return (
            qualified_path.getParent().toString().rstrip("/"),
            qualified_path.getName(),
        )

    def has_match(self) -> bool:
        """Return whether this path matches anything when treated as a glob pattern."""
        return bool(self._system.globStatus(self._path))

    def data_sizes(self) -> list[int]:
        """Return the size in bytes of each file under this directory, skipping hidden and metadata files."""
        files = self._system.listFiles(self._path, True)
        sizes = []
        while files.hasNext():
            file_status = files.next()
            if not file_status.getPath().getName().startswith(("_", ".")):
                sizes.append(file_status.getLen())
        return sizes

    def partitions(self, column: str) -> list[str]:
        """Return the partition values from subdirectories named ``<column>=<value>``."""
        return [
            name.removeprefix(f"{column}=")
            for name in self.names()
            if name.startswith(f"{column}=")
        ]

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def move_to(self, target: str) -> None:
        """Move to ``target`` with a single rename. Raises ``FileExistsError`` instead of overwriting."""
        destination = StoragePath(self._spark, target)
        self._system.mkdirs(destination._path.getParent())
        if destination.exists() or not self._system.rename(
            self._path, destination._path
        ):
            raise FileExistsError(f"cannot move {self._text} to {target}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Atomically create a small file. Raises ``FileExistsError`` if it already exists."""
        temp_file = StoragePath(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self._text)


class TemporaryFolder:
    """A uniquely named temporary directory in ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._path = _resolve(spark, self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
