"""File operations using the Hadoop FileSystem API, so they work on any storage Spark can read."""

import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that paths can be compared."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_modification_time(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List paths matching a glob pattern, including those that Spark's readers treat as hidden."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


class TemporaryFolder:
    """A uniquely named folder in ``parent``, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self._file_system, self._located = _resolve_path(
            spark, f"{parent}/courtbook-{uuid.uuid4().hex}"
        )
        self._file_system.mkdirs(self._located)
        self._file_system.deleteOnExit(self._located)
        self.path: str = self._located.toString()

    def remove(self) -> None:
        self._file_system.delete(self._located, True)
        self._file_system.cancelDeleteOnExit(self._located)
