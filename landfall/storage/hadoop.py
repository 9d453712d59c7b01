"""Thin wrappers for file system calls through Spark's Hadoop connectors.

PySpark has no public API for these, so this module is the only one that accesses the JVM directly.
"""

import uuid
from contextlib import closing
from typing import Self

from pyspark.sql import SparkSession


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


def _get_fs_and_path(spark: SparkSession, uri: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(_get_hadoop_conf(spark)), path


def get_conf_value(spark: SparkSession, key: str) -> str | None:
    """Return the session's effective value of a Hadoop setting, or ``None`` if unset or empty."""
    return _get_hadoop_conf(spark).get(key) or None


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return ``uri`` with the scheme and absolute path that Spark resolves it to."""
    file_system, path = _get_fs_and_path(spark, uri)
    return file_system.makeQualified(path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return sorted URIs matching ``pattern``, including hidden ones. Meant for small folders."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def is_file(spark: SparkSession, uri: str) -> bool:
    """Return whether ``uri`` is a file, without glob expansion."""
    file_system, path = _get_fs_and_path(spark, uri)
    return file_system.isFile(path)


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    with closing(TextWriter(spark, uri)) as writer:
        writer.write(text)


class TextWriter:
    """A writer for a new UTF-8 file. Fails if the file already exists."""

    def __init__(self, spark: SparkSession, uri: str):
        file_system, path = _get_fs_and_path(spark, uri)
        self._stream = file_system.create(path, False)

    def write(self, text: str) -> None:
        """Append ``text``."""
        self._stream.write(text.encode())

    def close(self) -> None:
        """Flush and close the file."""
        self._stream.close()


class TemporaryFolder:
    """A uniquely named folder under ``parent``, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._path = _get_fs_and_path(
            spark, f"{parent.rstrip('/')}/{self.name}"
        )
        self.uri = self._file_system.makeQualified(self._path).toString()
        if not self._file_system.mkdirs(self._path):
            raise OSError(f"cannot make the folder {self.uri}")
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()
