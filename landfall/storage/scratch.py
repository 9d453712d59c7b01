"""Scratch folders and intermediate tables on the cluster's shared storage."""

import tempfile
from contextlib import AbstractContextManager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from landfall.session import session_defaults
from landfall.storage.hadoop import TemporaryFolder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _create_temp_folder(spark, label).uri


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage, survives executor loss, and provides size statistics for later
    joins. The table is deleted on application exit.
    """
    return ScratchTables().write(rows)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as it ends."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_defaults(spark, {conf_key: "true"})


class ScratchTables:
    """Intermediate tables that are deleted by :meth:`drop` or when a ``with`` block exits."""

    def __init__(self) -> None:
        self._folders: list[TemporaryFolder] = []

    def write(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``rows`` to a new folder on shared storage and read them back.

        The ``partition_by`` column comes last in the result, and filters on it prune partitions.
        """
        spark = rows.sparkSession
        folder = _create_temp_folder(spark, "table")
        self._folders.append(folder)
        with eager_shuffle_cleanup(spark):
            rows.write.parquet(folder.uri, "append", partition_by, compression="zstd")
        return spark.read.schema(rows.schema).parquet(folder.uri)

    def drop(self, keep_last: int = 0) -> None:
        """Delete the tables written so far, except for the ``keep_last`` most recent."""
        while len(self._folders) > keep_last:
            self._folders.pop(0).remove()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop()


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return TemporaryFolder(spark, _get_checkpoint_dir(spark), f"landfall-{label}")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
