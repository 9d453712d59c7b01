"""Versioned Parquet tables with idempotent writes, safe for retried or interrupted batches.

Each write goes to a new folder named after its version, such as a micro-batch id, and is committed
once Spark writes the ``_SUCCESS`` marker. A version written twice is read once. Nothing is
overwritten, so the table stays readable during writes. Each table must have a single writer.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, pmod, regexp_extract, struct
from pyspark.sql.types import IntegerType, StructField, StructType

from landfall.operators.joins import lookup_join
from landfall.storage import hadoop

SNAPSHOT_INTERVAL = 32

_VERSION_FOLDER_PATTERN = r"/(\d{12})-[0-9a-f]{32}/[^/]*$"
_KEY_BUCKETS = 4096


@dataclass(frozen=True)
class AppendTable:
    """An append-only table in which each version adds rows."""

    spark: SparkSession
    root: str
    schema: StructType | str

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df`` to the table as ``version``."""
        _write_version(df, self.root, version)

    def read(self) -> DataFrame:
        """Return the rows of all committed versions."""
        folders = _list_committed_versions(self.spark, self.root).values()
        return self.spark.read.schema(self.schema).parquet(*folders)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, in which each version upserts rows.

    Versions are consecutive from 0. Most store only a delta. Every ``snapshot_every``-th stores a
    full snapshot and starts a new generation folder, so a read scans one generation and older ones
    can be left to the store's lifecycle rules. Files are sorted by a hash bucket of the key to
    enable data skipping for key lookups.

    Attributes:
        keys: The key columns, compared with null-safe equality.
        precedence: Ordering columns for deduplication; each key keeps the row with the greatest
            value. On a tie, or if no columns are given, the latest version is kept.
        snapshot_every: The number of versions per generation. Fixed for the life of the table.
    """

    spark: SparkSession
    root: str
    schema: StructType | str
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    snapshot_every: int = SNAPSHOT_INTERVAL

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Upsert ``changes`` as ``version``, on top of the preceding versions.

        Without a ``precedence``, ``changes`` must have at most one row per key.
        """
        prior_versions = self._versions(before=version)
        if prior_versions and version % self.snapshot_every == 0:
            versioned_changes = changes.withColumn("_version", lit(version))
            changes = self._winners(
                self._scan(prior_versions).unionByName(versioned_changes)
            )
        elif self.precedence:
            changes = self._winners(changes.withColumn("_version", lit(version)))
        sorted_df = changes.withColumn("_bucket", self._bucket()).sortWithinPartitions(
            "_bucket"
        )
        _write_version(sorted_df, self._generation(version), version)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as of the version preceding ``before``."""
        versions = self._versions(before)
        df = self._scan(versions)
        return self._winners(df) if len(versions) > 1 else df.drop("_version")

    def read_keys(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, for the keys in ``keys_df``. The scan filters out other buckets."""
        versions = self._versions(before)
        if not versions:
            return self._scan(versions).drop("_version")
        buckets = [
            bucket for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        ]
        keys = keys_df.select(*self.keys).distinct()
        return self._winners(
            lookup_join(self._scan(versions, buckets), keys, self.keys, "left_semi")
        )

    def next_version(self) -> int:
        """Return the version that follows the last committed one."""
        return max(self._versions(before=None), default=-1) + 1

    def _generation(self, version: int) -> str:
        return (
            f"{self.root.rstrip('/')}/generation-{version // self.snapshot_every:012d}"
        )

    def _versions(self, before: int | None) -> dict[int, str]:
        if before is not None:
            versions = _list_committed_versions(
                self.spark, self._generation(max(before - 1, 0))
            )
            if before > 0 and before - 1 not in versions:
                raise LookupError(
                    f"{self.root} lacks version {before - 1}, so rows would be lost"
                )
            return {
                version: folder
                for version, folder in versions.items()
                if version < before
            }
        for generation in reversed(
            hadoop.glob(self.spark, f"{self.root}/generation-*")
        ):
            if versions := _list_committed_versions(self.spark, generation):
                return versions
        return {}

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.keys), lit(_KEY_BUCKETS))

    def _scan(
        self, versions: dict[int, str], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        fields = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        file_schema = StructType([*fields, StructField("_bucket", IntegerType())])
        df = self.spark.read.schema(file_schema).parquet(*versions.values())
        if buckets is not None:
            # Rows written before bucketing was introduced have a null bucket.
            bucket_list = ", ".join(map(str, buckets)) or "NULL"
            df = df.filter(f"_bucket IN ({bucket_list}) OR _bucket IS NULL")
        version = regexp_extract(
            "_metadata.file_path", _VERSION_FOLDER_PATTERN, 1
        ).cast("bigint")
        return df.withColumn("_version", version).drop("_bucket")

    def _winners(self, df: DataFrame) -> DataFrame:
        columns = df.drop("_version").columns
        values = struct(*(name for name in columns if name not in self.keys))
        latest = max_by(values, struct(*self.precedence, "_version")).alias("_winner")
        return (
            df.groupBy(*self.keys)
            .agg(latest)
            .select(*self.keys, "_winner.*")
            .select(*columns)
        )


def _write_version(df: DataFrame, parent: str, version: int) -> None:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(f"{parent.rstrip('/')}/{version:012d}-{uuid.uuid4().hex}")


def _list_committed_versions(spark: SparkSession, parent: str) -> dict[int, str]:
    return {
        int(match[1]): marker.removesuffix("/_SUCCESS")
        for marker in hadoop.glob(spark, f"{parent}/*/_SUCCESS")
        if (match := re.search(_VERSION_FOLDER_PATTERN, marker))
    }
