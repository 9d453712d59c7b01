"""Maintain the latest record for each id by upserting batches from the append-only feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from landfall.sinks.versioned import SNAPSHOT_INTERVAL, KeyedTable

_RECENCY_COLUMNS = ("timestamp", "landed_at", "file_id", "row_no")


class LatestRecordsTable:
    """A table of the latest record per id, by ``timestamp`` (null is oldest), then arrival order.

    Recency depends on row values and not batch order, so merges are idempotent and can run in any
    order. A merge writes only its own rows, which become visible once it completes. Every
    ``snapshot_every``-th merge writes a full snapshot to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        self._latest = KeyedTable(
            spark, f"{root}/latest", schema, ["id"], _RECENCY_COLUMNS, snapshot_every
        )
        self._set_aside = KeyedTable(
            spark, f"{root}/without_id", schema, ["file_id", "row_no"]
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert records by id, storing rows with a null id in a separate table."""
        has_id = col("id").isNotNull()
        self._set_aside.upsert(batch.filter(~has_id), self._set_aside.next_version())
        self._latest.upsert(batch.filter(has_id), self._latest.next_version())

    def read(self) -> DataFrame:
        """Return the latest record for each id."""
        return self._latest.read()

    def read_set_aside(self) -> DataFrame:
        """Return the rows with a null id."""
        return self._set_aside.read()
