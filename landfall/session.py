"""Spark session config. Library functions use the caller's session and restore any changes."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from landfall.settings import ObjectStoreSettings

STREAM_DEFAULTS = {
    # State grows unbounded without a watermark, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Spark would otherwise start one task per file just to look up the sizes of a batch's files.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Limit output files: each task writes one per date, and the default is a task per 32 small files.
    "spark.sql.files.openCostInBytes": "64k",
    # Split skewed join partitions in a batch, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    store: ObjectStoreSettings, app_name: str = "landfall"
) -> SparkSession:
    """Build a session configured for ``store``. ``spark-submit`` sets the master and resources."""
    options = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=options | store.spark_options()).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def use_stream_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply ``STREAM_DEFAULTS`` to streams started within the block."""
    return session_defaults(spark, STREAM_DEFAULTS)
