"""Run the file tasks of :mod:`landfall.storage.task_files` against a folder."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall.storage import hadoop
from landfall.storage.task_files import S3_SCHEMES, Batches, TaskFolder

# Maps each Arrow S3 option to the S3A connector setting that supplies its value.
_S3_OPTIONS = {
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "role_arn": "fs.s3a.assumed.role.arn",
}


def resolve_task_folder(spark: SparkSession, uri: str) -> TaskFolder:
    """Resolve ``uri`` as Spark would, so that tasks use the same location and credentials."""
    if uri.partition(":")[0] not in S3_SCHEMES:
        return TaskFolder(hadoop.qualify_uri(spark, uri))
    options = {
        option: hadoop.get_conf_value(spark, key) for option, key in _S3_OPTIONS.items()
    }
    if options["role_arn"]:
        # Arrow assumes a role using the host's credentials, and rejects explicit keys with a role.
        options |= dict.fromkeys(["access_key", "secret_key", "session_token"])
    return TaskFolder(
        uri, {option: value for option, value in options.items() if value}
    )


def map_partitions_in_folder(
    df: DataFrame, uri: str, task: Callable[[TaskFolder, Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``task`` to every partition of ``df``, with paths relative to ``uri``."""
    return df.mapInArrow(
        partial(task, resolve_task_folder(df.sparkSession, uri)), schema
    )
