"""Ingest service settings, loaded from environment variables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from landfall.schema import RECORD_SCHEMA

DEFAULT_MAX_FILES_PER_TRIGGER = 20_000
DEFAULT_REGION = "us-east-1"
TRIGGER_SECONDS = 10
TRIGGER_MS = TRIGGER_SECONDS * 1000
DEFAULT_TRIGGER_INTERVAL = f"{TRIGGER_SECONDS} seconds"

# A raw per-trigger limit: a positive integer in ASCII digits, optionally padded with spaces.
MAX_FILES_PATTERN = " *0*([1-9][0-9]{0,17}) *"
MAX_FILES_PER_TRIGGER_LIMIT = 2**31 - 1


class SettingsError(ValueError):
    """Raised when missing or invalid environment variables prevent the job from starting."""

    def __init__(self, problems: list[str]):
        super().__init__(f"invalid settings: {', '.join(problems)}")
        self.problems = problems


@dataclass(frozen=True)
class ObjectStoreSettings:
    """Connection settings for an S3-compatible store. Credentials are excluded from ``repr``."""

    endpoint: str | None = None
    region: str = DEFAULT_REGION
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    session_token: str | None = field(default=None, repr=False)

    @classmethod
    def from_environment(cls, environment: Mapping[str, str]) -> ObjectStoreSettings:
        """Read the standard ``AWS_*`` variables."""
        return cls(
            endpoint=environment.get("AWS_S3_ENDPOINT") or None,
            region=environment.get("AWS_REGION", DEFAULT_REGION),
            access_key=environment.get("AWS_ACCESS_KEY_ID") or None,
            secret_key=environment.get("AWS_SECRET_ACCESS_KEY") or None,
            session_token=environment.get("AWS_SESSION_TOKEN") or None,
        )

    @property
    def has_keys(self) -> bool:
        """Whether the access key and secret key are both set, as static credentials require."""
        return bool(self.access_key and self.secret_key)

    @property
    def auth_method(self) -> str:
        """The authentication method name used in logs."""
        return "access_keys" if self.has_keys else "instance_profile"

    def spark_options(self) -> dict[str, str]:
        """Return the session options for the S3A connector.

        No credentials provider is set: the connector's default chain uses static keys if they are
        given and falls back to the instance profile.
        """
        options = {
            "path.style.access": "true",
            "endpoint": self.endpoint,
            "endpoint.region": self.region,
        }
        if self.has_keys:
            options["access.key"] = self.access_key
            options["secret.key"] = self.secret_key
            options["session.token"] = self.session_token
        return {
            f"spark.hadoop.fs.s3a.{key}": value
            for key, value in options.items()
            if value
        }


@dataclass(frozen=True)
class IngestSettings:
    """Source and sink settings for one ingest job. Folders may be any Hadoop URI.

    Attributes:
        source: The folder watched for JSON files.
        destination: The root of the date-partitioned table.
        checkpoint: The checkpoint location. It is permanently tied to one destination.
        max_files: The maximum number of new files per micro-batch.
        max_bytes: If set, batches are limited by bytes instead of by file count.
        interval: The trigger interval of a job that runs until stopped.
        schema: The input record schema.
        time_column: The timestamp column used to derive a record's date partition.
        zone: The time zone of the partition dates.
        recursive: Whether to also read files in subfolders of the source. It cannot be enabled
            for a checkpoint that has run without it.
        lenient_times: Accept any timestamp format that Spark can parse, not only ISO-8601 and epoch
            seconds.
        sink_format: The file format of the table, such as ``json`` or ``parquet``.
        cluster_by_date: Repartition each batch by date before writing. This adds a shuffle but
            avoids many small files when a batch spans many dates.
    """

    source: str
    destination: str
    checkpoint: str
    max_files: int = DEFAULT_MAX_FILES_PER_TRIGGER
    max_bytes: int | None = None
    interval: str = DEFAULT_TRIGGER_INTERVAL
    schema: StructType = field(default_factory=lambda: RECORD_SCHEMA)
    time_column: str = "timestamp"
    zone: str = "UTC"
    recursive: bool = False
    lenient_times: bool = False
    sink_format: str = "json"
    cluster_by_date: bool = False

    @classmethod
    def from_environment(cls, environment: Mapping[str, str]) -> IngestSettings:
        """Read the variables listed in the README, reporting all validation errors at once."""
        source = environment.get("SOURCE_BUCKET")
        destination = environment.get("DEST_BUCKET")
        checkpoint = environment.get("CHECKPOINT_LOCATION")
        max_files = _parse_max_files(
            environment.get("MAX_FILES_PER_TRIGGER", str(DEFAULT_MAX_FILES_PER_TRIGGER))
        )
        raw_max_bytes = environment.get("MAX_BYTES_PER_TRIGGER", "")
        max_bytes = _parse_max_files(raw_max_bytes)
        checks = {
            "no_source": not source,
            "no_dest": not destination,
            "no_checkpoint": not checkpoint,
            "bad_cap": max_files is None or max_files > MAX_FILES_PER_TRIGGER_LIMIT,
            "bad_byte_cap": raw_max_bytes != "" and max_bytes is None,
        }
        if problems := [problem for problem, failed in checks.items() if failed]:
            raise SettingsError(problems)
        return cls(
            source,
            destination,
            checkpoint,
            max_files=max_files,
            max_bytes=max_bytes,
            interval=environment.get("TRIGGER_INTERVAL") or DEFAULT_TRIGGER_INTERVAL,
            zone=environment.get("PARTITION_TIME_ZONE") or "UTC",
            recursive=_is_true(environment.get("RECURSIVE_SOURCE")),
            lenient_times=_is_true(environment.get("LENIENT_TIMES")),
            sink_format=environment.get("SINK_FORMAT") or "json",
            cluster_by_date=_is_true(environment.get("CLUSTER_BY_DATE")),
        )


def _parse_max_files(text: str) -> int | None:
    match = re.fullmatch(MAX_FILES_PATTERN, text)
    return int(match[1]) if match else None


def _is_true(text: str | None) -> bool:
    return (text or "").lower() == "true"
