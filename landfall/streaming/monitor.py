"""Record a streaming query's events in the format read by :mod:`landfall.reports.events`."""

import itertools
import json
import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import (
    QueryIdleEvent,
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)

from landfall.run_log import log_event
from landfall.sources.tables import TABLE_SCHEMAS
from landfall.storage import hadoop
from landfall.streaming.ingest import RECORDS_METRIC

_LAST_EVENT_TIMEOUT_SECONDS = 60


@contextmanager
def record_events(
    spark: SparkSession, query_name: str, folder: str, attempt_id: int
) -> Iterator[None]:
    """Within the block, log the events of the named query and store each as a file in ``folder``.

    Events arrive asynchronously, so exiting the block waits for the query's termination event. The
    listener is always removed on exit, even after a failure.
    """
    recorder = _EventRecorder(spark, query_name, folder, attempt_id)
    spark.streams.addListener(recorder)
    try:
        yield
    finally:
        try:
            recorder.await_last_event()
        finally:
            spark.streams.removeListener(recorder)


def read_events(
    spark: SparkSession, folder: str, attempt_id: int | None = None
) -> DataFrame:
    """Read the recorded events for one or all attempts using the ``listener_events`` schema."""
    reader = spark.read.schema(TABLE_SCHEMAS["listener_events"]).option(
        "recursiveFileLookup", True
    )
    return reader.json(
        folder if attempt_id is None else _attempt_folder(folder, attempt_id)
    )


def _attempt_folder(folder: str, attempt_id: int) -> str:
    return f"{folder.rstrip('/')}/attempt-{attempt_id}"


class _EventRecorder(StreamingQueryListener):
    """Listener that records a single query run, ignoring events from the session's other runs."""

    def __init__(
        self, spark: SparkSession, query_name: str, folder: str, attempt_id: int
    ):
        self._session = spark
        self._query_name = query_name
        self._folder = _attempt_folder(folder, attempt_id)
        self._attempt_id = attempt_id
        self._run_id = None
        self._event_numbers = itertools.count(1)
        self._ended = threading.Event()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._query_name and self._run_id is None:
            self._run_id = event.runId
            self._store(
                "started",
                _serialize_event(event, name=event.name, timestamp=event.timestamp),
            )
            log_event(
                "QUERY_STARTED", query_id=event.id, run_id=event.runId, name=event.name
            )

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if event.progress.runId != self._run_id:
            return
        payload = _with_record_metrics(event.progress)
        self._store("progress", json.dumps(payload))
        sources = [
            {
                "desc": source["description"],
                "start_offset": json.dumps(
                    source["startOffset"], separators=(",", ":")
                ),
                "end_offset": json.dumps(source["endOffset"], separators=(",", ":")),
                "input_rows": source["numInputRows"],
                "input_rate": _format_rate(source.get("inputRowsPerSecond")),
            }
            for source in payload["sources"]
        ]
        log_event(
            "QUERY_PROGRESS",
            *sources,
            batch_id=payload["batchId"],
            input_rate=_format_rate(payload.get("inputRowsPerSecond")),
            process_rate=_format_rate(payload.get("processedRowsPerSecond")),
            sink=payload["sink"]["description"],
        )

    def onQueryIdle(self, event: QueryIdleEvent) -> None:
        if event.runId == self._run_id:
            self._store("idle", _serialize_event(event, timestamp=event.timestamp))
            log_event("QUERY_IDLE", query_id=event.id)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId != self._run_id:
            return
        try:
            self._store(
                "terminated", _serialize_event(event, exception=event.exception)
            )
            if event.exception:
                log_fields = {
                    "level": logging.ERROR,
                    "status": "failed",
                    "exception": event.exception,
                }
            else:
                log_fields = {"status": "normal"}
            log_event("QUERY_TERMINATED", query_id=event.id, **log_fields)
        finally:
            self._ended.set()

    def await_last_event(self) -> None:
        if self._run_id is not None and not self._ended.wait(
            _LAST_EVENT_TIMEOUT_SECONDS
        ):
            log_event(
                "QUERY_END_NOT_RECORDED", level=logging.WARNING, run_id=self._run_id
            )

    def _store(self, kind: str, payload: str) -> None:
        event_no = next(self._event_numbers)
        now = datetime.now(UTC)
        row = {
            "attempt_id": self._attempt_id,
            "event_no": event_no,
            "kind": kind,
            "received_at": now.isoformat(),
            "payload": payload,
        }
        path = f"{self._folder}/{now.date()}/{event_no:010d}.json"
        hadoop.write_text(self._session, path, json.dumps(row))


def _with_record_metrics(progress: StreamingQueryProgress) -> dict:
    """Return progress as a dict, with ingest counts and rates converted from lines to records."""
    payload = json.loads(progress.json)
    observed = progress.observedMetrics.get(RECORDS_METRIC)
    line_count = payload["numInputRows"]
    if observed and line_count:
        for metrics in (payload, *payload["sources"]):
            metrics["numInputRows"] = observed["records"]
            for rate_key in metrics.keys() & {
                "inputRowsPerSecond",
                "processedRowsPerSecond",
            }:
                metrics[rate_key] *= observed["records"] / line_count
    return payload


def _serialize_event(
    event: QueryStartedEvent | QueryIdleEvent | QueryTerminatedEvent, **fields
) -> str:
    return json.dumps({"id": str(event.id), "runId": str(event.runId), **fields})


def _format_rate(rows_per_second: float | None) -> str:
    return f"{rows_per_second or 0:.2f} rows/sec"
