"""Start streaming queries, run them to completion, and restart them on failure."""

import logging
import signal
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from landfall.run_log import log_event
from landfall.session import use_stream_defaults
from landfall.settings import DEFAULT_TRIGGER_INTERVAL

_STOP_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that is defined but not yet running.

    Attributes:
        writer: The stream writer, configured with a sink and checkpoint.
        read: Returns the output that the job has committed so far.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(
        self, interval: str | None = DEFAULT_TRIGGER_INTERVAL, name: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Without an ``interval`` it stops once the input is drained."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # A query snapshots the session config when it starts.
        with use_stream_defaults(self.spark):
            query = self.writer.trigger(**trigger).start(queryName=name)
        log_event(
            "STREAMING_QUERY_RUNNING", query_id=query.id, trigger_interval=interval
        )
        return query

    def drain(self) -> None:
        """Process all available input, in as many batches as the source's rate limit requires."""
        with use_stream_defaults(self.spark):
            await_termination(self.start(interval=None))


def build_foreach_batch_job(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    read: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that passes each batch's new or updated rows to ``process_batch`` at least once."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return StreamJob(stream.sparkSession, writer.foreachBatch(process_batch), read)


@contextmanager
def supervised(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop the query when the block exits. Query failures are logged and re-raised."""
    try:
        yield query
        if failure := query.exception():
            raise failure
    except StreamingQueryException as failure:
        log_event(
            "STREAMING_QUERY_FAILED",
            level=logging.ERROR,
            query_id=query.id,
            error=failure,
        )
        raise
    finally:
        query.stop()


def await_termination(
    query: StreamingQuery, stop_event: threading.Event | None = None
) -> None:
    """Wait until the query finishes or fails, or stop it once ``stop_event`` is set."""
    with supervised(query):
        while not query.awaitTermination(_STOP_POLL_SECONDS):
            if stop_event and stop_event.is_set():
                break


@contextmanager
def stop_on_signals() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM within the block. Main thread only."""
    stop_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set()) for sig in signals
    }
    try:
        yield stop_event
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


def run_with_restarts(
    run_query: Callable[[], object], max_restarts: int
) -> list[StreamingQueryException]:
    """Call ``run_query``, retrying up to ``max_restarts`` times if the query fails.

    ``run_query`` must run the query to completion. Restarting from the same checkpoint reprocesses
    the unfinished batch. Returns the retried failures, or re-raises once restarts are exhausted.
    """
    failures = []
    while True:
        try:
            run_query()
        except StreamingQueryException as failure:
            if len(failures) >= max_restarts:
                raise
            failures.append(failure)
        else:
            return failures
