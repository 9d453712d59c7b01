"""Structured service logging, in the format that :mod:`landfall.reports.logs` parses."""

import logging
import re
import sys
import time
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from landfall.storage.hadoop import TextWriter

# Header of a log line. The message after it is ``TAG | key=value | key=value``.
LINE_FORMAT = "%(asctime)s - %(name)s - %(filename)s - %(levelname)s - %(message)s"
TIME_FORMAT = "%Y-%m-%d %H:%M:%S"

_URI_CREDENTIALS_PATTERN = re.compile(r"(?<=://)[^\s/:@]+:[^\s/@]+@")

_logger = logging.getLogger("landfall")


def log_event(
    tag: str, *groups: Mapping[str, object], level: int = logging.INFO, **fields: object
) -> None:
    """Log one line with ``fields`` followed by ``groups``, whose keys may repeat.

    Values are truncated to their first line. Errors include the active traceback, if any.
    """
    formatted_fields = (
        f"{key}={_first_line(value)}"
        for group in (fields, *groups)
        for key, value in group.items()
    )
    message = " | ".join([tag, *formatted_fields])
    exc = sys.exc_info()[1] if level >= logging.ERROR else None
    _logger.log(level, message, exc_info=exc, stacklevel=2)


@contextmanager
def logging_failure() -> Iterator[None]:
    """Log any exception raised in the block with its message and traceback, then re-raise it."""
    try:
        yield
    except Exception as exc:
        error = f"{type(exc).__name__}: {_first_line(exc)}"
        log_event("APP_ERROR", level=logging.ERROR, error=error)
        raise


def configure_logging(log_file: str | None = None) -> None:
    """Send service logs, with UTC timestamps, to stdout and optionally to a file."""
    handlers: list[logging.Handler] = [logging.StreamHandler(sys.stdout)]
    if log_file:
        handlers.append(logging.FileHandler(log_file, encoding="utf-8"))
    for handler in handlers:
        handler.setFormatter(_RedactingFormatter(LINE_FORMAT, TIME_FORMAT))
    _logger.handlers = handlers
    _logger.setLevel(logging.INFO)


@contextmanager
def logging_to(spark: SparkSession, uri: str) -> Iterator[None]:
    """Within the block, also write service logs to a new file that Spark can read back."""
    with closing(TextWriter(spark, uri)) as writer:
        handler = logging.StreamHandler(writer)
        previous_level = _logger.level
        handler.setFormatter(_RedactingFormatter(LINE_FORMAT, TIME_FORMAT))
        _logger.addHandler(handler)
        _logger.setLevel(logging.INFO)
        try:
            yield
        finally:
            _logger.removeHandler(handler)
            _logger.setLevel(previous_level)


class _RedactingFormatter(logging.Formatter):
    converter = time.gmtime

    def format(self, record: logging.LogRecord) -> str:
        return _URI_CREDENTIALS_PATTERN.sub("***@", super().format(record))


def _first_line(value: object) -> str:
    return str(value).strip().partition("\n")[0]
