"""Deduplicate streaming records before they are written to the sink."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landfall.functions.json_text import LOSSLESS_JSON_OPTIONS
from landfall.operators.enrich import enrich
from landfall.schema import RECORD_COLUMNS
from landfall.sinks.partitioned import read_sink, build_sink_writer
from landfall.streaming.runner import StreamJob


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows regardless of when they arrive. Every distinct row is kept in state.

    Spark's streaming deduplication has no map-side step, so a retry storm would shuffle every
    duplicate to one task. Each Arrow batch is deduplicated first to limit that skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates()


def deduplicated_ingest(records: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Append deduplicated records to a date-partitioned sink, preserving microsecond precision.

    Records with a null id cannot be identified as duplicates, so they are all kept.
    """
    spark = records.sparkSession
    records = records.select(*RECORD_COLUMNS)
    has_id = col("id").isNotNull()
    deduped = deduplicate_stream(records.filter(has_id)).unionByName(
        records.filter(~has_id)
    )
    writer = build_sink_writer(enrich(deduped), output, checkpoint).options(
        **LOSSLESS_JSON_OPTIONS
    )
    return StreamJob(spark, writer, lambda: read_sink(spark, output))
