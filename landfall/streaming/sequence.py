"""Gap-free sequence numbers per name that continue across micro-batches and restarts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, zeroifnull

from landfall.operators.joins import lookup_join
from landfall.operators.ordered import row_number, running
from landfall.sinks.versioned import AppendTable, KeyedTable
from landfall.streaming.runner import StreamJob, build_foreach_batch_job


def numbered_ingest(records: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Append each record with ``seq_no``, a per-name sequence number in arrival order.

    Streams do not support ``row_number``, and per-key state would send a hot key to one task.
    Instead, each batch is numbered as a static DataFrame and offset by counters in the checkpoint.
    A batch reads the counters as of the previous batch, so retries produce the same numbers.
    """
    spark = records.sparkSession
    counters = KeyedTable(
        spark, f"{checkpoint}/counters", "name string, issued bigint", ["name"]
    )
    table = AppendTable(
        spark, output, records.withColumn("seq_no", lit(0).cast("bigint")).schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_counts = counters.read_keys(batch, before=batch_id)

        def add_previous_counts(counts: DataFrame, output_column: str) -> DataFrame:
            total = col("in_batch") + zeroifnull("issued")
            joined = lookup_join(counts, previous_counts, ["name"], "left")
            return joined.select(
                *counts.drop("in_batch").columns, total.alias(output_column)
            )

        arrival_order = ["landed_at", "file_id", "row_no"]
        numbered = running(batch, ["name"], arrival_order, in_batch=row_number())
        table.append(add_previous_counts(numbered, "seq_no"), batch_id)
        batch_counts = batch.groupBy("name").agg(count("*").alias("in_batch"))
        counters.upsert(add_previous_counts(batch_counts, "issued"), batch_id)

    return build_foreach_batch_job(records, checkpoint, process_batch, table.read)
