"""Replay a stored table through a streaming job to rebuild the job's state and output."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx

from landfall.storage.scratch import create_scratch_folder
from landfall.streaming.runner import StreamJob

DEFAULT_NUM_BATCHES = 3


def split_by_arrival(
    df: DataFrame, arrival: Column, waves: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into at most ``waves`` similarly sized batches, ordered by ``arrival``.

    ``arrival`` must be a non-null integer. Every row belongs to exactly one batch, and rows with
    equal ``arrival`` stay in the same batch.
    """
    fractions = [i / waves for i in range(1, waves + 1)]
    quantiles = df.agg(percentile_approx(arrival, fractions, 100)).first()[0]
    bounds = sorted(set(quantiles or []))[:-1]
    if not bounds:
        return [df]
    middle = [
        df.filter((arrival > low) & (arrival <= high)) for low, high in pairwise(bounds)
    ]
    return [df.filter(arrival <= bounds[0]), *middle, df.filter(arrival > bounds[-1])]


def replay(
    df: DataFrame,
    arrival: Column,
    build_job: Callable[[DataFrame, str, str], StreamJob],
    waves: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay ``df`` as a file stream in at most ``waves`` micro-batches and return the job's output.

    ``build_job`` receives the stream, a new output folder and a new checkpoint. The job is stopped
    while each batch is written and then resumed, so it never reads a partial batch, even if the
    batch spans many files.
    """
    spark = df.sparkSession
    source = create_scratch_folder(spark, "replay")
    job_folder = create_scratch_folder(spark, "job")
    stream = spark.readStream.schema(df.schema).parquet(source)
    job = build_job(stream, f"{job_folder}/output", f"{job_folder}/checkpoint")
    for batch in split_by_arrival(df, arrival, waves):
        batch.write.mode("append").parquet(source)
        job.drain()
    return job.read()
