"""Replay stored messages through a streaming job to rebuild its output or test restart recovery."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.streaming.job import StreamJob
from stocktide.streaming.sources import read_file_stream


def split_into_batches(
    messages_df: DataFrame, arrival: Column, waves: int
) -> list[DataFrame]:
    """Split messages into `waves` roughly equal batches, ordered by the integer expression `arrival`."""
    quantiles = [i / waves for i in range(1, waves)]
    bounds = (
        messages_df.agg(F.percentile_approx(arrival, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    if not bounds:
        return [messages_df]
    inner_ranges = (
        (arrival > low) & (arrival <= high) for low, high in pairwise(bounds)
    )
    return [
        messages_df.filter(predicate)
        for predicate in (arrival <= bounds[0], *inner_ranges, arrival > bounds[-1])
    ]


def replay(
    job: StreamJob, messages_df: DataFrame, arrival: Column, waves: int = 2
) -> DataFrame:
    """Feed the messages to the job as files in `waves` batches and return its output.

    The job stops after each batch and resumes from its checkpoints for the next.
    """
    input_folder = job.folder / "inbox"
    for batch_df in split_into_batches(messages_df, arrival, waves):
        batch_df.write.mode("append").parquet(input_folder.path)
        job.run(read_file_stream(job.spark, input_folder, messages_df.schema))
    return job.read()
