"""Shared helpers for starting, stopping and resuming streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a ``read`` callable that returns the job's current output.

    Checkpoints are stored in the same folder as the job's tables, so recreating the job there resumes it.
    """

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the stream with a trigger such as ``processingTime="1 minute"``."""
        return self.writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available input in micro-batches, then stop and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def create_checkpointed_writer(
    stream: DataFrame, root: str, job_name: str
) -> DataStreamWriter:
    """Create a stream writer that checkpoints ``job_name`` under ``root``."""
    return stream.writeStream.option(
        "checkpointLocation", f"{root}/_progress/{job_name}"
    )


def for_each_batch(
    stream: DataFrame,
    root: str,
    job_name: str,
    handler: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Create a writer that calls ``handler`` with each micro-batch and a batch name that is stable across replays."""
    return create_checkpointed_writer(stream, root, job_name).foreachBatch(
        lambda df, batch_id: handler(df, f"{job_name}-{batch_id:09d}")
    )


def parse_batch_number(batch_name: str) -> int:
    """Extract the zero-based batch id from a name generated by ``for_each_batch``."""
    return int(batch_name.rpartition("-")[2])
