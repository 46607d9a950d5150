"""Replay a stored Parquet table as a stream for backfills."""

from __future__ import annotations

import math
import posixpath

from pyspark.sql import DataFrame, SparkSession

from marketloom.sources.filesystem import FileSystem

N_BATCHES = 3
MAX_BATCH_BYTES = 64 << 30


def _split_into_files(rows: DataFrame, root: str, table_name: str) -> str:
    """Copy the rows into multiple Parquet files, preserving order. A resumed job reuses the existing copy."""
    fs = FileSystem(rows.sparkSession, root)
    replay_dir = f"{root}/replayed-{table_name}"
    if not fs.exists(replay_dir):
        with fs.staging_folder(root) as staging_dir:
            rows.write.option(
                "maxRecordsPerFile", math.ceil(rows.count() / N_BATCHES)
            ).parquet(staging_dir)
            fs.rename(staging_dir, replay_dir)
    return replay_dir


def replay_as_stream(
    spark: SparkSession, path: str, schema: str, root: str
) -> DataFrame:
    """Read the table at ``path`` as a streaming DataFrame with the columns in ``schema``.

    Micro-batches consist of whole files, up to ``MAX_BATCH_BYTES`` per batch, so a large table may take more
    than ``N_BATCHES`` batches. A table with at least ``N_BATCHES`` files is streamed in place; otherwise it
    is streamed from a copy split into multiple files under the job directory ``root``.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < N_BATCHES:
        path = _split_into_files(df, root, posixpath.basename(path))
        df = spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema)
    if FileSystem(spark, path).size(path) > MAX_BATCH_BYTES:
        return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(path)
    return reader.option(
        "maxFilesPerTrigger", math.ceil(len(df.inputFiles()) / N_BATCHES)
    ).parquet(path)
