"""Materialise intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketloom.session import is_local
from marketloom.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="marketloom-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    root = get_shared_folder(spark)
    return FileSystem(spark, root).temporary_folder(root, "marketloom")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch folder."""
    return output_dir or create_scratch_folder(spark)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame and truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise the DataFrame as Parquet in ``folder``, which defaults to a new scratch folder.

    This costs more up front than ``checkpoint``, but gives downstream steps column pruning and accurate
    size statistics, so Spark broadcasts the result when it is small and shuffles it otherwise.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
