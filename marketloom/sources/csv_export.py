"""CSV output in the dialect that the loader reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.sources.filesystem import FileSystem

# Spark's defaults would trim labels and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv_folder(df: DataFrame, folder: str) -> None:
    """Write a DataFrame of any size to a new folder as one CSV file per task, each with a header."""
    # Cast decimals to strings, as the CSV writer would use scientific notation for small values, e.g. 0E-20.
    decimal_cols = [
        column for column, data_type in df.dtypes if data_type.startswith("decimal")
    ]
    formatted_df = df.withColumns(
        {column: F.expr(f"try_cast({column} AS string)") for column in decimal_cols}
    )
    formatted_df.write.options(**_CSV_OPTIONS).csv(folder)


def write_csv_file(
    report_df: DataFrame, order_by: Sequence[Column], folder: str, name: str
) -> str:
    """Write a sorted report to the single file ``<folder>/<name>.csv`` and return its path.

    The completed file atomically replaces any previous export. A single task writes it, so use this
    for aggregated reports and ``write_csv_folder`` for full tables.
    """
    fs = FileSystem(report_df.sparkSession, folder)
    path = f"{folder}/{name}.csv"
    with fs.staging_folder(folder) as staging_dir:
        write_csv_folder(
            report_df.repartition(1).sortWithinPartitions(*order_by), staging_dir
        )
        (part_file,) = fs.names(staging_dir)
        fs.rename_over(f"{staging_dir}/{part_file}", path)
    return path


def read_csv_file(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read an exported report and add each record's 1-based ``position`` in the file."""
    # A file read with multiLine is never split, so the generated IDs are consecutive from 0.
    records = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
    return records.withColumn(
        "position", (F.monotonically_increasing_id() + 1).cast("int")
    )
