"""Read raw CSV deliveries as unparsed records.

A delivery is either a folder of CSV files or an archive: a Parquet table with one row per record.
Both produce the same columns:

* ``record_id``: a unique id that increases in arrival order.
* ``table_name``: the target warehouse table.
* ``file_name``, ``record_no``: the source file and position in it. The header is record 0 and is excluded.
* ``record_text``: the raw record without its trailing line feed.

An archive may contain several consecutive data drops, identified by ``drop_no``.
Any other delivery is a single drop, numbered 0.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom import model
from marketloom.frames import create_literal_df
from marketloom.model import Table
from marketloom.sources.csv_lines import read_records
from marketloom.sources.filesystem import FileSystem

ARCHIVE_SCHEMA = "record_id bigint, drop_no int, table_name string, file_name string, record_no int, record_text string"
DEFAULT_FILE_PATTERN = "{table}"

# Alternative table names used by source exports.
_ALIASES = {model.ORDERS: ("orders",)}
_IS_KNOWN_TABLE = (
    f"table_name IN ({', '.join(repr(table.name) for table in model.TABLES)})"
)


@dataclass(frozen=True)
class Delivery:
    """Data records, plus the tables that have a file in each drop, even if that file has no records."""

    records: DataFrame
    drops: dict[int, list[Table]]


def filter_data_records(archive_df: DataFrame) -> DataFrame:
    """Filter headers and records for unknown tables out of a batch or streaming archive."""
    return archive_df.filter(f"record_no <> 0 AND {_IS_KNOWN_TABLE}")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows of an archive, including headers."""
    return (
        spark.read.schema(ARCHIVE_SCHEMA)
        .parquet(path)
        .withColumn("drop_no", F.expr("coalesce(drop_no, 0)"))
    )


def delivery_from_archive(archive_df: DataFrame) -> Delivery:
    """Build a delivery from an archive. Only each drop's table names are collected to the driver."""
    drops_df = archive_df.groupBy("drop_no").agg(
        F.expr(f"collect_set(table_name) FILTER (WHERE {_IS_KNOWN_TABLE})")
    )
    drops = {
        drop_no: [table for table in model.TABLES if table.name in table_names]
        for drop_no, table_names in sorted(drops_df.collect())
    }
    return Delivery(filter_data_records(archive_df), drops)


def _matches_table_file(table: Table, name: str, file_pattern: str) -> bool:
    aliases = (table.name, *_ALIASES.get(table, ()))
    stems = (*aliases, *(file_pattern.format(table=alias) for alias in aliases))
    return any(
        re.fullmatch(rf"{re.escape(stem)}(([_-]\d+)*\.csv(\.(gz|bz2|zst))?)?", name)
        for stem in stems
    )


def delivery_from_folder(
    spark: SparkSession, folder: str, file_pattern: str = DEFAULT_FILE_PATTERN
) -> Delivery:
    """Read a folder's CSV files as a single delivery, ordered by file name.

    A table's files are ``<stem>.csv``, numbered parts such as ``<stem>_0_12.csv``, or all files in a
    folder ``<stem>``; they may be compressed. The stem is the table name, alone or substituted into
    ``file_pattern``. ``record_no`` is the number of lines before a record. The files must not change
    while the records are in use.
    """
    names = FileSystem(spark, folder).names(folder)
    paths = {
        table: [
            f"{folder}/{name}"
            for name in names
            if _matches_table_file(table, name, file_pattern)
        ]
        for table in model.TABLES
    }
    delivered_tables = [table for table in model.TABLES if paths[table]]
    if not delivered_tables:
        return Delivery(create_literal_df(spark, [], ARCHIVE_SCHEMA), {0: []})
    records_df = read_records(
        spark, {table: paths[table] for table in delivered_tables}
    )
    return Delivery(records_df.withColumn("drop_no", F.lit(0)), {0: delivered_tables})


def open_delivery(
    spark: SparkSession, source: str, file_pattern: str = DEFAULT_FILE_PATTERN
) -> Delivery:
    """Open ``source`` as an archive if its name ends in ``.parquet``, otherwise as a folder of CSV files."""
    fs = FileSystem(spark, source)
    if not fs.exists(source):
        raise FileNotFoundError(f"there is no delivery at {source}")
    if source.rstrip("/").endswith(".parquet"):
        return delivery_from_archive(read_archive(spark, source))
    if not fs.is_folder(source):
        raise NotADirectoryError(f"{source} is not a folder of CSV files")
    return delivery_from_folder(spark, source, file_pattern)
