"""DataFrame access to the warehouse tables, independent of where they are stored."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketloom import model
from marketloom.model import Table

DELETE_REQUESTS_SCHEMA = "request_id bigint, table_name string, key_value string"


def parquet_path(data_dir: str, table_name: str) -> str:
    """Return a table's Parquet path under ``data_dir``. It may be a single file or a folder of files."""
    return f"{data_dir}/{table_name}.parquet"


def read_delete_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the keys to delete. Rows that share ``request_id`` and ``table_name`` form one request."""
    return spark.read.schema(DELETE_REQUESTS_SCHEMA).parquet(path)


class Tables:
    """Read access to the nine tables. Each is opened on first use, and that snapshot is reused."""

    def __init__(self, spark: SparkSession, open_table: Callable[[Table], DataFrame]):
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[Table, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Tables:
        """Open the tables from a folder containing one ``<table>.parquet`` per table."""
        return cls(
            spark,
            lambda table: spark.read.schema(table.schema).parquet(
                parquet_path(data_dir, table.name)
            ),
        )

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open_table(table)
        return self._opened[table]

    @property
    def customers(self) -> DataFrame:
        return self[model.CUSTOMERS]

    @property
    def sellers(self) -> DataFrame:
        return self[model.SELLERS]

    @property
    def geolocation(self) -> DataFrame:
        return self[model.GEOLOCATION]

    @property
    def dictionary(self) -> DataFrame:
        return self[model.CATEGORY_TRANSLATION]

    @property
    def products(self) -> DataFrame:
        return self[model.PRODUCTS]

    @property
    def orders(self) -> DataFrame:
        return self[model.ORDERS]

    @property
    def items(self) -> DataFrame:
        return self[model.ITEMS]

    @property
    def payments(self) -> DataFrame:
        return self[model.PAYMENTS]

    @property
    def reviews(self) -> DataFrame:
        return self[model.REVIEWS]
