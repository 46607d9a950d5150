"""Revenue per seller, updated incrementally from incoming item records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.frames import side_by_side
from marketloom.functions.exact import TOTAL_TYPE, money_sum
from marketloom.model import ITEMS
from marketloom.operators.parsing import get_valid_rows
from marketloom.scaling.joins import matching_rows
from marketloom.sources.filesystem import FileSystem
from marketloom.sources.scratch import scratch_table
from marketloom.sources.stored_table import StoredTable

_MART_SCHEMA = (
    f"seller_id string, n_items bigint, revenue {TOTAL_TYPE}, last_drop_no int"
)
_LEDGER_SCHEMA = "order_id string, order_item_id int, seller_id string, price decimal(18,2), drop_no int"


def _format_step_name(step_no: int) -> str:
    return f"step-{step_no:09d}"


def _to_mart_rows(items: DataFrame, drop_no_sql: str) -> DataFrame:
    return items.selectExpr(
        "seller_id",
        "1L AS n_items",
        "price AS revenue",
        f"int({drop_no_sql}) AS last_drop_no",
    )


def _aggregate_seller_totals(mart_rows: DataFrame) -> DataFrame:
    return mart_rows.groupBy("seller_id").agg(
        F.sum("n_items").alias("n_items"),
        money_sum("revenue").alias("revenue"),
        F.max("last_drop_no").alias("last_drop_no"),
    )


class SellerRevenueMart:
    """A mart of ``seller_id, n_items, revenue, last_drop_no`` under ``root``, initialized from ``items``.

    Each drop's new items are first appended to a ledger as one numbered step, and then merged into
    the mart, which is versioned by the last step it includes. This prevents double counting and lets
    the next run complete one that was interrupted between the two writes. ``items`` must not change.
    """

    def __init__(self, items: DataFrame, root: str):
        spark = items.sparkSession
        self._items = items
        self._root = root
        self._files = FileSystem(spark, root)
        self._mart = StoredTable(spark, f"{root}/seller_revenue", _MART_SCHEMA)
        self._ledger = StoredTable(spark, f"{root}/counted_items", _LEDGER_SCHEMA)

    def read(self) -> DataFrame:
        return self._mart.read()

    def refresh(self, records: DataFrame) -> None:
        """Build the mart if it does not exist, then merge in the item records of one or more drops."""
        side_by_side(
            records.sparkSession,
            self._build,
            lambda: self._enter_in_ledger(self._uncounted_items(records)),
        )
        (last_merged_step,) = self._mart.batches()
        for step in self._ledger.batches():
            if step > last_merged_step:
                new_rows = _to_mart_rows(self._ledger.read_batches([step]), "drop_no")
                self._mart.replace(
                    _aggregate_seller_totals(self._mart.read().unionByName(new_rows)),
                    step,
                )

    def _build(self) -> None:
        if not self._mart.batches():
            self._mart.replace(
                _aggregate_seller_totals(_to_mart_rows(self._items, "NULL")),
                _format_step_name(0),
            )

    def _uncounted_items(self, records: DataFrame) -> DataFrame:
        key = list(ITEMS.key)
        deduplicated = scratch_table(
            get_valid_rows(records, ITEMS)
            .groupBy(*key)
            .agg(F.expr("min(struct(drop_no, record_id, seller_id, price)) AS first"))
            .select(*key, "first.seller_id", "first.price", "first.drop_no")
        )
        existing_keys = self._items.select(*key).union(self._ledger.read().select(*key))
        return deduplicated.join(
            matching_rows(existing_keys, deduplicated, key), key, "left_anti"
        )

    def _enter_in_ledger(self, items: DataFrame) -> None:
        with self._files.staging_folder(self._root) as staging_dir:
            items.selectExpr("*", "coalesce(drop_no, 0) AS part").write.partitionBy(
                "part"
            ).parquet(staging_dir)
            partitions = sorted(
                self._files.names(staging_dir),
                key=lambda name: int(name.removeprefix("part=")),
            )
            for step_no, partition in enumerate(
                partitions, start=len(self._ledger.batches()) + 1
            ):
                self._ledger.append_staged(
                    f"{staging_dir}/{partition}", _format_step_name(step_no)
                )
