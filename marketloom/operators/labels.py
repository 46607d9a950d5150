"""Detection of inconsistent label spellings, which split report groups because reports match text exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom import model
from marketloom.frames import union_all
from marketloom.model import Table
from marketloom.operators.reports import greatest_first
from marketloom.sources.tables import Tables

LABEL_COLUMNS = {
    model.CUSTOMERS: ("customer_city", "customer_state"),
    model.SELLERS: ("seller_city", "seller_state"),
    model.GEOLOCATION: ("geolocation_city", "geolocation_state"),
    model.PRODUCTS: ("product_category_name",),
    model.ORDERS: ("order_status",),
    model.PAYMENTS: ("payment_type",),
}


def _unpivot_labels(df: DataFrame, table: Table, columns: Sequence[str]) -> DataFrame:
    pairs = ", ".join(f"'{column}', {column}" for column in columns)
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"stack({len(columns)}, {pairs}) AS (column_name, variant)",
    )


def label_variants(tables: Tables) -> DataFrame:
    """Return ``table_name, column_name, variant, n_rows, usual_spelling`` for each non-canonical label spelling.

    Spellings are equivalent if they differ only in case, accents, Unicode form or whitespace. The most
    frequent one is canonical. Rows are aggregated first, so only distinct spellings are compared.
    """
    normalized = F.collate(
        F.trim(F.regexp_replace("variant", r"(?U)\s+", " ")), "UNICODE_CI_AI"
    )
    window = Window.partitionBy("table_name", "column_name", normalized).orderBy(
        greatest_first("n_rows", "variant")
    )
    return (
        union_all(
            _unpivot_labels(tables[table], table, columns)
            for table, columns in LABEL_COLUMNS.items()
        )
        .filter("variant IS NOT NULL")
        .groupBy("table_name", "column_name", "variant")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("usual_spelling", F.first("variant").over(window))
        .filter("variant <> usual_spelling")
    )
