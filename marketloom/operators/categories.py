"""Backfill missing entries in the category translation table after a load."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom import model
from marketloom.operators.constraints import IntegrityError, find_orphans
from marketloom.sources.tables import Tables
from marketloom.sources.warehouse import Warehouse

CATEGORY_COL = "product_category_name"


def find_missing_categories(
    products_df: DataFrame, translations_df: DataFrame
) -> DataFrame:
    """Return a row with a null English name for each product category missing from the translation table."""
    missing_df = find_orphans(
        products_df.select(CATEGORY_COL).distinct(), translations_df, CATEGORY_COL
    )
    return missing_df.withColumn(
        "product_category_name_english", F.lit(None).cast("string")
    )


def validate_categories(tables: Tables) -> None:
    """Raise ``IntegrityError`` if any non-null product category is missing from the translation table."""
    missing_df = find_missing_categories(tables.products, tables.dictionary)
    n_missing, example = missing_df.agg(F.count("*"), F.min(CATEGORY_COL)).first()
    if n_missing:
        raise IntegrityError(
            f"the dictionary lacks {n_missing} product categories, such as {example!r}"
        )


def backfill_categories(warehouse: Warehouse) -> None:
    """Append the missing categories to the translation table, then validate it. Idempotent.

    Reports are unaffected, because a category without an English name is still labelled "(unknown)".
    """
    tables = warehouse.tables()
    missing_df = find_missing_categories(tables.products, tables.dictionary)
    warehouse.append(
        {model.CATEGORY_TRANSLATION: missing_df}, f"backfill-{uuid.uuid4().hex}"
    )
    validate_categories(warehouse.tables())


def mark_new_entries(translations_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Add an ``is_new`` flag that is true for entries absent from the previous snapshot, ``previous_df``."""
    existing_df = previous_df.selectExpr(CATEGORY_COL, "false AS is_new")
    return translations_df.join(existing_df, CATEGORY_COL, "left").fillna(
        {"is_new": True}
    )
