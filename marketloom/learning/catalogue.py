"""Predict a product's category from its numeric features.

The model is Gaussian naive Bayes on log-transformed features. It is fitted with one aggregation and
ignores missing features, which matters because products without a category tend to lack their
listing details too.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marketloom import model
from marketloom.frames import run_with_row_count
from marketloom.learning.holdout import is_held_out
from marketloom.model import FieldKind
from marketloom.operators.categories import CATEGORY_COL
from marketloom.sources.scratch import checkpoint
from marketloom.sources.tables import Tables

FEATURE_COLS = [
    field.name for field in model.PRODUCTS.fields if field.kind is FieldKind.INTEGER
]

# Approximate number of category profiles each task holds in memory; larger sets are scored in blocks.
CATEGORIES_PER_BLOCK = 1_000

# Pseudo-count for smoothing each category's variance toward a quarter of the global variance.
_PRIOR_PRODUCTS = 3
_MIN_VARIANCE = 1e-3

_FIT_TYPE = "struct<cost: double, category: string>"


def _build_category_profiles(train_df: DataFrame) -> DataFrame:
    """Return ``category, size, means, variances``, with one array element per feature."""
    global_stats = train_df.selectExpr(
        *(
            f"struct(coalesce(avg({feature}), 0), coalesce(var_pop({feature}), 0))"
            for feature in FEATURE_COLS
        )
    ).first()
    mean_exprs, variance_exprs = [], []
    for feature, (mean, variance) in zip(FEATURE_COLS, global_stats, strict=True):
        sum_squares = f"coalesce(var_pop({feature}), 0) * count({feature})"
        prior_sum_squares = _PRIOR_PRODUCTS * (variance / 4 + _MIN_VARIANCE)
        mean_exprs.append(f"coalesce(avg({feature}), {mean}D)")
        variance_exprs.append(
            f"({sum_squares} + {prior_sum_squares}D) / (count({feature}) + {_PRIOR_PRODUCTS})"
        )
    return train_df.groupBy(F.col(CATEGORY_COL).alias("category")).agg(
        F.count("*").alias("size"),
        F.expr(f"array({', '.join(mean_exprs)}) AS means"),
        F.expr(f"array({', '.join(variance_exprs)}) AS variances"),
    )


def _most_likely_category(profiles: list[Row]) -> Column:
    """Return a ``cost, category`` struct for the most likely category, where cost is -2 * log-likelihood."""
    categories, class_counts, means, variances = zip(*sorted(profiles), strict=True)
    means = np.array(means).T
    variances = np.array(variances).T
    # When expanded, the cost is linear in each feature's square, value and non-null indicator.
    weights = np.vstack(
        [
            1 / variances,
            -2 * means / variances,
            means**2 / variances + np.log(variances),
        ]
    )
    prior_costs = -2 * np.log(class_counts)

    @F.pandas_udf(_FIT_TYPE)
    def predict_category(features: pd.DataFrame) -> pd.DataFrame:
        values = features.fillna(0).to_numpy(dtype=float)
        costs = np.hstack([values**2, values, features.notna()]) @ weights + prior_costs
        return pd.DataFrame(
            {
                "cost": costs.min(axis=1),
                "category": [categories[i] for i in costs.argmin(axis=1)],
            }
        )

    return predict_category(F.struct(*FEATURE_COLS))


def predict_product_category(
    tables: Tables, categories_per_block: int = CATEGORIES_PER_BLOCK
) -> DataFrame:
    """Return ``product_id, product_category_name, predicted_category`` for held-out and uncategorized products."""
    products_df = tables.products.selectExpr(
        "product_id",
        CATEGORY_COL,
        *(f"log1p({feature}) AS {feature}" for feature in FEATURE_COLS),
    )
    is_train = F.col(CATEGORY_COL).isNotNull() & ~is_held_out("product_id")
    profiles_df, n_categories = run_with_row_count(
        _build_category_profiles(products_df.where(is_train)), checkpoint
    )
    n_blocks = math.ceil(n_categories / categories_per_block)

    scored_df = products_df.where(~is_train).withColumn(
        "best", F.lit(None).cast(_FIT_TYPE)
    )
    for block in range(n_blocks):
        if block_profiles := profiles_df.where(
            f"pmod(hash(category), {n_blocks}) = {block}"
        ).collect():
            scored_df = (checkpoint(scored_df) if block else scored_df).withColumn(
                "best", F.least("best", _most_likely_category(block_profiles))
            )
    return scored_df.selectExpr(
        "product_id", CATEGORY_COL, "best.category AS predicted_category"
    )
