"""Approximate top-k values of a column, computed in a single scan with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

MERGE_GROUPS = 256


def group_by_merge_bucket(df: DataFrame) -> GroupedData:
    """Group the rows so that per-task sketches are merged in two levels.

    A global aggregation would send every input task's sketch to a single final task.
    """
    return df.selectExpr(
        "*", f"spark_partition_id() % {MERGE_GROUPS} AS _merge_group"
    ).groupBy("_merge_group")


def frequent_values(df: DataFrame, value_expr: str, k: int, tracked: int) -> DataFrame:
    """Return ``item, count, n_rows`` for up to ``k`` most frequent values of the SQL expression ``value_expr``.

    ``n_rows`` is the exact input row count. Each count is overestimated by at most 3 × n_rows / ``tracked``.
    """
    sketches = group_by_merge_bucket(df.selectExpr(f"{value_expr} AS item")).agg(
        F.expr(f"approx_top_k_accumulate(item, {tracked}) AS sketch"),
        F.expr("count(*) AS n_rows"),
    )
    # Group by a constant so that empty input, which has no sketch to read, yields no rows.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {tracked}) AS sketch"),
        F.expr("sum(n_rows) AS n_rows"),
    )
    return merged.selectExpr(f"inline(approx_top_k_estimate(sketch, {k}))", "n_rows")
