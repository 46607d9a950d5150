"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned and sorted. A row's global position is its position within its partition plus
the totals of all preceding partitions, which requires only one total per shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.frames import create_literal_df
from marketloom.sources.scratch import checkpoint

# monotonically_increasing_id() stores the partition ID in the upper bits and a row counter in the lower 33 bits.
_ROW_COUNTER_MASK = (1 << 33) - 1


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort ``df``, then checkpoint it because range bounds are resampled on every evaluation."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {_ROW_COUNTER_MASK} AS _index",
        )
    )


def _offsets(sorted_df: DataFrame, amount_expr: str) -> DataFrame:
    """Return ``_range, _rows_before, _total_before, grand_total`` for each partition, with a broadcast hint."""
    totals = sorted_df.groupBy("_range").agg(
        F.count("*"), F.expr(f"coalesce(sum({amount_expr}), 0)")
    )
    offsets, rows_before, total_before = [], 0, 0
    for partition_id, n_rows, total in sorted(totals.collect()):
        offsets.append((partition_id, rows_before, total_before))
        rows_before, total_before = rows_before + n_rows, total_before + total
    _, total_type = totals.dtypes[-1]
    schema = f"_range int, _rows_before bigint, _total_before {total_type}, grand_total {total_type}"
    return F.broadcast(
        create_literal_df(
            sorted_df.sparkSession,
            [(*offset, total_before) for offset in offsets],
            schema,
        )
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    first: Column | int = 1,
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, starting at ``first``. ``order_by`` must not produce ties."""
    sorted_df = _range_partition_and_sort(df, order_by)
    position = F.expr("_rows_before + _index") + first
    return sorted_df.join(_offsets(sorted_df, "0"), "_range").select(
        *df.columns, position.alias(output_col)
    )


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount_col: str
) -> DataFrame:
    """Add a 1-based ``position`` and the ``running_total`` and ``grand_total`` of ``amount_col``.

    ``order_by`` must not produce ties. Null amounts count as 0.
    """
    sorted_df = _range_partition_and_sort(df, order_by)
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy("_index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sorted_df.withColumn("_total_within", F.sum(amount_col).over(cumulative_window))
        .join(_offsets(sorted_df, amount_col), "_range")
        .selectExpr(
            *df.columns,
            "_rows_before + _index + 1 AS position",
            "_total_before + coalesce(_total_within, 0) AS running_total",
            "grand_total",
        )
    )
