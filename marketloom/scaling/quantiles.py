"""Exact quantiles per group, for groups of any size.

Spark's exact percentile keeps a whole group in one task's memory. This module instead tracks a value
range known to contain each requested quantile. While a range has too many rows to sort in one task,
it is narrowed to the histogram bin that contains the quantile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.frames import run_with_row_count
from marketloom.scaling.joins import null_safe_join
from marketloom.sources.scratch import scratch_table

MAX_SORTED_ROWS = 20_000
N_BINS = 4_096


def _range_statistics_exprs() -> list[Column]:
    agg_exprs = (
        "min(value) AS low",
        "max(value) AS high",
        "count(*) AS n_rows",
        "sum(weight) AS weight",
    )
    return [F.expr(expr) for expr in agg_exprs]


def _filter_to_ranges(
    values: DataFrame, ranges: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return null_safe_join(values, ranges, group_cols).filter(
        "value BETWEEN low AND high"
    )


def _select_row_at_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Select the row where cumulative weight reaches each quantile's ``rank``, and rebase ``rank`` to its start."""
    window = f"PARTITION BY {', '.join([*group_cols, 'percent'])} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    rebased_df = df.withColumn(
        "rank", F.expr(f"rank + weight - sum(weight) OVER ({window})")
    )
    return rebased_df.filter("rank BETWEEN 1 AND weight")


def _narrow_ranges(
    values: DataFrame, ranges: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    # Subtract before casting to double, so that low and high fall in different bins however close they are.
    bin_number = F.expr(
        f"floor(double(value - low) / double(high - low) * {N_BINS}) AS bin"
    )
    bins = (
        _filter_to_ranges(values, ranges, group_cols)
        .groupBy(*group_cols, "percent", "rank", bin_number)
        .agg(*_range_statistics_exprs())
    )
    return _select_row_at_rank(bins, group_cols, "bin").drop("bin", "weight")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    weight: str | None = None,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Return, per group and ``percent``, the smallest value whose cumulative share reaches that percentage.

    Null group keys form their own group, and null values are ignored. ``weight`` optionally names a
    column of frequency weights. ``df`` is scanned several times, so it should be materialised first.
    """
    if not all(0 < percent <= 100 for percent in percents):
        raise ValueError(f"percents must lie above 0 and up to 100: {percents}")
    values = df.selectExpr(
        *group_cols, f"{value_col} AS value", f"{weight or 1} AS weight"
    )
    values = values.filter("value IS NOT NULL")
    ranges = (
        values.groupBy(*group_cols)
        .agg(*_range_statistics_exprs())
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .selectExpr(
            *group_cols,
            "percent",
            "low",
            "high",
            "n_rows",
            "(percent * weight + 99) DIV 100 AS rank",
        )
    )
    is_oversized = f"n_rows > {max_sorted_rows} AND low < high"
    ranges, n_oversized = run_with_row_count(ranges, scratch_table, where=is_oversized)
    while n_oversized:
        narrowed_ranges = ranges.filter(f"NOT ({is_oversized})").unionByName(
            _narrow_ranges(values, ranges.filter(is_oversized), group_cols)
        )
        ranges, n_oversized = run_with_row_count(
            narrowed_ranges, scratch_table, where=is_oversized
        )
    converged_df = ranges.filter("low = high").selectExpr(
        *group_cols, "percent", f"low AS {value_col}"
    )
    selected_df = _select_row_at_rank(
        _filter_to_ranges(values, ranges.filter("low < high"), group_cols),
        group_cols,
        "value",
    )
    return converged_df.union(selected_df.select(*group_cols, "percent", "value"))
