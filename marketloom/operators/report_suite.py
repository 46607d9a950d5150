"""Run and export several standard reports as one job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from marketloom.frames import run_concurrently, union_all
from marketloom.functions.exact import TOTAL_TYPE
from marketloom.operators import reports
from marketloom.sources.csv_export import read_csv_file, write_csv_file
from marketloom.sources.tables import Tables


@dataclass(frozen=True)
class Report:
    """A standard report definition: its builder, label column and main measure.

    Rows are sorted by that measure unless ``sorted_by`` names another column.
    """

    build: Callable[[Tables], DataFrame]
    label: str
    value: str
    sorted_by: str | None = None
    ascending: bool = False

    @property
    def name(self) -> str:
        return self.build.__name__

    def order(self) -> list[Column]:
        sort_order = reports.least_first if self.ascending else reports.greatest_first
        return sort_order(self.sorted_by or self.value, self.label)


REPORTS = {
    report.name: report
    for report in (
        Report(reports.top_categories_revenue, "category", "revenue"),
        Report(reports.top_sellers_revenue, "seller_id", "revenue"),
        Report(reports.avg_order_value_by_state, "customer_state", "avg_order_value"),
        Report(reports.payment_types_share, "payment_type", "pct", sorted_by="cnt"),
        Report(
            reports.delivery_speed_by_state,
            "customer_state",
            "avg_days",
            ascending=True,
        ),
        Report(reports.review_score_by_category, "category", "avg_score"),
        Report(
            reports.monthly_order_trend,
            "month",
            "n_orders",
            sorted_by="month",
            ascending=True,
        ),
        Report(reports.price_buckets, "bucket", "cnt"),
        Report(reports.top_products_by_items, "product_id", "n_items"),
        Report(reports.order_status_counts, "order_status", "cnt"),
    )
}

# Reports exported as CSV by default.
EXPORTED_REPORTS = (
    "top_categories_revenue",
    "payment_types_share",
    "delivery_speed_by_state",
)


def to_long_form(
    report: Report, ranked_df: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Project a report's ranked rows onto the common schema ``report, position, label, value``."""
    label_sql = report.label
    if isinstance(ranked_df.schema[label_sql].dataType, TimestampNTZType):
        label_sql = f"format_string('%04d-%02d', year({label_sql}), month({label_sql}))"
        label_sql = f"CASE WHEN {report.label} IS NOT NULL THEN {label_sql} END"
    return ranked_df.select(
        F.lit(report.name).alias("report"),
        "position",
        F.expr(f"{label_sql} AS label"),
        F.expr(f"CAST({report.value} AS {TOTAL_TYPE}) AS value"),
        *extra_columns,
    )


def run_report_suite(
    tables: Tables, names: Sequence[str] = tuple(REPORTS)
) -> DataFrame:
    """Return the named reports in long form, as one plan whose stages Spark runs concurrently."""

    def build_ranked_report(name: str) -> DataFrame:
        report = REPORTS[name]
        # A report is already aggregated to one row per label, so it can be sorted and numbered in one partition.
        df = report.build(tables).repartition(1).sortWithinPartitions(report.order())
        position = (F.monotonically_increasing_id() + 1).cast("int")
        return to_long_form(report, df.withColumn("position", position))

    return union_all(
        run_concurrently(tables.spark, build_ranked_report, names).values()
    )


def export_reports(
    tables: Tables, output_dir: str, names: Sequence[str] = EXPORTED_REPORTS
) -> dict[str, DataFrame]:
    """Write each named report to ``<output_dir>/<name>.csv``, overwriting any previous export.

    Returns the contents of each file, with the ``position`` of every record.
    """

    def export_report(name: str) -> DataFrame:
        report = REPORTS[name]
        df = report.build(tables)
        return read_csv_file(
            tables.spark,
            write_csv_file(df, report.order(), output_dir, name),
            df.schema,
        )

    return run_concurrently(tables.spark, export_report, names)
