"""The end-to-end pipeline in one call: create, load, backfill, report, export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.categories import backfill_categories
from marketloom.operators.loading import Outcome, load, succeeded
from marketloom.operators.report_suite import export_reports
from marketloom.sources.csv_records import DEFAULT_FILE_PATTERN
from marketloom.sources.warehouse import DEFAULT_NAMESPACE, Warehouse


@dataclass(frozen=True)
class RunbookResult:
    """The warehouse, its load outcomes and the contents of each exported file."""

    warehouse: Warehouse
    outcomes: list[Outcome]
    exports: dict[str, DataFrame]


def csv_to_reports(
    spark: SparkSession,
    source: str,
    output_dir: str,
    namespace: str = DEFAULT_NAMESPACE,
    file_pattern: str = DEFAULT_FILE_PATTERN,
) -> RunbookResult:
    """Refresh ``<output_dir>/warehouse`` from ``source`` and export the reports to ``<output_dir>/reports``.

    If any table fails to load, the backfill and export are skipped.
    """
    warehouse = Warehouse.create(spark, f"{output_dir}/warehouse", namespace)
    outcomes = load(warehouse, source, truncate=True, file_pattern=file_pattern)
    if not succeeded(outcomes):
        return RunbookResult(warehouse, outcomes, {})
    backfill_categories(warehouse)
    return RunbookResult(
        warehouse, outcomes, export_reports(warehouse.tables(), f"{output_dir}/reports")
    )
