"""The command line: one command for each step of running the warehouse, and one for any other job."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketloom import model
from marketloom.operators import (
    categories,
    deletes,
    delivery_checks,
    loading,
    profiling,
    quarantine,
    report_suite,
)
from marketloom.operators.backup import restore_backup, verify_backup, write_backup
from marketloom.operators.constraints import IntegrityError
from marketloom.operators.maintenance import compact_tables, describe_file_layout
from marketloom.operators.runbook import csv_to_reports
from marketloom.plans import (
    analytics,
    integrity,
    networks,
    predictions,
    reports,
    storage,
    streams,
)
from marketloom.plans import loading as loading_jobs
from marketloom.session import build_session
from marketloom.sources.csv_records import DEFAULT_FILE_PATTERN, open_delivery
from marketloom.sources.tables import read_delete_requests
from marketloom.sources.warehouse import DEFAULT_NAMESPACE, Warehouse

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for area in (
        loading_jobs,
        integrity,
        storage,
        reports,
        analytics,
        networks,
        streams,
        predictions,
    )
    for name, job in inspect.getmembers(area, inspect.isfunction)
    if job.__module__ == area.__name__ and not name.startswith("_")
}


class CommandError(Exception):
    """A command could not do what was asked."""


def _show_rows(rows: DataFrame, args: argparse.Namespace) -> None:
    rows.show(args.rows, truncate=False)


def _open_existing_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    if not Warehouse.exists(spark, args.warehouse):
        raise CommandError(
            f"there is no warehouse at {args.warehouse}; run 'create' first"
        )
    return Warehouse.create(spark, args.warehouse, args.namespace)


def _report_load(warehouse: Warehouse, outcomes: Sequence[loading.Outcome]) -> None:
    sizes = dict(profiling.table_row_counts(warehouse.tables()).collect())
    for outcome in outcomes:
        name = outcome.table.name
        status = outcome.status.value
        print(
            f"drop {outcome.drop_no}  {name:34}{status:8}{outcome.n_added:>+13,}{sizes[name]:>15,} rows"
        )
    if causes := [
        f"{outcome.table.name}: {outcome.cause}"
        for outcome in outcomes
        if outcome.cause
    ]:
        raise CommandError("; ".join(causes))


def create(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the namespace and its nine tables, leaving stored rows alone."""
    _show_rows(
        profiling.table_row_counts(
            Warehouse.create(spark, args.warehouse, args.namespace).tables()
        ),
        args,
    )


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show what is wrong with a delivery, without loading it."""
    tables = _open_existing_warehouse(spark, args).tables()
    records = open_delivery(spark, args.source, args.file_pattern).records
    findings = {
        "Malformed records and invalid values": delivery_checks.check_column_types(
            records
        ).filter("n_bad > 0"),
        "Missing required values": delivery_checks.check_not_null(records).filter(
            "n_nulls > 0"
        ),
        "Repeated keys": delivery_checks.check_primary_key(records, tables),
        "Missing parents": delivery_checks.check_foreign_key(records, tables),
    }
    for title, rows in findings.items():
        print(title)
        _show_rows(rows, args)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a delivery; each table goes in whole or not at all, unless --quarantine is given."""
    warehouse = _open_existing_warehouse(spark, args)
    if args.quarantine:
        records = open_delivery(spark, args.source, args.file_pattern).records
        rejected = quarantine.load_with_quarantine(warehouse, records, args.load_id)
        _show_rows(
            rejected.groupBy("table_name", "reason")
            .count()
            .orderBy("table_name", "reason"),
            args,
        )
    else:
        _report_load(
            warehouse,
            loading.load(
                warehouse, args.source, args.truncate, args.load_id, args.file_pattern
            ),
        )


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the categories that products use to the dictionary, and show the additions."""
    warehouse = _open_existing_warehouse(spark, args)
    before = warehouse.tables().dictionary
    categories.backfill_categories(warehouse)
    _show_rows(
        categories.mark_new_entries(warehouse.tables().dictionary, before).filter(
            "is_new"
        ),
        args,
    )


def delete(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry out a Parquet table of delete requests, and show the keys that were refused."""
    warehouse = _open_existing_warehouse(spark, args)
    requests = read_delete_requests(spark, args.requests)

    def is_asked(*tables: model.Table) -> bool:
        return not requests.filter(
            requests.table_name.isin([table.name for table in tables])
        ).isEmpty()

    if is_asked(model.ORDERS):
        deletes.delete_cascade(
            warehouse, deletes.get_requested_keys(requests, model.ORDERS)
        )
    if is_asked(model.CATEGORY_TRANSLATION):
        deletes.delete_set_null(
            warehouse, deletes.get_requested_keys(requests, model.CATEGORY_TRANSLATION)
        )
    if args.purge_customers and is_asked(model.CUSTOMERS):
        deletes.purge_customers(
            warehouse, deletes.get_requested_keys(requests, model.CUSTOMERS)
        )
    if is_asked(*deletes.RESTRICT_DELETE_TABLES):
        _show_rows(
            deletes.delete_restrict(warehouse, requests).filter(
                "outcome IN ('blocking', 'kept')"
            ),
            args,
        )


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List older table versions and leftovers of stopped writes, which hold deleted rows and may be removed."""
    for folder in _open_existing_warehouse(spark, args).superseded_folders():
        print(folder)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge each table's small files, and arrange orders, items and reviews for lookups."""
    warehouse = _open_existing_warehouse(spark, args)
    compact_tables(warehouse, args.max_rows)
    _show_rows(describe_file_layout(warehouse.tables()), args)


def backup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all tables as CSV files into a new numbered folder, and prove that they read back the same."""
    tables = _open_existing_warehouse(spark, args).tables()
    path = write_backup(tables, args.output_dir)
    if changed := [
        row.table_name
        for row in verify_backup(tables, path).collect()
        if not row.is_identical
    ]:
        raise CommandError(f"{path} does not hold {', '.join(changed)} as stored")
    print(path)


def restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace all tables by a backup."""
    warehouse = _open_existing_warehouse(spark, args)
    restore_backup(warehouse, args.backup)
    _show_rows(profiling.table_row_counts(warehouse.tables()), args)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write reports as CSV files."""
    tables = _open_existing_warehouse(spark, args).tables()
    for name, rows in report_suite.export_reports(
        tables, args.output_dir, args.reports
    ).items():
        print(name)
        _show_rows(rows.drop("position"), args)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query on the warehouse tables."""
    spark.catalog.setCurrentDatabase(_open_existing_warehouse(spark, args).namespace)
    _show_rows(spark.sql(args.query), args)


def runbook(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create, refresh, repair and export in one go."""
    result = csv_to_reports(
        spark, args.source, args.output_dir, args.namespace, args.file_pattern
    )
    _report_load(result.warehouse, result.outcomes)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any report or job by name."""
    job = JOBS[args.job]
    if args.output_dir and "output_dir" not in inspect.signature(job).parameters:
        raise CommandError(f"{args.job} stores nothing; use --save to keep its result")
    rows = (
        job(spark, args.data_dir, args.output_dir)
        if args.output_dir
        else job(spark, args.data_dir)
    )
    if args.save:
        rows.write.parquet(args.save)
    else:
        _show_rows(rows, args)


def _parser() -> argparse.ArgumentParser:
    general, named, stored, delivered = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    general.add_argument(
        "--rows", type=int, default=50, help="how many result rows to show"
    )
    named.add_argument(
        "--namespace",
        default=DEFAULT_NAMESPACE,
        help="the warehouse's name in Spark's catalog",
    )
    stored.add_argument("warehouse", help="the folder of the warehouse")
    delivered.add_argument(
        "source", help="a folder of CSV files, or a .parquet archive of records"
    )
    delivered.add_argument(
        "--file-pattern",
        default=DEFAULT_FILE_PATTERN,
        help="file names without .csv, such as 'shop_{table}_export'",
    )

    parser = argparse.ArgumentParser(prog="marketloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        about = command.__doc__
        subparser = commands.add_parser(
            command.__name__, help=about, description=about, parents=[*parents, general]
        )
        subparser.set_defaults(command=command)
        return subparser

    add(create, stored, named)
    add(check, stored, delivered, named)
    loader = add(load, stored, delivered, named)
    loader.add_argument(
        "--load-id", help="give the same id again to finish a load that was stopped"
    )
    mode = loader.add_mutually_exclusive_group()
    mode.add_argument(
        "--truncate", action="store_true", help="empty all nine tables first"
    )
    mode.add_argument(
        "--quarantine",
        action="store_true",
        help="set faulty records aside and load the rest",
    )
    add(repair, stored, named)
    deleter = add(delete, stored, named)
    deleter.add_argument(
        "requests", help="Parquet rows of request_id, table_name and key_value"
    )
    deleter.add_argument(
        "--purge-customers",
        action="store_true",
        help="delete customers along with their orders",
    )
    add(superseded, stored, named)
    add(compact, stored, named).add_argument(
        "--max-rows", type=int, default=5_000_000, help="the most rows in a file"
    )
    add(backup, stored, named).add_argument("output_dir")
    add(restore, stored, named).add_argument(
        "backup", help="the folder that the backup command printed"
    )
    exporter = add(export, stored, named)
    exporter.add_argument("output_dir")
    exporter.add_argument(
        "--reports",
        nargs="+",
        choices=report_suite.REPORTS,
        default=report_suite.EXPORTED_REPORTS,
    )
    add(sql, stored, named).add_argument("query")
    add(runbook, delivered, named).add_argument("output_dir")
    runner = add(run)
    runner.add_argument(
        "job", choices=JOBS, metavar="job", help=f"one of: {', '.join(JOBS)}"
    )
    runner.add_argument(
        "data_dir", help="a warehouse folder, or a folder of <table>.parquet"
    )
    runner.add_argument(
        "--output-dir", help="where the job keeps the tables that it stores"
    )
    runner.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except (
        CommandError,
        IntegrityError,
        FileNotFoundError,
        NotADirectoryError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
