"""End-to-end CLI test, from warehouse creation to report export."""

from __future__ import annotations

from marketloom import model
from marketloom.cli import main
from marketloom.frames import create_literal_df
from marketloom.sources.csv_export import write_csv_folder
from marketloom.sources.tables import DELETE_REQUESTS_SCHEMA
from tests.builders import make_tables
from tests.shop import SHOP_CSV_ROWS


def test_cli_end_to_end(spark, tmp_path, capsys):
    source, warehouse, exports, requests = (
        str(tmp_path / name) for name in ("csv", "shop", "exports", "requests")
    )
    for table in model.TABLES:
        write_csv_folder(
            make_tables(spark, SHOP_CSV_ROWS)[table].select(*table.csv_columns),
            f"{source}/{table.name}",
        )
    request_rows = [(1, "market_orders", "o3"), (2, "sellers", "s1")]
    create_literal_df(spark, request_rows, DELETE_REQUESTS_SCHEMA).write.parquet(
        requests
    )

    def run_cli(command: str, *args: str, exit_code: int = 0) -> str:
        assert main([command, warehouse, *args, "--namespace", "cli_shop"]) == exit_code
        return "".join(capsys.readouterr())

    assert "run 'create' first" in run_cli("load", source, exit_code=1)
    run_cli("create")
    assert run_cli("load", source).count("loaded") == 9
    assert "repeated_key" in run_cli("load", source, exit_code=1)
    assert "|o1 " in run_cli("check", source)
    assert "cat_x" in run_cli("repair")
    assert "blocking" in run_cli("delete", requests)
    assert "order_items/v000000000" in run_cli("superseded")
    backup_path = run_cli("backup", str(tmp_path / "backups")).strip()
    assert run_cli("load", source, "--truncate").count("loaded") == 9
    assert "n_overlaps" in run_cli("compact")
    run_cli("restore", backup_path)
    try:
        assert "|4 " in run_cli("sql", "SELECT count(*) FROM market_orders")
    finally:
        spark.catalog.setCurrentDatabase("default")
    run_cli("export", exports)
    assert (tmp_path / "exports" / "top_categories_revenue.csv").read_text() == (
        "category,revenue\nbeta,\n(unknown),100.00\nalpha,99.97\n"
    )

    assert main(["run", "order_status_counts", warehouse]) == 0
    assert "|delivered   |2 " in capsys.readouterr().out
    assert (
        main(["run", "order_mart", warehouse, "--output-dir", str(tmp_path / "marts")])
        == 0
    )
    assert list((tmp_path / "marts" / "order_mart").rglob("*.parquet"))
