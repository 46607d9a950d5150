"""Tests for CSV ingestion, report exports and backups."""

from __future__ import annotations

import csv
import gzip
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketloom import Tables, Warehouse, model
from marketloom.frames import create_literal_df
from marketloom.operators import backup, parsing
from marketloom.operators.constraints import IntegrityError
from marketloom.operators.loading import load
from marketloom.plans import loading, reports
from marketloom.sources import csv_lines
from marketloom.sources.csv_export import read_csv_file, write_csv_file
from marketloom.sources.csv_records import delivery_from_folder, open_delivery
from tests import odd_data
from tests.builders import make_tables, temporary_settings
from tests.compare import assert_same_rows, collect_rows
from tests.odd_data import EDGE_CASE_TEXTS

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "0",
}


def assert_same_tables(actual: Tables, expected: Tables) -> None:
    for table in model.TABLES:
        assert_same_rows(collect_rows(actual[table]), collect_rows(expected[table]))


def collect_record_texts(delivery) -> list[str]:
    return [row.record_text for row in delivery.records.orderBy("record_id").collect()]


def test_reads_records_across_block_boundaries(spark, tmp_path):
    rng = random.Random(2)
    tokens = ["word ", "\n", "\r\n", '""', ",", "\n\n"]
    records = [
        f'k{index},"{"".join(rng.choices(tokens, k=rng.randint(0, 30)))}"'
        for index in range(300)
    ]
    records[100] = 'long,"' + "a line that is far from any quote\n" * 200 + '"'
    name = model.CATEGORY_TRANSLATION.name
    (tmp_path / f"{name}_1.csv").write_bytes(
        "\n".join(['\ufeff"a header on\ntwo lines",b', *records[:200]]).encode()
    )
    (tmp_path / f"{name}_2.csv.gz").write_bytes(
        gzip.compress("\n".join(["a,b", *records[200:], ""]).encode())
    )
    with temporary_settings(spark, SMALL_PARTITION_CONF):
        delivery = delivery_from_folder(spark, str(tmp_path))
    assert collect_record_texts(delivery) == records


def test_unbalanced_quotes_and_invalid_bytes_do_not_affect_other_records(
    spark, tmp_path
):
    # Intentionally malformed input.
    lines = [
        b"header",
        b'a,"stray',
        b"b,1",
        b"c,\xff",
        b"d,1",
        b'e,"stray',
        b'f,"never closed',
        b"g,1",
    ]
    (tmp_path / f"{model.CATEGORY_TRANSLATION.name}.csv").write_bytes(b"\n".join(lines))
    parsed_df = parsing.parse_records(
        delivery_from_folder(spark, str(tmp_path)).records, model.CATEGORY_TRANSLATION
    )
    faults = dict(collect_rows(parsed_df.select("record_no", "fault")))
    assert faults == {
        1: "malformed",
        2: None,
        3: "malformed",
        4: None,
        5: "malformed",
        6: "malformed",
        7: None,
    }


def parse_records_reference(lines: list[str]) -> list[str]:
    """Group lines into CSV records using a sequential, character-by-character reference parser."""

    def ends_in_quotes(line: str, starts_in_quotes: bool) -> bool | None:
        state = "quoted" if starts_in_quotes else "start"
        is_continued_field = starts_in_quotes
        for character in line:
            if state == "quoted":
                state = "closed" if character == '"' else state
            elif character == ",":
                state, is_continued_field = "start", False
            elif character == '"' and state != "bare":
                state = "quoted"
            elif is_continued_field:
                return None
            else:
                state = "bare"
        return state == "quoted"

    records, pending = [], []
    for line in lines:
        if pending and ends_in_quotes(line, True) is None:
            records, pending = records + pending, []
        if ends_in_quotes(line, bool(pending)):
            pending.append(line)
        else:
            records = [*records, "\n".join([*pending, line])]
            pending = []
    return records + pending


@pytest.mark.parametrize(
    ("block_bytes", "max_broadcast"), [(40, 1_000), (300, 0), (100_000, 1_000)]
)
def test_random_quoting_matches_reference_parser(
    spark, tmp_path, monkeypatch, block_bytes, max_broadcast
):
    monkeypatch.setattr(csv_lines, "MAX_BROADCAST_BLOCKS", max_broadcast)
    rng, expected = random.Random(3), []
    for index in range(3):
        tokens = ['"', ',"', '",', *",,aaaaaaaaa"]
        lines = ["".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(250)]
        (tmp_path / f"sellers_{index}.csv").write_text(
            "\n".join(["header", *lines, ""])
        )
        expected += parse_records_reference(lines)
    settings = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with temporary_settings(spark, SMALL_PARTITION_CONF | settings):
        assert (
            collect_record_texts(delivery_from_folder(spark, str(tmp_path))) == expected
        )


def test_long_multiline_comment_is_read_as_one_record(spark, tmp_path):
    records = [
        'r1,o1,5,,"' + "r,o,1,,looks like a record,,\n" * 150_000 + '",,',
        "r2,o2,4,,short,,",
    ]
    (tmp_path / "order_reviews.csv").write_text("\n".join(["header", *records]))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert (
            collect_record_texts(delivery_from_folder(spark, str(tmp_path))) == records
        )


@pytest.mark.parametrize("comment", ['tv 32" ok', '"never closed'])
def test_unbalanced_quote_does_not_corrupt_subsequent_records(spark, tmp_path, comment):
    valid_records = [
        f'r{n},o,5,,"two\nlines",,' if n % 100 == 50 else f"r{n},o,5,,plain,,"
        for n in range(1_000)
    ]
    (tmp_path / "order_reviews.csv").write_text(
        "\n".join(["header", f"r,o,1,,{comment},,", *valid_records])
    )
    parsed_df = parsing.parse_records(
        delivery_from_folder(spark, str(tmp_path)).records, model.REVIEWS
    )
    assert dict(collect_rows(parsed_df.groupBy("fault").count())) == {
        None: 1_000,
        "malformed": 1,
    }


@pytest.mark.parametrize(
    ("header", "n_between"),
    [('id,"zip,city,state', 500), ('id,"zip,city,state', 0), ('i"d', 9)],
)
def test_malformed_header_does_not_consume_records(spark, tmp_path, header, n_between):
    records = [
        *(f"s{n},01001,town,SP" for n in range(n_between)),
        'x,01001,town 32",SP',
        "y,01001,town,SP",
    ]
    (tmp_path / "sellers.csv").write_text("\n".join([header, *records]))
    assert collect_record_texts(delivery_from_folder(spark, str(tmp_path))) == records


def test_only_records_spanning_blocks_are_shuffled(spark, tmp_path):
    (tmp_path / "order_items.csv").write_text('header\no1,1,"p",s,,1,0\n')
    (tmp_path / "order_reviews.csv").write_text(
        'header\nr1,o1,5,,"two\nlines",,\nr2,o1,5,,one,,\n'
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        records_df = delivery_from_folder(spark, str(tmp_path)).records
        items_plan, reviews_plan = (
            parsing.parse_records(records_df, table)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
            for table in (model.ITEMS, model.REVIEWS)
        )
    assert "Exchange hashpartitioning" not in items_plan
    assert (
        reviews_plan.count("Exchange hashpartitioning")
        == reviews_plan.count("Exchange hashpartitioning(straddler")
        == 1
    )


def test_csv_files_and_archive_load_identical_tables(spark, sample_dir, tmp_path):
    records = odd_data.read_folder(sample_dir)["csv_snapshot"]
    texts_by_file = defaultdict(list)
    for record in sorted(records, key=lambda record: record["record_id"]):
        texts_by_file[record["table_name"], record["file_name"]].append(
            record["record_text"]
        )
    for index, ((table_name, _), texts) in enumerate(texts_by_file.items()):
        (tmp_path / f"{table_name}_{index:05d}.csv").write_bytes(
            "\n".join(texts).encode()
        )
    csv_warehouse, archive_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("one", "other")
    )
    load(csv_warehouse, str(tmp_path))
    load(archive_warehouse, f"{sample_dir}/csv_snapshot.parquet")
    assert csv_warehouse.tables().reviews.count()
    assert_same_tables(csv_warehouse.tables(), archive_warehouse.tables())


def test_files_are_matched_to_tables_by_name(spark, tmp_path):
    (tmp_path / "shop_sellers_export").mkdir()
    names = [
        "shop_orders_export.csv",
        "shop_sellers_export/part-0.csv",
        "products.csv",
        "old_customers.csv",
    ]
    for name in names:
        (tmp_path / name).write_text(f"header\n{name}\n")
    (tmp_path / "shop_order_items_export.csv").touch()
    delivery = delivery_from_folder(spark, str(tmp_path), "shop_{table}_export")
    assert delivery.drops == {
        0: [model.SELLERS, model.PRODUCTS, model.ORDERS, model.ITEMS]
    }
    assert sorted(collect_record_texts(delivery)) == sorted(names[:3])


def test_source_must_be_existing_directory_or_archive(spark, tmp_path):
    (tmp_path / "customers.csv").touch()
    with pytest.raises(FileNotFoundError):
        open_delivery(spark, str(tmp_path / "missing"))
    with pytest.raises(NotADirectoryError):
        open_delivery(spark, str(tmp_path / "customers.csv"))


def test_export_writes_single_sorted_standard_csv(spark, tmp_path):
    labels = sorted(
        [*EDGE_CASE_TEXTS, " padded ", "cr\rinside", "crlf\r\ninside", '"', "\t"]
    )
    df = create_literal_df(
        spark, [(label, 1) for label in reversed(labels)], "label string, n int"
    ).repartition(3)
    write_csv_file(df.limit(1), [F.asc("label")], str(tmp_path), "report")
    path = write_csv_file(df, [F.asc("label")], str(tmp_path), "report")
    with open(path, newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [
            ["label", "n"],
            *([label, "1"] for label in labels),
        ]
    expected = [
        (label or None, 1, position) for position, label in enumerate(labels, start=1)
    ]
    assert collect_rows(read_csv_file(spark, path, df.schema)) == expected
    assert [
        entry.name for entry in tmp_path.iterdir() if not entry.name.startswith(".")
    ] == ["report.csv"]


def test_export_is_idempotent(spark, odd_dir, tmp_path):
    contents = []
    for _ in range(2):
        reports.export_reports(spark, odd_dir, str(tmp_path))
        contents.append(
            {path.name: path.read_bytes() for path in tmp_path.glob("*.csv")}
        )
    assert contents[0] == contents[1]
    assert contents[0]["payment_types_share.csv"].startswith(b"payment_type,cnt,pct\n")
    assert len(contents[0]) == 3


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_backup_round_trips(spark, folder, request):
    checks = loading.backup_to_csv(spark, request.getfixturevalue(folder)).collect()
    assert len(checks) == len(model.TABLES)
    assert all(row.is_identical and row.n_rows == row.n_read_back for row in checks)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_restore_preserves_all_tables_including_ids_and_orphans(
    spark, folder, request, tmp_path
):
    tables = Tables.from_parquet(spark, request.getfixturevalue(folder))
    warehouse = Warehouse(spark, str(tmp_path / "shop"))
    backup.restore_backup(warehouse, backup.write_backup(tables, str(tmp_path)))
    assert_same_tables(warehouse.tables(), tables)


def test_modified_backup_is_detected_and_corrupt_backup_is_rejected(spark, tmp_path):
    tables = make_tables(
        spark, {model.SELLERS: ["s1,01001,town"], model.REVIEWS: ["r1"]}
    )
    reviews_df = tables.reviews.withColumn("review_comment_message", F.lit("a\r\nb"))
    source_tables = Tables(
        spark, lambda table: reviews_df if table is model.REVIEWS else tables[table]
    )
    first_backup, second_backup = (
        backup.write_backup(source_tables, str(tmp_path)) for _ in range(2)
    )
    assert first_backup != second_backup

    def write_modified_backup(name: str, old: bytes, new: bytes) -> str:
        for part_file in Path(second_backup).glob("*/*.csv"):
            target_path = tmp_path / name / part_file.relative_to(second_backup)
            target_path.parent.mkdir(parents=True, exist_ok=True)
            target_path.write_bytes(
                part_file.read_bytes().replace(old, new).replace(b"01001", b"1001")
            )
        return str(tmp_path / name)

    checks_df = backup.verify_backup(
        source_tables, write_modified_backup("changed", b"a\r\nb", b"a\nb")
    )
    mismatches = collect_rows(checks_df.filter("NOT is_identical"))
    assert_same_rows(
        mismatches, [("sellers", 1, 1, False), ("order_reviews", 1, 1, False)]
    )
    warehouse = Warehouse(spark, str(tmp_path / "shop"))
    with pytest.raises(IntegrityError, match="malformed"):
        backup.restore_backup(
            warehouse, write_modified_backup("damaged", b"town", b"to,wn")
        )
    assert warehouse.tables().reviews.isEmpty()
