"""Tests for CSV dialect parsing and strict type casting."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal

import pytest

from marketloom import model
from marketloom.frames import create_literal_df
from marketloom.functions import csv_fields
from marketloom.model import FieldKind
from marketloom.operators import parsing
from marketloom.operators.ingest import ingest
from tests import by_hand
from tests.builders import make_records
from tests.compare import assert_same_rows, collect_rows

PARSE_CASES_BY_KIND = {
    FieldKind.INTEGER: {
        **{" 1 ": 1, "+1": 1, "01": 1, "-2147483648": -(2**31), "0" * 40 + "7": 7},
        **dict.fromkeys(
            ["", " ", "1.0", "x", "2147483648", "1\n", "\t1", "1 2", "١", "--1"]
        ),
    },
    FieldKind.MONEY: {
        **{
            text: Decimal(text)
            for text in [
                "5",
                "5.1000",
                "-.5",
                "5.",
                "+0.00",
                "9" * 16 + ".99",
                "1." + "0" * 60,
            ]
        },
        **dict.fromkeys(
            [
                "",
                ".",
                "-",
                "12.345",
                "1,5",
                "NaN",
                "Infinity",
                "1e2",
                "1" + "0" * 16,
                "0.001",
            ]
        ),
    },
    FieldKind.COORDINATE: {
        **{text: Decimal(text) for text in ["-23.12345678901234567891", "999"]},
        **dict.fromkeys(["1000", "0." + "0" * 20 + "1"]),
    },
    FieldKind.TIMESTAMP: {
        "2024-02-29": datetime(2024, 2, 29),
        " 2023-03-12T02:30:00 ": datetime(2023, 3, 12, 2, 30),
        "1500-01-01 23:59:59.000001": datetime(1500, 1, 1, 23, 59, 59, 1),
        **dict.fromkeys(
            [
                "",
                "2023",
                "2023-02-29",
                "2023-1-1",
                "0000-01-01",
                "2023-01-01 10:00",
                "now",
            ]
        ),
        **dict.fromkeys(
            f"2023-01-01 {time}"
            for time in ["24:00:00", "23:59:60", "10:00:00Z", "10:00:00.1234567"]
        ),
    },
    FieldKind.STATE: {
        "SP": "SP",
        "S": "S ",
        "": "  ",
        "SP   ": "SP",
        " S": " S",
        "😀é": "😀é",
        "SPX": None,
        " SP": None,
    },
}


@pytest.mark.parametrize("kind", PARSE_CASES_BY_KIND)
def test_cast_field_returns_exact_value_or_null(spark, kind):
    input_df = create_literal_df(
        spark, [(text,) for text in PARSE_CASES_BY_KIND[kind]], "text string"
    )
    assert (
        dict(
            collect_rows(
                input_df.selectExpr("text", csv_fields.cast_field("text", kind))
            )
        )
        == PARSE_CASES_BY_KIND[kind]
    )


def test_arbitrary_text_round_trips_through_csv_quoting(spark):
    rng = random.Random(1)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\n",
        "\r",
        "\\",
        "#",
        "\0",
        "\t",
        "é",
        "😀",
        "\ufeff",
        "NULL",
        "\u2028",
    ]
    pairs = [
        ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(2)]
        for _ in range(3_000)
    ]
    pairs.append(["long", 'word, "quoted"\n' * 50_000])

    def encode_field(text: str) -> str:
        skip_quoting = text and not set(text) & set(',"\r\n') and rng.random() < 0.7
        return text if skip_quoting else '"' + text.replace('"', '""') + '"'

    csv_rows = [
        ",".join(map(encode_field, pair)) + rng.choice(["", "\r"]) for pair in pairs
    ]
    valid_df = parsing.get_valid_rows(
        make_records(spark, {model.CATEGORY_TRANSLATION: csv_rows}),
        model.CATEGORY_TRANSLATION,
    )
    expected = [tuple(text.replace("\r\n", "\n") for text in pair) for pair in pairs]
    assert_same_rows(
        collect_rows(valid_df.select(*model.CATEGORY_TRANSLATION.columns)), expected
    )


def test_parse_records_reports_first_error_and_its_column(spark):
    # Includes deliberately corrupt records.
    expected = {
        "o,1,card,,": (None, None),
        '"",1,"",1,1': (None, None),
        "": ("malformed", None),
        "o,1,card,1": ("malformed", None),
        ",x,card,1,1,": ("malformed", None),
        'o,1,card,1,"1': ("malformed", None),
        'o,1,ca"r"d,1,1': ("malformed", None),
        ',1,card,"",x': ("invalid_value", "payment_installments"),
        "o,,card,1,1": ("null_required", "payment_sequential"),
    }
    parsed_df = parsing.parse_records(
        make_records(spark, {model.PAYMENTS: list(expected)}), model.PAYMENTS
    )
    assert {
        row.record_text: (row.fault, row.fault_column) for row in parsed_df.collect()
    } == expected


def test_ingest_loads_or_rejects_every_record(spark, tmp_path, caplog):
    csv_rows = ["o,1,p,s,2024-01-01,5,0", ",1,p,s,,,", "o,1.0,p,s,,,", "too,short"]
    result = ingest(
        make_records(spark, {model.ITEMS: csv_rows}),
        model.ITEMS,
        str(tmp_path / "items"),
    )
    assert_same_rows(
        collect_rows(result.rows),
        [
            tuple(by_hand.parse_record(text, model.ITEMS)[0].values())
            for text in csv_rows[:2]
        ],
    )
    assert_same_rows(
        collect_rows(result.rejected.select("record_text", "reason")),
        [(csv_rows[2], "invalid_value"), (csv_rows[3], "malformed")],
    )
    assert "2 records for order_items" in caplog.text
