"""Generate random edge-case tables that enforce only primary key and NOT NULL constraints.

All values are synthetic test data, and the CSV records are intentionally corrupted.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketloom import model
from marketloom.model import Field, FieldKind, Table

ARROW_TYPES = {
    FieldKind.TEXT: pa.string(),
    FieldKind.STATE: pa.string(),
    FieldKind.INTEGER: pa.int32(),
    FieldKind.MONEY: pa.decimal128(18, 2),
    FieldKind.COORDINATE: pa.decimal128(23, 20),
    FieldKind.TIMESTAMP: pa.timestamp("us"),
    FieldKind.SERIAL: pa.int64(),
}
RECORD_COLUMNS = {
    "table_name": pa.string(),
    "file_name": pa.string(),
    "record_no": pa.int32(),
    "record_text": pa.string(),
}
SCHEMAS = {
    **{
        table.name: pa.schema({f.name: ARROW_TYPES[f.kind] for f in table.fields})
        for table in model.TABLES
    },
    "csv_snapshot": pa.schema({"record_id": pa.int64(), **RECORD_COLUMNS}),
    "csv_increments": pa.schema(
        {"record_id": pa.int64(), "drop_no": pa.int32(), **RECORD_COLUMNS}
    ),
    "delete_requests": pa.schema(
        {"request_id": pa.int64(), "table_name": pa.string(), "key_value": pa.string()}
    ),
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "a,b",
    'say "hi"',
    "back\\",
    "two\nlines",
    "e\u0301",
    *"éÉ\uff5e😀",
    "#x",
    "it's",
]
POOL_SIZES = {
    "customer_id": 90,
    "customer_unique_id": 50,
    "seller_id": 12,
    "product_id": 70,
    "order_id": 160,
    "review_id": 250,
    "product_category_name": 6,
    "product_category_name_english": 5,
}
LABELS = {
    "order_status": [
        "delivered",
        "shipped",
        "canceled",
        "unavailable",
        "Delivered",
        "delivered ",
        "",
    ],
    "payment_type": ["card", "Card", "slip", "", " ", 'a,"b"', "a+b", "two\nlines"],
}
STATES = ["AA", "BB", "aa", "A ", "  ", "😀é"]
ZIP_PREFIXES = ["01234", "1234", "", *map(str, range(8))]
EDGE_CASE_TIMESTAMPS = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 2, 28, 23, 59, 59, 999_999),
    datetime(2023, 3, 6),
    datetime(2023, 3, 13),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(1500, 1, 1),
]
EDGE_CASE_FIELDS = [
    '""',
    "",
    "x",
    "1.0",
    '"1,5"',
    "NaN",
    "12.345",
    " 7 ",
    "+1",
    "2023-02-30",
    "2023-03-01",
    "ABC",
    "1e2",
]


class RowGenerator:
    """Generate random rows with skew: the first value in each pool is sampled about a third of the time."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, pool: list):
        return pool[0] if self.random.random() < 0.3 else self.random.choice(pool)

    def pool(self, column: str, growth: int = 1) -> list[str]:
        return [
            f"{column[0]}{i:x}" for i in range(growth * POOL_SIZES[column])
        ] + EDGE_CASE_TEXTS

    def value(self, field: Field, growth: int):
        rand = self.random.random()
        randint = self.random.randint
        if not field.required and self.random.random() < 0.12:
            return None
        if field.name in POOL_SIZES:
            return self.pick(self.pool(field.name, growth))
        if field.kind is FieldKind.TEXT:
            return self.pick(
                LABELS.get(field.name)
                or (ZIP_PREFIXES if "zip" in field.name else EDGE_CASE_TEXTS)
            )
        if field.kind is FieldKind.STATE:
            return self.pick(STATES)
        if field.kind is FieldKind.MONEY:
            edge_value = self.random.choice(
                [0, -1, -5_000, 4_999, 5_000, 50_000, 10**13 - 1]
            )
            return Decimal(edge_value if rand < 0.2 else randint(1, 60_000)).scaleb(-2)
        if field.kind is FieldKind.COORDINATE:
            edge_value = Decimal(self.random.choice([0, 90, -90, 91, 181]))
            return (
                edge_value
                if rand < 0.3
                else Decimal(randint(-(10**21), 10**21)).scaleb(-20)
            )
        if field.kind is FieldKind.TIMESTAMP:
            typical_value = datetime(2023, 2, 1) + timedelta(
                microseconds=randint(0, 70 * 86_400 * 10**6)
            )
            return (
                self.random.choice(EDGE_CASE_TIMESTAMPS)
                if rand < 0.2
                else typical_value
            )
        if field.required:
            return randint(-3, 3_000)
        return (
            self.random.choice([0, -1, 2**31 - 1, -(2**31)])
            if rand < 0.05
            else randint(1, 5)
        )

    def rows(self, table: Table, n_samples: int, growth: int = 1) -> list[dict]:
        sampled_rows = [
            {field.name: self.value(field, growth) for field in table.fields}
            for _ in range(n_samples)
        ]
        if not table.key:
            return sampled_rows + sampled_rows[: n_samples // 4]
        return list(
            {
                tuple(row[column] for column in table.key): row for row in sampled_rows
            }.values()
        )

    def record(self, table: Table, row: dict, corruption_rate: float) -> str:
        fields = [self.csv_field(row[column]) for column in table.csv_columns]
        if self.random.random() < corruption_rate:
            fields[self.random.randrange(len(fields))] = self.random.choice(
                EDGE_CASE_FIELDS
            )
        if self.random.random() < corruption_rate / 3:
            fields = self.random.choice(
                [fields[:-1], [*fields, ""], [*fields[:-1], '"open'], [""]]
            )
        return ",".join(fields) + self.random.choice(["", "\r"])

    def csv_field(self, value) -> str:
        if value is None:
            return ""
        text = format(value, "f") if isinstance(value, Decimal) else str(value)
        needs_quotes = (
            not text
            or any(char in text for char in ',"\n')
            or self.random.random() < 0.1
        )
        escaped = text.replace('"', '""').replace(
            "\n", self.random.choice(["\n", "\r\n"])
        )
        return f'"{escaped}"' if needs_quotes else text

    def file(
        self, table: Table, rows: list[dict], corruption_rate: float, **extra_columns
    ) -> list[dict]:
        records = [
            "\ufeffany,header",
            *(self.record(table, row, corruption_rate) for row in rows),
        ]
        file_metadata = {
            "table_name": table.name,
            "file_name": f"{table.name}.csv",
            **extra_columns,
        }
        return [
            {**file_metadata, "record_no": i, "record_text": text}
            for i, text in enumerate(records)
        ]


def drop_orphans(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    valid_rows = {}
    for table in model.TABLES:
        valid_rows[table.name] = tables[table.name]
        for foreign_key in model.get_immediate_foreign_keys(table):
            parent_keys = {
                None,
                *(
                    row[foreign_key.column]
                    for row in valid_rows[foreign_key.parent.name]
                ),
            }
            valid_rows[table.name] = [
                row
                for row in valid_rows[table.name]
                if row[foreign_key.column] in parent_keys
            ]
    return valid_rows


def generate_dataset(seed: int) -> dict[str, list[dict]]:
    """Generate the nine tables, a loadable full CSV snapshot, dirty incremental batches and delete requests."""
    generator = RowGenerator(seed)
    sizes = dict(
        zip(model.TABLES, (300, 60, 150, 25, 250, 500, 1_100, 300, 350), strict=True)
    )
    data = {table.name: generator.rows(table, size) for table, size in sizes.items()}
    valid_rows = drop_orphans(data)
    snapshot = [
        record
        for table in model.TABLES
        for record in generator.file(table, valid_rows[table.name], 0)
    ]
    increments = [
        {
            "table_name": "Customers",
            "file_name": "x",
            "record_no": 1,
            "record_text": "x",
            "drop_no": 9,
        }
    ]
    for batch_no in (-1, 2, 10):
        for table in model.TABLES:
            rows = generator.rows(table, 60, growth=2) + data[table.name][:10]
            increments += generator.file(table, rows + rows[:8], 0.25, drop_no=batch_no)
    increments += generator.file(
        model.REVIEWS, valid_rows[model.REVIEWS.name][:20], 0, drop_no=3
    )
    for name, records in (("csv_snapshot", snapshot), ("csv_increments", increments)):
        ids = generator.random.sample(range(-(10**12), 10**12), len(records))
        data[name] = [
            {**record, "record_id": record_id}
            for record, record_id in zip(records, ids, strict=True)
        ]
    data["delete_requests"] = [
        {
            "request_id": generator.pick(list(range(12))),
            "table_name": table.name,
            "key_value": generator.random.choice(keys),
        }
        for table in (
            model.ORDERS,
            model.CUSTOMERS,
            model.PRODUCTS,
            model.SELLERS,
            model.CATEGORY_TRANSLATION,
        )
        for keys in [[None, *generator.pool(table.key[0])]]
        for _ in range(len(keys) // 2)
    ]
    return data


def write_folder(data_dir: Path, data: dict[str, list[dict]]) -> str:
    """Write each table to ``data_dir`` as Parquet. Tables missing from ``data`` are empty; missing columns are null."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(data.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_folder(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
