"""Pure-Python reference implementations for testing the Spark jobs that cannot be expressed in SQL."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

from marketloom import model
from marketloom.model import FieldKind, Table

Data = dict[str, list[dict]]


def split_record(text: str) -> list[str | None] | None:
    """Split a CSV record into fields, character by character. Return None if a quote is unterminated."""
    tokens, in_quotes = [""], False
    for character in text.removesuffix("\r"):
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            tokens.append("")
        else:
            tokens[-1] += character
    if in_quotes:
        return None
    return [
        (
            t[1:-1].replace('""', '"').replace("\r\n", "\n")
            if t.startswith('"')
            else t or None
        )
        for t in tokens
    ]


def _parse_decimal(text: str, precision: int, scale: int) -> Decimal:
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        raise ValueError(text)
    integer_part, _, fraction = text.lstrip("+-").partition(".")
    if (
        len(integer_part.lstrip("0")) > precision - scale
        or len(fraction.rstrip("0")) > scale
    ):
        raise ValueError(text)
    return Decimal(text)


def parse_value(text: str | None, kind: FieldKind):
    """Parse a field into its typed value. Raise ValueError if it is invalid."""
    if text is None or kind is FieldKind.TEXT:
        return text
    trimmed = text.strip(" ")
    if kind is FieldKind.STATE and len(text.rstrip(" ")) <= 2:
        return text.rstrip(" ").ljust(2)
    if (
        kind is FieldKind.INTEGER
        and re.fullmatch("[+-]?[0-9]+", trimmed)
        and -(2**31) <= int(trimmed) < 2**31
    ):
        return int(trimmed)
    if kind is FieldKind.MONEY:
        return _parse_decimal(trimmed, 18, 2)
    if kind is FieldKind.COORDINATE:
        return _parse_decimal(trimmed, 23, 20)
    if kind is FieldKind.TIMESTAMP and re.fullmatch(
        r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?", trimmed, re.ASCII
    ):
        parts = re.split("[-T :.]", trimmed)
        return datetime(
            *map(int, parts[:6]),
            *(int(fraction.ljust(6, "0")) for fraction in parts[6:]),
        )
    raise ValueError(text)


def parse_record(text: str, table: Table) -> tuple[dict | None, str | None]:
    """Parse a CSV record and return the typed row and its first validation error, if any."""
    fields = split_record(text)
    if fields is None or len(fields) != len(table.csv_fields):
        return None, "malformed"
    try:
        row = {
            column.name: parse_value(fields[i], column.kind)
            for i, column in enumerate(table.csv_fields)
        }
    except ValueError:
        return None, "invalid_value"
    is_missing_required = any(
        column.required and row[column.name] is None for column in table.csv_fields
    )
    return row, "null_required" if is_missing_required else None


class ReferenceDatabase:
    """In-memory tables that enforce constraints on every insert."""

    def __init__(self, data: Data):
        self.rows = {table: list(data.get(table.name, [])) for table in model.TABLES}
        self.keys = {
            table: {self._key(table, row) for row in rows}
            for table, rows in self.rows.items()
        }

    @staticmethod
    def _key(table: Table, row: dict) -> tuple:
        return tuple(row[column] for column in table.key)

    def insert(self, table: Table, text: str) -> str | None:
        row, error = parse_record(text, table)
        if error:
            return error
        for foreign_key in model.get_immediate_foreign_keys(table):
            if (
                row[foreign_key.column] is not None
                and (row[foreign_key.column],) not in self.keys[foreign_key.parent]
            ):
                return "missing_parent"
        if table.serial:
            row[table.serial] = max(self.keys[table], default=(0,))[0] + 1
        if table.key and self._key(table, row) in self.keys[table]:
            return "repeated_key"
        self.rows[table].append(row)
        self.keys[table].add(self._key(table, row))
        return None

    def insert_all_or_none(self, table: Table, texts: list[str]) -> bool:
        snapshot = list(self.rows[table]), set(self.keys[table])
        if any(self.insert(table, text) for text in texts):
            self.rows[table], self.keys[table] = snapshot
            return False
        return True

    def tuples(self, table: Table) -> list[tuple]:
        return [
            tuple(row[column] for column in table.columns) for row in self.rows[table]
        ]


def _files(records: list[dict]):
    """Yield ``(drop_no, table, records)`` in load order. Records are in arrival order and include headers."""
    records_by_file = defaultdict(list)
    for record in sorted(records, key=lambda record: record["record_id"]):
        records_by_file[record.get("drop_no", 0), record["table_name"]].append(record)
    for drop_no in sorted({drop_no for drop_no, _ in records_by_file}):
        for table in model.TABLES:
            yield drop_no, table, records_by_file[drop_no, table.name]


def load(database: ReferenceDatabase, records: list[dict]) -> list[tuple]:
    """Load records in strict mode and return the load log as ``drop_no, table_name, status, n_rows``."""
    log, failed_drops = [], set()
    for drop_no, table, file_records in _files(records):
        if drop_no in failed_drops:
            status = "not_run"
        elif not file_records:
            status = "skipped"
        elif database.insert_all_or_none(
            table,
            [record["record_text"] for record in file_records if record["record_no"]],
        ):
            status = "loaded"
        else:
            status = "failed"
            failed_drops.add(drop_no)
        log.append((drop_no, table.name, status, len(database.rows[table])))
    return log


def load_with_quarantine(
    database: ReferenceDatabase, records: list[dict]
) -> list[tuple]:
    """Load valid records and return the rejected ones as ``record_id, drop_no, table_name, reason``."""
    return [
        (record["record_id"], drop_no, table.name, reason)
        for drop_no, table, file_records in _files(records)
        for record in file_records
        if record["record_no"]
        and (reason := database.insert(table, record["record_text"]))
    ]


def linked_customers(data: Data) -> list[tuple]:
    components = {row["customer_id"]: {row["customer_id"]} for row in data["customers"]}
    customer_by_order = {
        row["order_id"]: row["customer_id"] for row in data["market_orders"]
    }
    links = [
        ("buyer", row["customer_unique_id"], row["customer_id"])
        for row in data["customers"]
    ]
    links += [
        ("review", row["review_id"], customer_by_order.get(row["order_id"]))
        for row in data["order_reviews"]
    ]
    first_seen = {}
    for link_type, link_key, customer in links:
        if link_key is not None and customer in components:
            merged = (
                components[customer]
                | components[first_seen.setdefault((link_type, link_key), customer)]
            )
            components.update(dict.fromkeys(merged, merged))
    return [
        (customer, min(component), len(component))
        for customer, component in components.items()
    ]


def propagated_categories(data: Data) -> list[tuple]:
    labels = {
        row["product_id"]: row["product_category_name"] for row in data["products"]
    }
    baskets = defaultdict(set)
    for item in data["order_items"]:
        if item["product_id"] in labels:
            baskets[item["order_id"]].add(item["product_id"])
    result = {
        product: (None, None) for product, label in labels.items() if label is None
    }
    for step in range(1, len(labels) + 1):
        votes = defaultdict(Counter)
        for basket in baskets.values():
            known_labels = [
                labels[product] for product in basket if labels[product] is not None
            ]
            for product in basket:
                if known_labels and labels[product] is None:
                    votes[product].update(known_labels)
        if not votes:
            break
        for product, vote_counts in votes.items():
            labels[product] = min(
                (-weight, category) for category, weight in vote_counts.items()
            )[1]
            result[product] = labels[product], step
    return [(product, *suggestion) for product, suggestion in result.items()]
