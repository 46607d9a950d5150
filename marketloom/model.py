"""Schema definitions for the nine warehouse tables: columns, primary keys, foreign keys and load order."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum


class FieldKind(Enum):
    """The logical type of a column, which determines its Spark type and how it is parsed from CSV."""

    TEXT = "text"
    STATE = "state"
    INTEGER = "integer"
    BIG_INTEGER = "big integer"
    MONEY = "money"
    COORDINATE = "coordinate"
    TIMESTAMP = "timestamp"
    SERIAL = "serial"


SPARK_TYPES = {
    FieldKind.TEXT: "string",
    FieldKind.STATE: "string",
    FieldKind.INTEGER: "int",
    FieldKind.BIG_INTEGER: "bigint",
    FieldKind.MONEY: "decimal(18,2)",
    FieldKind.COORDINATE: "decimal(23,20)",
    FieldKind.TIMESTAMP: "timestamp_ntz",
    FieldKind.SERIAL: "bigint",
}


class OnDelete(Enum):
    """The referential action applied to child rows when their parent is deleted."""

    CASCADE = "cascade"
    RESTRICT = "restrict"
    SET_NULL = "set null"


@dataclass(frozen=True)
class Field:
    """One column of a warehouse table."""

    name: str
    kind: FieldKind = FieldKind.TEXT
    required: bool = False

    @property
    def data_type(self) -> str:
        return SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class Table:
    """A warehouse table. ``key`` is its primary key, or empty if duplicate rows are allowed."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return self.schema_of(*self.columns)

    def schema_of(self, *columns: str) -> str:
        """Return the DDL schema string for the given columns."""
        types = {field.name: field.data_type for field in self.fields}
        return ", ".join(f"{column} {types[column]}" for column in columns)

    @property
    def serial(self) -> str | None:
        """The surrogate key column generated by the loader, if the table has one."""
        return next(
            (field.name for field in self.fields if field.kind is FieldKind.SERIAL),
            None,
        )

    @property
    def csv_fields(self) -> list[Field]:
        """The fields of a CSV record, in positional order."""
        return [field for field in self.fields if field.kind is not FieldKind.SERIAL]

    @property
    def csv_columns(self) -> list[str]:
        return [field.name for field in self.csv_fields]

    @property
    def csv_key(self) -> list[str]:
        """The primary key if it comes from the source CSV (and so may have duplicates), otherwise empty."""
        return [] if self.serial else list(self.key)


@dataclass(frozen=True)
class ForeignKey:
    """A child column that references the parent's primary key column of the same name.

    A ``deferred`` key is validated after the post-load repair step rather than during the load.
    """

    child: Table
    parent: Table
    on_delete: OnDelete
    deferred: bool = False

    @property
    def column(self) -> str:
        return self.parent.key[0]


# The columns of each table, in the order of its CSV export.
CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", required=True),
        Field("customer_unique_id"),
        Field("customer_zip_code_prefix"),
        Field("customer_city"),
        Field("customer_state", FieldKind.STATE),
    ),
    key=("customer_id",),
)

SELLERS = Table(
    "sellers",
    (
        Field("seller_id", required=True),
        Field("seller_zip_code_prefix"),
        Field("seller_city"),
        Field("seller_state", FieldKind.STATE),
    ),
    key=("seller_id",),
)

GEOLOCATION = Table(
    "geolocation",
    (
        Field("geolocation_zip_code_prefix"),
        Field("geolocation_lat", FieldKind.COORDINATE),
        Field("geolocation_lng", FieldKind.COORDINATE),
        Field("geolocation_city"),
        Field("geolocation_state", FieldKind.STATE),
    ),
)

CATEGORY_TRANSLATION = Table(
    "product_category_name_translation",
    (
        Field("product_category_name", required=True),
        Field("product_category_name_english"),
    ),
    key=("product_category_name",),
)

# The two "lenght" columns intentionally match the misspelling in the marketplace's exports.
PRODUCTS = Table(
    "products",
    (
        Field("product_id", required=True),
        Field("product_category_name"),
        Field("product_name_lenght", FieldKind.INTEGER),
        Field("product_description_lenght", FieldKind.INTEGER),
        Field("product_photos_qty", FieldKind.INTEGER),
        Field("product_weight_g", FieldKind.INTEGER),
        Field("product_length_cm", FieldKind.INTEGER),
        Field("product_height_cm", FieldKind.INTEGER),
        Field("product_width_cm", FieldKind.INTEGER),
    ),
    key=("product_id",),
)

ORDERS = Table(
    "market_orders",
    (
        Field("order_id", required=True),
        Field("customer_id", required=True),
        Field("order_status"),
        Field("order_purchase_timestamp", FieldKind.TIMESTAMP),
        Field("order_approved_at", FieldKind.TIMESTAMP),
        Field("order_delivered_carrier_date", FieldKind.TIMESTAMP),
        Field("order_delivered_customer_date", FieldKind.TIMESTAMP),
        Field("order_estimated_delivery_date", FieldKind.TIMESTAMP),
    ),
    key=("order_id",),
)

ITEMS = Table(
    "order_items",
    (
        Field("order_id", required=True),
        Field("order_item_id", FieldKind.INTEGER, required=True),
        Field("product_id", required=True),
        Field("seller_id", required=True),
        Field("shipping_limit_date", FieldKind.TIMESTAMP),
        Field("price", FieldKind.MONEY),
        Field("freight_value", FieldKind.MONEY),
    ),
    key=("order_id", "order_item_id"),
)

PAYMENTS = Table(
    "order_payments",
    (
        Field("order_id", required=True),
        Field("payment_sequential", FieldKind.INTEGER, required=True),
        Field("payment_type"),
        Field("payment_installments", FieldKind.INTEGER),
        Field("payment_value", FieldKind.MONEY),
    ),
    key=("order_id", "payment_sequential"),
)

REVIEWS = Table(
    "order_reviews",
    (
        Field("id", FieldKind.SERIAL, required=True),
        Field("review_id"),
        Field("order_id"),
        Field("review_score", FieldKind.INTEGER),
        Field("review_comment_title"),
        Field("review_comment_message"),
        Field("review_creation_date", FieldKind.TIMESTAMP),
        Field("review_answer_timestamp", FieldKind.TIMESTAMP),
    ),
    key=("id",),
)

# In load order: every parent comes before its children.
TABLES = (
    CUSTOMERS,
    SELLERS,
    GEOLOCATION,
    CATEGORY_TRANSLATION,
    PRODUCTS,
    ORDERS,
    ITEMS,
    PAYMENTS,
    REVIEWS,
)

FOREIGN_KEYS = (
    ForeignKey(ORDERS, CUSTOMERS, OnDelete.RESTRICT),
    ForeignKey(ITEMS, ORDERS, OnDelete.CASCADE),
    ForeignKey(ITEMS, PRODUCTS, OnDelete.RESTRICT),
    ForeignKey(ITEMS, SELLERS, OnDelete.RESTRICT),
    ForeignKey(PAYMENTS, ORDERS, OnDelete.CASCADE),
    ForeignKey(REVIEWS, ORDERS, OnDelete.CASCADE),
    ForeignKey(PRODUCTS, CATEGORY_TRANSLATION, OnDelete.SET_NULL, deferred=True),
)


def get_immediate_foreign_keys(child: Table) -> list[ForeignKey]:
    """Return the non-deferred foreign keys that incoming rows of ``child`` must satisfy."""
    return [fk for fk in FOREIGN_KEYS if fk.child is child and not fk.deferred]


def get_child_load_order() -> list[list[Table]]:
    """Return the child tables grouped by dependency depth, so that each group loads after its parents."""
    depths: dict[Table, int] = {}
    for table in TABLES:
        depths[table] = max(
            (depths[fk.parent] + 1 for fk in get_immediate_foreign_keys(table)),
            default=0,
        )
    return [
        [table for table in TABLES if depths[table] == depth]
        for depth in range(1, max(depths.values()) + 1)
    ]


def get_referencing_keys(parent: Table, on_delete: OnDelete) -> list[ForeignKey]:
    """Return the foreign keys that reference ``parent`` with the given delete action."""
    return [
        fk for fk in FOREIGN_KEYS if fk.parent is parent and fk.on_delete is on_delete
    ]
