"""Declarative table specifications.

One ``TableSpec`` per table drives reading, DDL, loading and validation: the
declared schema, key, the columns the source database and the lake require,
unique columns, foreign keys, maximum string widths and the incremental-load
cutoff column, whose days partition the table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str
    lake_required: tuple[str, ...] = ()
    source_required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    cutoff_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> tuple[str, ...]:
        """Columns required by the source database or the lake, in column order."""
        wanted = set(self.lake_required) | set(self.source_required)
        return tuple(c for c in self.columns if c in wanted)

    def ddl_columns(self) -> str:
        parts = []
        for f in self.schema.fields:
            not_null = " NOT NULL" if f.name in self.lake_required else ""
            comment = " COMMENT 'key'" if f.name == self.key else ""
            parts.append(f"{f.name} {f.dataType.simpleString()}{not_null}{comment}")
        return ", ".join(parts)


CHANNELS = TableSpec(
    name="customer_acquisition_channels",
    schema=_schema(("channel_id", INT), ("category", STR), ("channel_name", STR),
                   ("description", STR), ("created_at", TS)),
    key="channel_id",
    lake_required=("channel_id", "created_at"),
    source_required=("channel_id", "channel_name", "created_at"),
    unique=("channel_id",),
    widths={"category": 30, "channel_name": 100},
    cutoff_column="created_at",
)

CUSTOMERS = TableSpec(
    name="customers",
    schema=_schema(("customer_id", BIGINT), ("name", STR), ("gender", STR), ("email", STR),
                   ("phone", STR), ("country", STR), ("registration_date", TS),
                   ("acquisition_channel_id", INT)),
    key="customer_id",
    lake_required=("customer_id", "registration_date"),
    source_required=("customer_id", "name", "gender", "email", "phone", "registration_date"),
    unique=("customer_id", "email", "phone"),
    foreign_keys=(ForeignKey("acquisition_channel_id", "customer_acquisition_channels", "channel_id"),),
    widths={"name": 100, "gender": 1, "email": 100, "phone": 20, "country": 3},
    cutoff_column="registration_date",
)

CATEGORIES = TableSpec(
    name="product_categories",
    schema=_schema(("category_id", INT), ("category_name", STR), ("parent_category_id", INT),
                   ("created_at", TS)),
    key="category_id",
    lake_required=("category_id", "created_at"),
    source_required=("category_id", "category_name", "created_at"),
    unique=("category_id",),
    foreign_keys=(ForeignKey("parent_category_id", "product_categories", "category_id"),),
    widths={"category_name": 100},
    cutoff_column="created_at",
)

PRODUCTS = TableSpec(
    name="products",
    schema=_schema(("product_id", BIGINT), ("name", STR), ("description", STR),
                   ("price", T.DecimalType(10, 2)), ("category_id", INT), ("created_at", TS),
                   ("updated_at", TS)),
    key="product_id",
    lake_required=("product_id", "category_id", "created_at"),
    source_required=("product_id", "name", "price", "created_at"),
    unique=("product_id",),
    foreign_keys=(ForeignKey("category_id", "product_categories", "category_id"),),
    widths={"name": 100},
    cutoff_column="created_at",
)

INVENTORY = TableSpec(
    name="inventory",
    schema=_schema(("inventory_id", BIGINT), ("product_id", BIGINT), ("quantity", INT),
                   ("warehouse_location", STR), ("created_at", TS), ("updated_at", TS)),
    key="inventory_id",
    lake_required=("inventory_id", "product_id", "created_at"),
    source_required=("inventory_id", "quantity", "created_at"),
    unique=("inventory_id",),
    foreign_keys=(ForeignKey("product_id", "products", "product_id"),),
    widths={"warehouse_location": 100},
    cutoff_column="created_at",
)

ORDERS = TableSpec(
    name="shop_orders",
    schema=_schema(("order_id", BIGINT), ("customer_id", BIGINT), ("order_date", TS),
                   ("order_status", STR), ("total_amount", T.DecimalType(10, 2)),
                   ("payment_method", STR), ("created_at", TS)),
    key="order_id",
    lake_required=("order_id", "customer_id", "created_at"),
    source_required=("order_id", "order_status", "created_at"),
    unique=("order_id",),
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),),
    widths={"order_status": 20, "payment_method": 50},
    cutoff_column="created_at",
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    schema=_schema(("order_item_id", BIGINT), ("order_id", BIGINT), ("product_id", BIGINT),
                   ("quantity", INT), ("price", T.DecimalType(16, 2)), ("created_at", TS)),
    key="order_item_id",
    lake_required=("order_item_id", "order_id", "product_id", "created_at"),
    source_required=("order_item_id", "quantity", "created_at"),
    unique=("order_item_id",),
    foreign_keys=(ForeignKey("order_id", "shop_orders", "order_id"),
                  ForeignKey("product_id", "products", "product_id")),
    cutoff_column="created_at",
)

API_REQUESTS = TableSpec(
    name="api_requests",
    schema=_schema(("request_id", BIGINT), ("endpoint", STR), ("method", STR),
                   ("received_at", TS), ("body", STR)),
    key="request_id",
    cutoff_column="received_at",
)

CUSTOMER_CHANGES = TableSpec(
    name="customer_changes",
    schema=_schema(("change_seq", BIGINT), ("op", STR), ("customer_id", BIGINT), ("name", STR),
                   ("gender", STR), ("email", STR), ("phone", STR), ("country", STR),
                   ("registration_date", TS), ("acquisition_channel_id", INT),
                   ("commit_ts", TS)),
    key="change_seq",
)

CART_EVENTS = TableSpec(
    name="cart_events",
    schema=_schema(("event_id", BIGINT), ("session_id", STR), ("customer_id", BIGINT),
                   ("product_id", BIGINT), ("event_type", STR), ("quantity", INT),
                   ("event_time", TS), ("ingested_at", TS)),
    key="event_id",
)

AVAILABILITY_LOGS = TableSpec(
    name="availability_logs",
    schema=_schema(("log_id", BIGINT), ("product_id", BIGINT), ("status", STR), ("log_time", TS)),
    key="log_id",
)

DIAL_CODES = TableSpec(
    name="dial_codes",
    schema=_schema(("entry_no", INT), ("code", STR), ("name", STR), ("dial_code", STR)),
    key="entry_no",
)

# The seven tables copied from the shop database, in load order.
SOURCE_TABLES: tuple[TableSpec, ...] = (
    CHANNELS, CUSTOMERS, CATEGORIES, PRODUCTS, INVENTORY, ORDERS, ORDER_ITEMS)

# Every raw table the lake receives.
RAW_TABLES: tuple[TableSpec, ...] = SOURCE_TABLES + (
    API_REQUESTS, CUSTOMER_CHANGES, CART_EVENTS, AVAILABILITY_LOGS, DIAL_CODES)

BY_NAME: dict[str, TableSpec] = {s.name: s for s in RAW_TABLES}


def spec(name: str) -> TableSpec:
    return BY_NAME[name]
