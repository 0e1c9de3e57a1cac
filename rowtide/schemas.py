"""Declared schemas of the shop's tables, its change records and its outputs.

Nothing is inferred: every reader and JSON decoder uses one of these types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# One captured change: `after` holds the whole new row as compact JSON, NULL for a delete.
CHANGE_RECORD = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("source_table", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("after", T.StringType()),
    T.StructField("source_ts", T.TimestampType()),
    T.StructField("captured_at", T.TimestampType()),
])

SNAPSHOT_CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
])

# The source stores weight as single precision.
SNAPSHOT_PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("weight", T.FloatType()),
    T.StructField("price", T.IntegerType()),
])

SNAPSHOT_ORDERS = T.StructType([
    T.StructField("order_number", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("purchaser", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("total_price", T.IntegerType()),
])

CUSTOMER_IMPORT = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

# Row states as they travel in `after`: dates are integer days since 1970-01-01.
WIRE_CUSTOMER = SNAPSHOT_CUSTOMERS
WIRE_PRODUCT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("price", T.IntegerType()),
])
WIRE_ORDER = T.StructType([
    T.StructField("order_number", T.LongType()),
    T.StructField("order_date", T.IntegerType()),
    T.StructField("purchaser", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("total_price", T.IntegerType()),
])


@dataclass(frozen=True)
class Entity:
    """A captured source table.

    `tier` orders records that share a log position: dimensions (0) are applied
    before facts (1), so a snapshot order sees the snapshot's products and customers.
    """

    name: str
    source_table: str
    snapshot_table: str
    key: str
    wire_schema: T.StructType
    snapshot_schema: T.StructType
    tier: int

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.wire_schema.fields]

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.columns if c != self.key]


CUSTOMERS = Entity("customers", "shop.customers", "shop_customers", "id",
                   WIRE_CUSTOMER, SNAPSHOT_CUSTOMERS, 0)
PRODUCTS = Entity("products", "shop.products", "shop_products", "id",
                  WIRE_PRODUCT, SNAPSHOT_PRODUCTS, 0)
ORDERS = Entity("orders", "shop.orders", "shop_orders", "order_number",
                WIRE_ORDER, SNAPSHOT_ORDERS, 1)

ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS)
CAPTURED_TABLES = tuple(e.source_table for e in ENTITIES)

# Log position of the snapshot rows; every change record comes after it.
SNAPSHOT_SEQ = 0
# Operation codes: r snapshot read, c insert, u update, d delete.
UPSERT_OPS = ("r", "c", "u")


def entity_for(source_table: str) -> Entity:
    for entity in ENTITIES:
        if entity.source_table == source_table:
            return entity
    raise KeyError(source_table)
