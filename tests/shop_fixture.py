"""A small hand-written shop history that pins down the pipeline's semantics.

All rows are made up for the tests. The log interleaves products, customers and
orders so that every rule is exercised once: an order before its product is known, a
product insert that does not repair it, an update setting columns to NULL, an order
update counted again, an unknown customer, a rename after the last order, deletes that
are ignored, an undecodable record, a repeated delivery and a record of an uncaptured
table.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from rowtide import schemas
from rowtide.operators.scan import BUCKET_ROWS
from rowtide.plans.capture import ShopCapture

DAY = 19658  # 2023-10-28 as days since 1970-01-01
T0 = dt.datetime(2023, 11, 1, 0, 0, 0)


def product(pid, name, description, weight, price):
    return {"id": pid, "name": name, "description": description, "weight": weight, "price": price}


def customer(cid, first, last, email):
    return {"id": cid, "first_name": first, "last_name": last, "email": email}


def order(number, purchaser, quantity, product_id, total):
    return {"order_number": number, "order_date": DAY, "purchaser": purchaser,
            "quantity": quantity, "product_id": product_id, "total_price": total}


# (seq, table, op, row or raw text); seq 1 and 2 are the snapshot, loaded at seq 0.
LOG = [
    (3, "shop.orders", "c", order(1, 1, 2, 1, 20)),
    (4, "shop.orders", "c", order(2, 1, 1, 2, 7)),            # product 2 not known yet
    (5, "shop.products", "c", product(2, "beta", None, None, 7)),
    (6, "shop.products", "u", product(1, "alpha2", None, 1.5, 12)),  # NULL keeps description
    (7, "shop.orders", "u", order(1, 1, 3, 1, 36)),           # counted again
    (8, "shop.orders", "c", order(3, 2, 4, 2, 28)),           # customer 2 unknown
    (9, "shop.customers", "u", customer(1, "Ada", "Kim", "kim@example.com")),
    (10, "shop.products", "d", None),
    (11, "shop.orders", "c", order(4, 1, 1, 2, 7)),           # deleted product still joins
    (12, "shop.orders", "d", None),
    (13, "shop.products", "u", product(1, "alpha3", None, 1.5, 12)),
    (14, "shop.orders", "c", '{"order_number":5,"order_da'),  # truncated
    (15, "shop.carts", "c", {"id": 77}),                      # not captured
]
KEYS = {3: 1, 4: 2, 5: 2, 6: 1, 7: 1, 8: 3, 9: 1, 10: 2, 11: 4, 12: 2, 13: 1, 14: 5, 15: 77}


def change_rows(repeat_seq: int | None = 7) -> list[tuple]:
    out = []
    for seq, table, op, row in LOG:
        key_field = "order_number" if table == "shop.orders" else "id"
        key = json.dumps({key_field: KEYS[seq]}, separators=(",", ":"))
        after = row if isinstance(row, str) or row is None else json.dumps(row, separators=(",", ":"))
        ts = T0 + dt.timedelta(minutes=seq)
        out.append((seq, table, op, key, after, ts, ts + dt.timedelta(seconds=1)))
    if repeat_seq is not None:
        out += [r for r in out if r[0] == repeat_seq]
    return out


def capture(spark: SparkSession, bucket_rows: int = BUCKET_ROWS) -> ShopCapture:
    log = spark.createDataFrame(change_rows(), schemas.CHANGE_RECORD)
    products = spark.createDataFrame([(1, "alpha", "first", 1.5, 10)], schemas.SNAPSHOT_PRODUCTS)
    customers = spark.createDataFrame([(1, "Ada", "Lee", "ada@example.com")],
                                      schemas.SNAPSHOT_CUSTOMERS)
    orders = spark.createDataFrame([], schemas.SNAPSHOT_ORDERS)
    return ShopCapture(log, {"products": products, "customers": customers, "orders": orders},
                       bucket_rows)
