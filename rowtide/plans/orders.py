"""Order records enriched with products and customers as they stood at each record.

An order record sees a dimension's state as of its own position: per column the last
non-NULL value among the key's records before it, dimension rows first at equal
position. The key is unknown (all looked-up columns NULL) when it has no record before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide import schemas
from rowtide.operators.asof import asof_lookup
from rowtide.operators.latest import last_record_by_key
from rowtide.plans.capture import ShopCapture

ORDER_FACT_COLUMNS = ["seq", "order_number", "order_date", "purchaser", "quantity",
                      "product_id", "total_price"]


def with_product_asof(capture: ShopCapture, facts: DataFrame, columns: dict[str, str],
                      fact_key: str = "product_id") -> DataFrame:
    return asof_lookup(facts, capture.states(schemas.PRODUCTS, unique=False), fact_key=fact_key,
                       dim_key="id", columns=columns, spread="order_number",
                       layout=capture.layout)


def with_customer_asof(capture: ShopCapture, facts: DataFrame, columns: dict[str, str],
                       fact_key: str = "purchaser") -> DataFrame:
    return asof_lookup(facts, capture.states(schemas.CUSTOMERS, unique=False), fact_key=fact_key,
                       dim_key="id", columns=columns, spread="order_number",
                       layout=capture.layout)


def order_records(capture: ShopCapture, unique: bool = True) -> DataFrame:
    """Every order state: snapshot orders at seq 0 and decodable inserts and updates."""
    return capture.states(schemas.ORDERS, unique).select(*ORDER_FACT_COLUMNS)


def order_product_asof(capture: ShopCapture) -> DataFrame:
    facts = order_records(capture).select(
        "seq", "order_number", F.col("product_id").alias("order_product_id"))
    joined = with_product_asof(capture, facts, {"product_id": "id", "product_name": "name",
                                                "product_price": "price"},
                               fact_key="order_product_id")
    return joined.select("seq", "order_number", "order_product_id", "product_id",
                         "product_name", "product_price")


def order_customer_asof(capture: ShopCapture) -> DataFrame:
    facts = order_records(capture).select("seq", "order_number", "purchaser")
    joined = with_customer_asof(capture, facts, {"customer_id": "id", "first_name": "first_name",
                                                 "last_name": "last_name", "email": "email"})
    return joined.select("seq", "order_number", "purchaser", "customer_id", "first_name",
                         "last_name", "email")


ENRICHED_ORDER_COLUMNS = ["order_number", "product_id", "product_name", "quantity", "order_date",
                          "customer_id", "customer_email", "total_price"]


def enrich_orders(capture: ShopCapture, facts: DataFrame) -> DataFrame:
    """Attach product id and name, customer id and email, each as of the record."""
    renamed = facts.withColumnRenamed("product_id", "order_product_id")
    with_product = with_product_asof(capture, renamed, {"product_id": "id", "product_name": "name"},
                                     fact_key="order_product_id")
    return with_customer_asof(capture, with_product, {"customer_id": "id",
                                                      "customer_email": "email"})


def enriched_order_events(capture: ShopCapture) -> DataFrame:
    """One enriched row per order insert or update record, never merged by order."""
    return enrich_orders(capture, order_records(capture)).select("seq", *ENRICHED_ORDER_COLUMNS)


def enriched_orders(capture: ShopCapture) -> DataFrame:
    """One row per order from its last record, enriched as of that record.

    Only each order's last record is looked up: the whole-row replacement happens
    before the as-of joins, so their input is one row per order.
    """
    last = last_record_by_key(order_records(capture, unique=False), "order_number",
                              [c for c in ORDER_FACT_COLUMNS if c != "order_number"], ["seq"])
    return enrich_orders(capture, last).select(*ENRICHED_ORDER_COLUMNS)
