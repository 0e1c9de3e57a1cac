"""Jobs for order records enriched with products and customers as of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide import schemas
from rowtide.jobs.capture_sql import with_capture
from rowtide.jobs.rejected import write_rejects
from rowtide.plans import orders
from rowtide.plans.capture import ShopCapture
from rowtide.session import run_folder
from rowtide.sinks.logs import AVRO_FORMAT, append_batch, read_log
from rowtide.sinks.tables import save_table


def order_product_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order record with the product as it stood when the record arrived."""
    return orders.order_product_asof(ShopCapture.load(spark, data_dir).decode_once())


def order_customer_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order record with its purchaser as the customer stood when the record arrived."""
    return orders.order_customer_asof(ShopCapture.load(spark, data_dir).decode_once())


def publish_order_events(capture: ShopCapture, log_path: str, batch_id: int = 0) -> None:
    """Append the enriched order records to an Avro log keyed by order number."""
    append_batch(orders.enriched_order_events(capture), log_path, batch_id,
                 key="order_number", order="seq", fmt=AVRO_FORMAT)


def enriched_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-only log of every order insert and update, enriched as of its arrival."""
    run = run_folder(spark, "enriched_order_events")
    publish_order_events(ShopCapture.load(spark, data_dir).decode_once(), f"{run}/enriched_order_events")
    return read_log(spark, f"{run}/enriched_order_events", fmt=AVRO_FORMAT) \
        .select("seq", *orders.ENRICHED_ORDER_COLUMNS)


def publish_enriched_orders(capture: ShopCapture, target: str, rejects: str,
                            version: int = 1) -> DataFrame:
    """Write the undecodable records of all three tables as rejects and upsert the order detail table."""
    write_rejects(capture, rejects, schemas.ORDERS, schemas.PRODUCTS, schemas.CUSTOMERS,
                  version=version)
    return save_table(orders.enriched_orders(capture), target, "order_number")


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order detail table: each order's last record, enriched as of that record."""
    run = run_folder(spark, "enriched_orders")
    table = publish_enriched_orders(ShopCapture.load(spark, data_dir).decode_once(), f"{run}/enriched_orders",
                                    f"{run}/rejects")
    return table.select(*orders.ENRICHED_ORDER_COLUMNS)


_DIM_VERSIONS = """pv AS (
    SELECT id, seq, last_value(name IGNORE NULLS) OVER w AS name,
           last_value(price IGNORE NULLS) OVER w AS price
    FROM products_s WHERE id IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
cv AS (
    SELECT id, seq, last_value(first_name IGNORE NULLS) OVER w AS first_name,
           last_value(last_name IGNORE NULLS) OVER w AS last_name,
           last_value(email IGNORE NULLS) OVER w AS email
    FROM customers_s WHERE id IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
events AS (
    SELECT o.seq, o.order_number, pv.id AS product_id, pv.name AS product_name, o.quantity,
           o.order_date, cv.id AS customer_id, cv.email AS customer_email, o.total_price
    FROM orders_s o
    ASOF LEFT JOIN pv ON o.product_id = pv.id AND o.seq >= pv.seq
    ASOF LEFT JOIN cv ON o.purchaser = cv.id AND o.seq >= cv.seq)"""

ENRICHED_ORDER_EVENTS_SQL = with_capture(_DIM_VERSIONS + "\nSELECT * FROM events")
ENRICHED_ORDERS_SQL = with_capture(_DIM_VERSIONS + """
SELECT order_number, product_id, product_name, quantity, order_date, customer_id, customer_email,
       total_price
FROM events WHERE order_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY seq DESC) = 1""")
ORDER_PRODUCT_ASOF_SQL = with_capture(_DIM_VERSIONS + """
SELECT o.seq, o.order_number, o.product_id AS order_product_id, pv.id AS product_id,
       pv.name AS product_name, pv.price AS product_price
FROM orders_s o ASOF LEFT JOIN pv ON o.product_id = pv.id AND o.seq >= pv.seq""")
ORDER_CUSTOMER_ASOF_SQL = with_capture(_DIM_VERSIONS + """
SELECT o.seq, o.order_number, o.purchaser, cv.id AS customer_id, cv.first_name, cv.last_name, cv.email
FROM orders_s o ASOF LEFT JOIN cv ON o.purchaser = cv.id AND o.seq >= cv.seq""")
