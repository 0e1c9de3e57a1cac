"""Order records that came before their product or customer, counted once these are known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.jobs.capture_sql import with_capture
from rowtide.operators.aggregates import sum_by_key
from rowtide.plans.capture import ShopCapture
from rowtide.plans.orders import order_records
from rowtide.plans.sales import CUSTOMER_SPENT, PRODUCT_SALES, Rollup, with_first_position
from rowtide.session import run_folder
from rowtide.sinks.logs import append_batch
from rowtide.sinks.tables import save_table

COLUMNS = ["order_number", "seq", "stage", "missing_id", "quantity", "total_price", "found_seq"]


def dropped_orders(capture: ShopCapture, rollup: Rollup) -> DataFrame:
    """Order records that `rollup` drops; `found_seq` is where their key appears later, if it does."""
    placed = with_first_position(capture, order_records(capture), rollup)
    return (placed.where("first_seq is null or first_seq > seq")
            .withColumns({"stage": F.lit(rollup.stage), "missing_id": F.col(rollup.fact_key),
                          "found_seq": F.col("first_seq")}).select(*COLUMNS))


def complete_totals(capture: ShopCapture, rollup: Rollup) -> DataFrame:
    """Totals over all order records whose key is known by now, however late it came.

    They are worked out from the records, not added to earlier totals, so running the job
    again counts nothing twice.
    """
    known = capture.states(rollup.dimension, unique=False).select(F.col(rollup.dimension.key).alias("id"))
    totals = sum_by_key(order_records(capture), rollup.fact_key, rollup.measures)
    return totals.withColumnRenamed(rollup.fact_key, "id").join(known, "id", "left_semi")


def retry_rejects(capture: ShopCapture, target: str) -> DataFrame:
    """Write complete totals and what is still missing below `target`; returns all dropped records."""
    spark = capture.change_log.sparkSession
    dropped = None
    for rollup in (PRODUCT_SALES, CUSTOMER_SPENT):
        save_table(complete_totals(capture, rollup), f"{target}/{rollup.stage}", "id")
        rows = dropped_orders(capture, rollup)
        dropped = rows if dropped is None else dropped.unionByName(rows)
    dropped.write.mode("overwrite").parquet(f"{target}/dropped")
    dropped = spark.read.schema(dropped.schema).parquet(f"{target}/dropped")
    append_batch(dropped.where("found_seq is null"), f"{target}/rejects", 1)
    return dropped


def rejects_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders whose product or customer was captured late, so no revenue stays missing."""
    return retry_rejects(ShopCapture.load(spark, data_dir).decode_once(), run_folder(spark, "rejects_retry"))


REJECTS_RETRY_SQL = with_capture("""p AS (SELECT id, min(seq) AS first_seq FROM products_s GROUP BY id),
c AS (SELECT id, min(seq) AS first_seq FROM customers_s GROUP BY id)
SELECT order_number, o.seq, 'product_sales' AS stage, product_id AS missing_id, quantity, total_price,
       first_seq AS found_seq
FROM orders_s o LEFT JOIN p ON p.id = o.product_id WHERE first_seq IS NULL OR first_seq > o.seq
UNION ALL
SELECT order_number, o.seq, 'customer_spent', purchaser, quantity, total_price, first_seq
FROM orders_s o LEFT JOIN c ON c.id = o.purchaser WHERE first_seq IS NULL OR first_seq > o.seq""")
