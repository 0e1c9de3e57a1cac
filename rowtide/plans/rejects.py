"""Rejects: per-record failures with the stage and reason that dropped them.

* stage `decode`, reason `malformed_json`: an insert or update of a captured table
  whose `after` is not a JSON object with correctly typed declared fields;
* stage `product_sales` / `customer_spent`, reason `null_group_key`: a decoded order
  record whose product / purchaser had no insert or update before it, so the total
  it would feed has no row to land in.

`payload` is the record's `after` text (snapshot rows are encoded the same way).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide import schemas
from rowtide.operators.cdc import captured
from rowtide.plans.capture import ShopCapture
from rowtide.plans.sales import CUSTOMER_SPENT, PRODUCT_SALES, Rollup, with_known_flag
from rowtide.session import run_folder


def decode_rejects(capture: ShopCapture, unique: bool = True) -> DataFrame:
    """Undecodable inserts and updates of the captured tables, one pass over the log."""
    frames = [capture.rejected(e, unique) for e in schemas.ENTITIES]
    rejected = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return rejected.select("seq", F.lit("decode").alias("stage"),
                           F.lit("malformed_json").alias("reason"), F.col("after").alias("payload"))


def unmatched_orders(capture: ShopCapture, rollup: Rollup) -> DataFrame:
    """seq, order_number and stage of the order records that `rollup` drops."""
    orders = capture.states(schemas.ORDERS, unique=False).select("seq", "order_number", rollup.fact_key)
    return with_known_flag(capture, orders, rollup).where(~F.col("known")).select(
        "seq", "order_number", F.lit(rollup.stage).alias("stage"))


def unmatched_rejects(capture: ShopCapture, *rollups: Rollup) -> DataFrame:
    """Order records that the rollups drop, with their `after` text.

    The joins that find them see only ids. The few found are written down, so that Spark knows
    how few they are when it fetches their text from the log.
    """
    spark = capture.change_log.sparkSession
    found = reduce(DataFrame.unionByName, [unmatched_orders(capture, r) for r in rollups]).distinct()
    path = f"{run_folder(spark, 'unmatched-orders')}/rows"
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    at_start = F.col("seq") == schemas.SNAPSHOT_SEQ
    log = captured(capture.change_log, [schemas.ORDERS.source_table]).where(F.col("op").isin("c", "u"))
    texts = (log.select("seq", "after").join(found.where(~at_start), "seq")
             .unionByName(capture.snapshot_payload(schemas.ORDERS).select("order_number", "after")
                          .join(found.where(at_start), "order_number")))
    return texts.select("seq", "stage", F.lit("null_group_key").alias("reason"),
                        F.col("after").alias("payload"), "order_number").distinct().drop("order_number")


def rejects_log(capture: ShopCapture) -> DataFrame:
    return decode_rejects(capture).unionByName(unmatched_rejects(capture, PRODUCT_SALES, CUSTOMER_SPENT))
