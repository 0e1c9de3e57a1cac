"""Sales of each product at each price that it had."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide import schemas
from rowtide.jobs.capture_sql import with_capture
from rowtide.operators.asof import asof_lookup
from rowtide.operators.cdc import captured
from rowtide.operators.scan import Agg, running_scan
from rowtide.plans.capture import ShopCapture

CAPTURE_START = dt.datetime(2023, 11, 1, tzinfo=dt.timezone.utc)


def price_periods(capture: ShopCapture, snapshot_at: dt.datetime) -> DataFrame:
    """product_id, from_seq, price, starts_at and ends_at of each price that a product had.

    A period starts with a record whose price differs from the product's last known one. A
    NULL price changes nothing. The newest period ends with the log's latest change.
    """
    prices = capture.states(schemas.PRODUCTS).where("id is not null and price is not null").select(
        F.col("id").alias("product_id"), "seq", "price")
    changed = running_scan(prices, ["product_id"], ["seq"], [Agg("_before", "last", "price", inclusive=False)],
                           layout=capture.layout).where("_before is null or _before <> price").drop("_before")
    periods = running_scan(changed, ["product_id"], ["seq"], [], next_out="_next", layout=capture.layout)
    times = captured(capture.change_log, [schemas.PRODUCTS.source_table]).select("seq", "source_ts").distinct()
    end = capture.change_log.agg(F.max("source_ts")).first()[0]
    starts = times.withColumnsRenamed({"seq": "_start", "source_ts": "_starts_at"})
    ends = times.withColumnsRenamed({"seq": "_next", "source_ts": "_ends_at"})
    return (periods.join(starts, F.col("seq") == F.col("_start"), "left").join(ends, "_next", "left")
            .select("product_id", F.col("seq").alias("from_seq"), "price",
                    F.coalesce("_starts_at", F.lit(snapshot_at)).alias("starts_at"),
                    F.coalesce("_ends_at", F.lit(end).cast("timestamp")).alias("ends_at")))


def sales_in_periods(capture: ShopCapture, periods: DataFrame) -> DataFrame:
    """The periods with the captured new orders that fall into them; updates don't count again."""
    orders = capture.log_states(schemas.ORDERS).where("op = 'c'").select(
        "seq", "product_id", "quantity", "total_price")
    placed = asof_lookup(orders, periods.select("product_id", F.col("from_seq").alias("seq"), "from_seq"),
                         fact_key="product_id", dim_key="product_id", columns={"from_seq": "from_seq"},
                         layout=capture.layout)
    sold = placed.where("from_seq is not null").groupBy("product_id", "from_seq").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.sum(F.col("total_price").cast("long")).alias("total_sales"))
    days = (F.unix_micros("ends_at") - F.unix_micros("starts_at")) / 86_400_000_000
    return (periods.join(sold, ["product_id", "from_seq"], "left")
            .fillna(0, ["orders", "quantity", "total_sales"])
            .withColumn("units_per_day", F.when(days > 0, F.col("quantity") / days)))


def sales_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each product sold at each of its prices, to judge price changes."""
    capture = ShopCapture.load(spark, data_dir).decode_once()
    return sales_in_periods(capture, price_periods(capture, CAPTURE_START))


SALES_BY_PRICE_SQL = with_capture("""p AS (SELECT id, seq, price, lag(price) OVER (PARTITION BY id ORDER BY seq) AS before
      FROM products_s WHERE id IS NOT NULL AND price IS NOT NULL),
q AS (SELECT id, seq, price, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS next_seq
      FROM p WHERE before IS NULL OR before <> price),
t AS (SELECT DISTINCT seq, CAST(source_ts AS TIMESTAMPTZ) AS stamp FROM change_log
      UNION ALL SELECT 0, TIMESTAMPTZ '2023-11-01 00:00:00+00'),
r AS (SELECT q.*, s.stamp AS starts_at, coalesce(e.stamp, (SELECT max(stamp) FROM t WHERE seq > 0)) AS ends_at
      FROM q JOIN t s ON s.seq = q.seq LEFT JOIN t e ON e.seq = next_seq),
o AS (SELECT r.id, r.seq, count(*) AS orders, sum(quantity) AS quantity, sum(total_price) AS total_sales
      FROM r JOIN orders_log l ON l.op = 'c' AND l.product_id = r.id AND l.seq >= r.seq
           AND (next_seq IS NULL OR l.seq < next_seq) GROUP BY ALL)
SELECT id AS product_id, seq AS from_seq, price, starts_at, ends_at, coalesce(orders, 0) AS orders,
       CAST(coalesce(quantity, 0) AS BIGINT) AS quantity, CAST(coalesce(total_sales, 0) AS BIGINT) AS total_sales,
       CASE WHEN ends_at > starts_at THEN coalesce(quantity, 0)
            / ((epoch_us(ends_at) - epoch_us(starts_at)) / 86400000000) END AS units_per_day
FROM r LEFT JOIN o USING (id, seq)""")
