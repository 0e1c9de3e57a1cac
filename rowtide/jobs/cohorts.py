"""Customer retention and revenue by the month of the first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.jobs.current import ORDER_LATEST_SQL
from rowtide.plans.capture import ShopCapture
from rowtide.plans.current import order_latest


def cohorts(orders: DataFrame) -> DataFrame:
    """Customers, orders and revenue by first month and months since, from one row per order.

    Orders are added up per purchaser and month first, so later steps see at most one
    row per month of a purchaser, however much they buy. Orders without purchaser or
    date are left out.
    """
    monthly = (orders.where("purchaser is not null and order_date is not null")
               .groupBy("purchaser", F.trunc("order_date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.sum(F.coalesce("total_price", F.lit(0)).cast("long")).alias("revenue")))
    first = F.min("month").over(Window.partitionBy("purchaser"))
    since = (12 * (F.year("month") - F.year("cohort_month"))
             + F.month("month") - F.month("cohort_month")).cast("int")
    counted = (monthly.withColumn("cohort_month", first)
               .groupBy("cohort_month", since.alias("months_since"))
               .agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"),
                    F.sum("revenue").alias("revenue")))
    # Every customer of a cohort has an order in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return counted.withColumn("retention", F.col("customers") / size)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether new customers come back: retention and revenue by month after the first order."""
    return cohorts(order_latest(ShopCapture.load(spark, data_dir)))


CUSTOMER_COHORTS_SQL = f"""WITH latest AS ({ORDER_LATEST_SQL}),
o AS (SELECT purchaser, CAST(date_trunc('month', order_date) AS DATE) AS month, total_price
      FROM latest WHERE purchaser IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT purchaser, min(month) AS cohort_month FROM o GROUP BY purchaser),
c AS (SELECT cohort_month, count(*) AS size FROM f GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(DISTINCT purchaser) AS customers, count(*) AS orders,
       CAST(coalesce(sum(total_price), 0) AS BIGINT) AS revenue,
       count(DISTINCT purchaser) / any_value(size) AS retention
FROM o JOIN f USING (purchaser) JOIN c USING (cohort_month)
GROUP BY cohort_month, months_since"""
