"""Sales per product and spend per customer, their enriched reports and change streams.

An order record counts toward a total when its product (or purchaser) had at least
one insert or update before it; deleted dimension rows still count. Every insert and
update record counts, so an updated order is counted again with its new values. The
check needs only each key's first position, one row per key, so it is an equi-join
rather than an as-of scan; a hot key's orders are dealt to several tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide import schemas
from rowtide.operators.aggregates import leaderboard, sum_by_key
from rowtide.operators.hot_keys import HotKeys
from rowtide.operators.latest import first_position_by_key
from rowtide.operators.scan import Agg, running_scan
from rowtide.plans.capture import ShopCapture
from rowtide.plans.current import latest_table, order_latest
from rowtide.plans.orders import order_records
from rowtide.sinks.tables import sink_key_mapping


@dataclass(frozen=True)
class Rollup:
    """A total kept per dimension key from the order records that name it."""

    dimension: schemas.Entity
    fact_key: str
    out_key: str
    measures: dict[str, str]
    names: list[str]
    stage: str


PRODUCT_SALES = Rollup(schemas.PRODUCTS, "product_id", "product_id",
                       {"quantity": "quantity", "total_sales": "total_price"}, ["name"],
                       "product_sales")
CUSTOMER_SPENT = Rollup(schemas.CUSTOMERS, "purchaser", "id", {"total_spent": "total_price"},
                        ["first_name", "last_name"], "customer_spent")


def with_first_position(capture: ShopCapture, facts: DataFrame, rollup: Rollup) -> DataFrame:
    """Order records with `first_seq`, where their key's first dimension record stands, if any."""
    first = first_position_by_key(capture.states(rollup.dimension, unique=False),
                                  rollup.dimension.key, out="_first_seq") \
        .withColumnRenamed(rollup.dimension.key, "_dim_key")
    hot = HotKeys.find(capture.states(schemas.ORDERS, unique=False), rollup.fact_key)
    joined = hot.deal(facts, rollup.fact_key, F.struct("seq", "order_number")).join(
        hot.copy(first, "_dim_key").withColumnRenamed("part", "_dim_part"),
        (F.col(rollup.fact_key) == F.col("_dim_key")) & (F.col("part") == F.col("_dim_part")), "left")
    return joined.select(*facts.columns, F.col("_first_seq").alias("first_seq"))


def with_known_flag(capture: ShopCapture, facts: DataFrame, rollup: Rollup) -> DataFrame:
    """Order records with `known`: whether the key had a dimension record at or before them."""
    known = F.coalesce(F.col("seq") >= F.col("first_seq"), F.lit(False))
    return with_first_position(capture, facts, rollup).select(*facts.columns, known.alias("known"))


def counted_orders(capture: ShopCapture, rollup: Rollup) -> DataFrame:
    """Order records that count toward `rollup`'s totals."""
    return with_known_flag(capture, order_records(capture), rollup).where("known").drop("known")


def rollup_totals(capture: ShopCapture, rollup: Rollup) -> DataFrame:
    totals = sum_by_key(counted_orders(capture, rollup), rollup.fact_key, rollup.measures)
    return totals.withColumnRenamed(rollup.fact_key, "id")


def product_sales(capture: ShopCapture) -> DataFrame:
    return rollup_totals(capture, PRODUCT_SALES).select("id", "quantity", "total_sales")


def customer_spent(capture: ShopCapture) -> DataFrame:
    return rollup_totals(capture, CUSTOMER_SPENT).select("id", "total_spent")


def enriched_rollup(capture: ShopCapture, rollup: Rollup) -> DataFrame:
    """Totals with the dimension's current names (last non-NULL over all its records)."""
    totals = rollup_totals(capture, rollup)
    names = latest_table(capture, rollup.dimension).select("id", *rollup.names)
    joined = totals.join(names, "id", "left").select("id", *rollup.names, *rollup.measures.keys())
    return sink_key_mapping(joined, "id", rollup.out_key)


def enriched_sales(capture: ShopCapture) -> DataFrame:
    return enriched_rollup(capture, PRODUCT_SALES)


def enriched_customer_spent(capture: ShopCapture) -> DataFrame:
    return enriched_rollup(capture, CUSTOMER_SPENT)


def sales_leaderboard(enriched: DataFrame) -> DataFrame:
    return leaderboard(enriched, "total_sales", "product_id")


def spend_leaderboard(enriched: DataFrame) -> DataFrame:
    return leaderboard(enriched, "total_spent", "id")


def rollup_changelog(capture: ShopCapture, rollup: Rollup) -> DataFrame:
    """Successive versions of each key's report row, one per change.

    The snapshot gives one row per key with counted snapshot orders. After it, each
    counted order record emits the key's row right after it, and so does each
    dimension insert or update of a key that already has a counted record.
    """
    dim = rollup.dimension
    measures = list(rollup.measures.keys())
    counted = counted_orders(capture, rollup)
    at_start = F.col("seq") == F.lit(schemas.SNAPSHOT_SEQ)
    snapshot_totals = (counted.where(at_start).groupBy(rollup.fact_key)
                       .agg(*[F.sum(F.col(c).cast("long")).alias(o) for o, c in rollup.measures.items()],
                            F.count(F.lit(1)).alias("_n"))
                       .select(F.col(rollup.fact_key).alias("_key"),
                               F.lit(schemas.SNAPSHOT_SEQ).cast("long").alias("seq"),
                               F.lit(1).alias("_tier"), *measures, "_n"))
    log_facts = counted.where(~at_start).select(
        F.col(rollup.fact_key).alias("_key"), "seq", F.lit(1).alias("_tier"),
        *[F.col(c).cast("long").alias(o) for o, c in rollup.measures.items()],
        F.lit(1).cast("long").alias("_n"))
    # Each dimension record may emit a row, so repeated deliveries must go.
    dim_rows = capture.states(dim).select(
        F.col(dim.key).alias("_key"), "seq", F.lit(0).alias("_tier"),
        *[F.col(c).alias(f"_name_{c}") for c in rollup.names])
    rows = (dim_rows.unionByName(snapshot_totals, allowMissingColumns=True)
            .unionByName(log_facts, allowMissingColumns=True))
    aggs = ([Agg(c, "last", f"_name_{c}") for c in rollup.names]
            + [Agg(f"_run_{m}", "sum", m) for m in measures] + [Agg("_run_n", "sum", "_n")])
    scanned = running_scan(rows, ["_key"], ["seq", "_tier"], aggs, tie_rank="_tier",
                           layout=capture.layout)
    emitted = scanned.where((F.col("_tier") == 1)
                            | ((F.col("seq") > schemas.SNAPSHOT_SEQ)
                               & (F.coalesce(F.col("_run_n"), F.lit(0)) > 0)))
    return emitted.select("seq", F.col("_key").alias(rollup.out_key), *rollup.names,
                          *[F.col(f"_run_{m}").alias(m) for m in measures])


def enriched_sales_changelog(capture: ShopCapture) -> DataFrame:
    return rollup_changelog(capture, PRODUCT_SALES)


def enriched_customer_spent_changelog(capture: ShopCapture) -> DataFrame:
    return rollup_changelog(capture, CUSTOMER_SPENT)


def product_sales_once(capture: ShopCapture) -> DataFrame:
    """Sales counting each order once with its current values, by its current product."""
    orders = order_latest(capture)
    totals = (orders.groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("orders"),
                   F.sum(F.col("quantity").cast("long")).alias("quantity"),
                   F.sum(F.col("total_price").cast("long")).alias("total_sales")))
    names = latest_table(capture, schemas.PRODUCTS).select(F.col("id").alias("product_id"), "name")
    return (totals.join(names, "product_id", "left")
            .select("product_id", "name", "orders", "quantity", "total_sales"))


def sales_overcount_audit(capture: ShopCapture) -> DataFrame:
    """How far running totals exceed once-per-order totals, per product."""
    counted = product_sales(capture).select(F.col("id").alias("product_id"),
                                            F.col("total_sales").alias("counted_total"))
    once = product_sales_once(capture).select("product_id",
                                              F.col("total_sales").alias("once_total"))
    both = counted.join(once, "product_id", "full_outer")
    counted_total = F.coalesce(F.col("counted_total"), F.lit(0)).cast("long")
    once_total = F.coalesce(F.col("once_total"), F.lit(0)).cast("long")
    return both.select("product_id", counted_total.alias("counted_total"),
                       once_total.alias("once_total"), (counted_total - once_total).alias("excess"))
