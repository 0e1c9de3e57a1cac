"""Gaps in the captured log: records that cannot follow their source row's state before them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide import schemas
from rowtide.operators.cdc import key_id
from rowtide.operators.scan import Agg, running_scan
from rowtide.plans.capture import ShopCapture


def lost_changes(capture: ShopCapture) -> DataFrame:
    """Each record that cannot follow the one before it, with the kind of change that was lost.

    An insert needs a row that doesn't exist, an update or a delete one that does. Only the
    record before counts, so a gap is reported once. Records whose key holds no id are left out.
    """
    ids = reduce(lambda other, e: F.when(F.col("source_table") == e.source_table,
                                         key_id(F.col("key"), e)).otherwise(other),
                 schemas.ENTITIES, F.lit(None).cast("long"))
    rows = capture.log().select("seq", "source_table", "op", ids.alias("id"))
    for e in schemas.ENTITIES:
        rows = rows.unionByName(capture.snapshots[e.name].select(
            F.lit(schemas.SNAPSHOT_SEQ).cast("long").alias("seq"),
            F.lit(e.source_table).alias("source_table"), F.lit("r").alias("op"),
            F.col(e.key).cast("long").alias("id")))
    rows = rows.where("id is not null").withColumn("_state", F.struct("seq", "op"))
    # A source row that changes very often is spread over tasks by ranges of the log.
    scanned = running_scan(rows, ["source_table", "id"], ["seq"],
                           [Agg("_before", "last", "_state", inclusive=False)], layout=capture.layout)
    exists = F.coalesce(F.col("_before.op") != "d", F.lit(False))
    lost = F.when((F.col("op") == "c") & exists, "d").when(F.col("op").isin("u", "d") & ~exists, "c")
    return (scanned.withColumn("lost", lost).where("lost is not null")
            .select("seq", "source_table", "id", "op", "lost", F.col("_before.seq").alias("previous_seq")))


def missing_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the captured log lost a change, so that the source can be read again there."""
    return lost_changes(ShopCapture.load(spark, data_dir))


MISSING_CHANGE_RECORDS_SQL = """WITH r AS (
    SELECT DISTINCT seq, source_table, op, CAST(CASE source_table WHEN 'shop.orders'
        THEN key->>'$.order_number' ELSE key->>'$.id' END AS BIGINT) AS id
    FROM change_log WHERE source_table IN ('shop.customers', 'shop.products', 'shop.orders')
    UNION ALL SELECT 0, 'shop.customers', 'r', id FROM shop_customers
    UNION ALL SELECT 0, 'shop.products', 'r', id FROM shop_products
    UNION ALL SELECT 0, 'shop.orders', 'r', order_number FROM shop_orders),
p AS (SELECT *, lag(seq) OVER w AS previous_seq, coalesce(lag(op) OVER w, 'd') <> 'd' AS present
      FROM r WHERE id IS NOT NULL WINDOW w AS (PARTITION BY source_table, id ORDER BY seq))
SELECT seq, source_table, id, op, CASE op WHEN 'c' THEN 'd' ELSE 'c' END AS lost, previous_seq
FROM p WHERE (op = 'c' AND present) OR (op IN ('u', 'd') AND NOT present)"""
