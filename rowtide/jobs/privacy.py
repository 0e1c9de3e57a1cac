"""Erase personal data of deleted customers from the captured history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide import schemas
from rowtide.operators.cdc import dedup_by_seq, key_id
from rowtide.operators.latest import last_record_by_key
from rowtide.session import run_folder
from rowtide.sources.tables import read_change_log, read_snapshot

PERSONAL = ["first_name", "last_name", "email"]


def deleted_customers(log: DataFrame) -> DataFrame:
    """The ids whose last customer record is a delete."""
    records = log.where(F.col("source_table") == schemas.CUSTOMERS.source_table).select(
        "seq", "op", key_id(F.col("key"), schemas.CUSTOMERS).alias("id"))
    return last_record_by_key(records, "id", ["op"], ["seq"]).where("op = 'd'").select("id")


def erase_from_log(log: DataFrame, deleted: DataFrame) -> DataFrame:
    """The log, each seq once, without names and emails of the deleted customers.

    Their inserts and updates keep a valid row with nothing but the id, so the customer stays
    known to the orders that name it. All other records stay as they were.
    """
    known = (F.col("source_table") == schemas.CUSTOMERS.source_table) & key_id(
        F.col("key"), schemas.CUSTOMERS).isNotNull()
    # Only customer records take part in the join; the others would all meet at a NULL id.
    others = dedup_by_seq(log.where(~F.coalesce(known, F.lit(False))))
    theirs = dedup_by_seq(log.where(known)).withColumn("_id", key_id(F.col("key"), schemas.CUSTOMERS))
    marked = theirs.join(deleted.select(F.col("id").alias("_deleted")),
                         F.col("_id") == F.col("_deleted"), "left")
    nothing = "".join(f',"{c}":null' for c in PERSONAL)
    blank = F.when(F.col("op") != "d", F.format_string(f'{{"id":%d{nothing}}}', "_id"))
    after = F.when(F.col("_deleted").isNull(), F.col("after")).otherwise(blank)
    return others.unionByName(marked.withColumn("after", after).select(*log.columns))


def erase_from_snapshot(customers: DataFrame, deleted: DataFrame) -> DataFrame:
    """The customers table with names and email NULL for the deleted."""
    marked = customers.join(deleted.select(F.col("id").alias("_deleted")), F.col("id") == F.col("_deleted"), "left")
    return marked.select(*[F.when(F.col("_deleted").isNull(), F.col(c)).alias(c) if c in PERSONAL
                           else F.col(c) for c in customers.columns])


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log and the customer snapshot anew without deleted customers' data; returns the log."""
    log = read_change_log(spark, data_dir)
    run = run_folder(spark, "erase_deleted_customers")
    deleted = deleted_customers(log)
    erase_from_snapshot(read_snapshot(spark, data_dir, schemas.CUSTOMERS), deleted) \
        .write.parquet(f"{run}/{schemas.CUSTOMERS.name}")
    erase_from_log(log, deleted).write.parquet(f"{run}/change_log")
    return spark.read.schema(log.schema).parquet(f"{run}/change_log")


ERASE_DELETED_CUSTOMERS_SQL = """WITH log AS (SELECT DISTINCT * FROM change_log),
c AS (SELECT seq, op, CAST(key->>'$.id' AS BIGINT) AS id FROM log WHERE source_table = 'shop.customers'),
d AS (SELECT id FROM c GROUP BY id HAVING arg_max(op, seq) = 'd'),
gone AS (SELECT seq, id FROM c JOIN d USING (id))
SELECT seq, source_table, op, key,
       CASE WHEN id IS NULL THEN after WHEN op <> 'd'
            THEN '{"id":' || id || ',"first_name":null,"last_name":null,"email":null}' END AS after,
       source_ts, captured_at
FROM log LEFT JOIN gone USING (seq)"""
