"""Rebuild the source's tables from the log, and check the order detail table against them.

Unlike the data products, these jobs apply deletes: the last record of a source row alone
decides whether the row exists and what it holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide import schemas
from rowtide.functions.dates import days_to_date
from rowtide.functions.json_codec import with_decoded
from rowtide.jobs.capture_sql import with_capture
from rowtide.jobs.orders import enriched_orders
from rowtide.operators.cdc import key_id
from rowtide.operators.latest import last_record_by_key
from rowtide.plans.capture import ShopCapture
from rowtide.session import run_folder


def last_records(capture: ShopCapture, entity: schemas.Entity, up_to: int | None = None) -> DataFrame:
    """Each source row's last record at or before `up_to`: its id from the record key, `op`,
    `decodes`, `after` and the typed columns as `row`."""
    log = capture.change_log.where(F.col("source_table") == entity.source_table)
    if up_to is not None:
        log = log.where(F.col("seq") <= F.lit(up_to))
    decoded = with_decoded(log.select("seq", "op", "key", "after"), "after", entity.wire_schema,
                           "_v", "decodes")
    values = [days_to_date(F.col("_v.order_date")).alias(c) if c == "order_date"
              else F.col("_v").getField(c).alias(c) for c in entity.value_columns]
    records = decoded.select(key_id(F.col("key"), entity).alias("_id"), "seq", "op", "decodes",
                             F.when(~F.col("decodes"), F.col("after")).alias("after"),
                             F.struct(*values).alias("row"))
    snapshot = capture.snapshot_states(entity).select(
        F.col(entity.key).alias("_id"), "seq", "op", F.lit(True).alias("decodes"),
        F.lit(None).cast("string").alias("after"), F.struct(*entity.value_columns).alias("row"))
    return last_record_by_key(snapshot.unionByName(records), "_id",
                              ["seq", "op", "decodes", "after", "row"], ["seq"])


def restore_source_tables(spark: SparkSession, data_dir: str, up_to: int | None = None) -> DataFrame:
    """The source's customers, products and orders as they stood at log position `up_to`.

    Each table is written with the source's columns. Rows whose last record does not decode
    go to a quarantine table instead, since an earlier state would be wrong. Returns the
    rows of all three tables, with NULL in the columns of the other tables.
    """
    capture = ShopCapture.load(spark, data_dir)
    folder = run_folder(spark, "restored-tables")
    tables = []
    for entity in schemas.ENTITIES:
        last = last_records(capture, entity, up_to).where("op != 'd'")
        path = f"{folder}/{entity.name}"
        # One pass over the log writes both the good rows and those to be quarantined.
        last.write.partitionBy("decodes").parquet(f"{path}-last-records")
        last = spark.read.schema(last.schema).parquet(f"{path}-last-records")
        last.where("decodes").select(F.col("_id").alias(entity.key), "row.*").write.parquet(path)
        last.where("not decodes").select(
            F.lit(entity.source_table).alias("source_table"), F.col("_id").alias("id"), "seq", "after") \
            .write.mode("append").parquet(f"{folder}/quarantine")
        table = spark.read.parquet(path)
        tables.append(table.select(F.lit(entity.source_table).alias("source_table"),
                                   F.col(entity.key).alias("id"), *entity.value_columns))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return every.select("source_table", "id", *[c for e in schemas.ENTITIES for c in e.value_columns])


def order_problems(enriched: DataFrame, last: DataFrame) -> DataFrame:
    """order_number and problem where enriched orders differ from the orders' last records."""
    shown = enriched.select("order_number", "product_id", "customer_id", F.lit(True).alias("shown"))
    source = last.select(F.col("_id").alias("order_number"), (F.col("op") != "d").alias("exists"),
                         "decodes")
    both = source.join(shown, "order_number", "full_outer")
    exists, is_shown = (F.coalesce(c, F.lit(False)) for c in ("exists", "shown"))
    found = {
        "missing": exists & ~is_shown,
        "deleted": ~exists & is_shown,
        "outdated": exists & is_shown & ~F.col("decodes"),
        "unknown_product": exists & is_shown & F.col("product_id").isNull(),
        "unknown_customer": exists & is_shown & F.col("customer_id").isNull(),
    }
    names = F.array(*[F.when(condition, F.lit(name)) for name, condition in found.items()])
    return both.select("order_number", F.explode(F.array_compact(names)).alias("problem"))


def enriched_orders_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that the order detail table lacks, still shows, shows outdated or could not enrich."""
    last = last_records(ShopCapture.load(spark, data_dir), schemas.ORDERS)
    return order_problems(enriched_orders(spark, data_dir), last)


def _last_sql(name: str, entity: schemas.Entity) -> str:
    """A CTE with the last record of each source row: id, op, seq."""
    return f"""{name} AS (
    SELECT id, arg_max(op, seq) AS op, max(seq) AS seq FROM (
        SELECT {entity.key} AS id, 'r' AS op, 0 AS seq FROM {entity.snapshot_table}
        UNION ALL SELECT CAST(json_extract_string(key, '$.{entity.key}') AS BIGINT), op, seq
        FROM log WHERE source_table = '{entity.source_table}') GROUP BY id)"""


def _restored_sql(entity: schemas.Entity) -> str:
    columns = [f"s.{c}" if e is entity else f"NULL AS {c}"
               for e in schemas.ENTITIES for c in e.value_columns]
    return f"""SELECT '{entity.source_table}' AS source_table, l.id, {', '.join(columns)}
FROM last_{entity.name} l JOIN {entity.name}_s s ON s.seq = l.seq AND (l.seq > 0 OR s.{entity.key} = l.id)
WHERE l.op <> 'd'"""


RESTORE_SOURCE_TABLES_SQL = with_capture(
    ",\n".join(_last_sql(f"last_{e.name}", e) for e in schemas.ENTITIES) + "\n"
    + "\nUNION ALL\n".join(_restored_sql(e) for e in schemas.ENTITIES))
