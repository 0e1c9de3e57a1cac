"""Jobs on individual change records: decoding, keys, conversions, snapshots, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide import schemas
from rowtide.functions.dates import date_to_days, days_to_date
from rowtide.functions.floats import widen_float
from rowtide.functions.json_codec import decode_json
from rowtide.jobs.capture_sql import with_capture
from rowtide.jobs.rejected import with_rejects
from rowtide.operators.cdc import cdc_unwrap, dedup_by_seq, key_id, log_scan, route_tables
from rowtide.plans.capture import ShopCapture
from rowtide.plans.rejects import rejects_log as rejects_plan
from rowtide.session import run_folder
from rowtide.sinks.logs import avro_reencode
from rowtide.sources.snapshot import cdc_snapshot as snapshot_records
from rowtide.sources.tables import read_change_log, read_snapshot


def decoded_records(capture: ShopCapture, entity: schemas.Entity) -> DataFrame:
    """Distinct-seq insert and update records of `entity` that decode, typed."""
    return capture.log_states(entity)


def decode_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customer row states decoded from the log with the declared schema."""
    capture = ShopCapture(read_change_log(spark, data_dir), {})
    return decoded_records(with_rejects(capture, "decode_customers", schemas.CUSTOMERS),
                           schemas.CUSTOMERS)


def decode_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed product row states decoded from the log with the declared schema."""
    capture = ShopCapture(read_change_log(spark, data_dir), {})
    return decoded_records(with_rejects(capture, "decode_products", schemas.PRODUCTS),
                           schemas.PRODUCTS)


def decode_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order row states decoded from the log with the declared schema."""
    capture = ShopCapture(read_change_log(spark, data_dir), {})
    return decoded_records(with_rejects(capture, "decode_orders", schemas.ORDERS),
                           schemas.ORDERS)


def keyed_records(log: DataFrame, entity: schemas.Entity) -> DataFrame:
    """All records of `entity` (deletes too): key from the record key, values from `after`.

    Values are NULL for deletes and for `after` text that does not decode.
    """
    parsed, ok = decode_json(F.col("after"), entity.wire_schema)
    rows = log.where(F.col("source_table") == entity.source_table)
    values = [F.when(ok, parsed.getField(c)).alias(c) for c in entity.value_columns]
    return dedup_by_seq(rows.select("seq", "op", key_id(F.col("key"), entity).alias(entity.key),
                                    *values))


def keyed_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product records with id from the record key and the other columns from the value."""
    return keyed_records(read_change_log(spark, data_dir), schemas.PRODUCTS)


def order_date_epoch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order dates in wire form (epoch days) and as calendar dates, both ways."""
    snapshot = read_snapshot(spark, data_dir, schemas.ORDERS).select(
        "order_number", F.lit(schemas.SNAPSHOT_SEQ).cast("long").alias("seq"),
        date_to_days("order_date").alias("order_day"), F.col("order_date"))
    fields = T.StructType([T.StructField("order_number", T.LongType()),
                           T.StructField("order_date", T.IntegerType())])
    log = dedup_by_seq(read_change_log(spark, data_dir)
                       .where((F.col("source_table") == schemas.ORDERS.source_table)
                              & F.col("op").isin("c", "u"))
                       .select("seq", "after"))
    parsed, ok = decode_json(F.col("after"), fields)
    changes = (log.select("seq", parsed.alias("v"), ok.alias("ok"))
               .where(F.col("ok") & F.col("v.order_date").isNotNull())
               .select(F.col("v.order_number").alias("order_number"), "seq",
                       F.col("v.order_date").alias("order_day"),
                       days_to_date(F.col("v.order_date")).alias("order_date")))
    return snapshot.unionByName(changes)


def product_weight_widen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot weights widened to double as the shortest decimal of the float."""
    return read_snapshot(spark, data_dir, schemas.PRODUCTS).select(
        "id", widen_float("weight").alias("weight"))


def cdc_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three snapshot tables as insert records at the snapshot position."""
    frames = [snapshot_records(read_snapshot(spark, data_dir, e), e) for e in schemas.ENTITIES]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def order_records_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded order records written as Avro with their schema, as read back."""
    records = decode_order_records(spark, data_dir)
    return avro_reencode(records, f"{run_folder(spark, 'order_records_avro')}/orders_avro")


def rejects_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-record failures: undecodable records and orders with an unknown dimension."""
    return rejects_plan(ShopCapture.load(spark, data_dir).decode_once())


def unwrap_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New row states of every record: deletes dropped, `after` kept with its position."""
    return cdc_unwrap(read_change_log(spark, data_dir))


def log_scan_job(spark: SparkSession, data_dir: str, source_table: str = "shop.orders",
                 from_seq: int | None = None) -> DataFrame:
    """Raw records of one captured table from a position on (default: all of shop.orders)."""
    return log_scan(read_change_log(spark, data_dir), source_table, from_seq)


def route_tables_job(spark: SparkSession, data_dir: str, include=schemas.CAPTURED_TABLES,
                     prefix: str = "shopdb") -> DataFrame:
    """Per-table logs written to one folder per topic, as read back."""
    routed = route_tables(read_change_log(spark, data_dir), include, prefix)
    folder = f"{run_folder(spark, 'route_tables')}/topics"
    routed.write.mode("overwrite").partitionBy("topic").parquet(folder)
    return (spark.read.schema(T.StructType([f for f in routed.schema.fields if f.name != "topic"]
                                           + [T.StructField("topic", T.StringType())]))
            .parquet(folder).select("topic", "seq", "op", "key", "after"))


def _decode_sql(table: str, columns: list[str]) -> str:
    return with_capture(f"""SELECT l.seq, l.op, {', '.join('l.' + c for c in columns)}
FROM {table}_log l""")


DECODE_CUSTOMER_RECORDS_SQL = _decode_sql("customers", schemas.CUSTOMERS.columns)
DECODE_PRODUCT_RECORDS_SQL = _decode_sql("products", schemas.PRODUCTS.columns)
DECODE_ORDER_RECORDS_SQL = _decode_sql("orders", schemas.ORDERS.columns)
ORDER_RECORDS_AVRO_SQL = DECODE_ORDER_RECORDS_SQL
UNWRAP_CHANGES_SQL = """SELECT seq, source_table, after FROM change_log
WHERE op <> 'd' AND after IS NOT NULL"""
LOG_SCAN_SQL = """SELECT seq, op, key, after, source_ts, captured_at FROM change_log
WHERE source_table = 'shop.orders'"""
ROUTE_TABLES_SQL = """SELECT 'shopdb.' || source_table AS topic, seq, op, key, after FROM change_log
WHERE source_table IN ('shop.customers', 'shop.products', 'shop.orders')"""
PRODUCT_WEIGHT_WIDEN_SQL = """SELECT id, CAST(CAST(weight AS VARCHAR) AS DOUBLE) AS weight
FROM shop_products"""
ORDER_DATE_EPOCH_DAYS_SQL = """WITH o AS (
    SELECT DISTINCT seq, after FROM change_log
    WHERE source_table = 'shop.orders' AND op IN ('c', 'u') AND json_valid(after)),
j AS (SELECT seq, TRY_CAST(after AS JSON) AS j FROM o)
SELECT order_number, CAST(0 AS BIGINT) AS seq, CAST(order_date - DATE '1970-01-01' AS INTEGER) AS order_day,
       order_date FROM shop_orders
UNION ALL
SELECT CAST(j->>'$.order_number' AS BIGINT), seq, CAST(j->>'$.order_date' AS INTEGER),
       CAST(DATE '1970-01-01' + CAST(j->>'$.order_date' AS INTEGER) AS DATE)
FROM j WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.order_date') IN ('UBIGINT', 'BIGINT')
  AND coalesce(json_type(j, '$.order_number'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')"""
KEYED_PRODUCT_RECORDS_SQL = with_capture("""plog AS (
    SELECT DISTINCT seq, op, key, after FROM change_log WHERE source_table = 'shop.products'),
pj AS (SELECT p.seq, p.op, CAST(json_extract_string(p.key, '$.id') AS BIGINT) AS id, c.decodes, c.j
       FROM plog p LEFT JOIN cu_ok c ON c.seq = p.seq)
SELECT seq, op, id,
       CASE WHEN decodes THEN j->>'$.name' END AS name,
       CASE WHEN decodes THEN j->>'$.description' END AS description,
       CASE WHEN decodes THEN CAST(j->>'$.weight' AS DOUBLE) END AS weight,
       CASE WHEN decodes THEN CAST(j->>'$.price' AS INTEGER) END AS price
FROM pj""")
REJECTS_LOG_SQL = with_capture("""pfirst AS (SELECT id, min(seq) AS first_seq FROM products_s WHERE id IS NOT NULL GROUP BY id),
cfirst AS (SELECT id, min(seq) AS first_seq FROM customers_s WHERE id IS NOT NULL GROUP BY id),
order_refs AS (SELECT seq, CAST(j->>'$.product_id' AS BIGINT) AS product_id,
              CAST(j->>'$.purchaser' AS BIGINT) AS purchaser, after
       FROM cu_ok WHERE source_table = 'shop.orders' AND decodes
       UNION ALL
       SELECT 0, product_id, purchaser,
              CAST(json_object('order_number', order_number,
                               'order_date', CAST(order_date - DATE '1970-01-01' AS INTEGER),
                               'purchaser', purchaser, 'quantity', quantity,
                               'product_id', product_id, 'total_price', total_price) AS VARCHAR)
       FROM shop_orders)
SELECT seq, 'decode' AS stage, 'malformed_json' AS reason, after AS payload FROM bad
UNION ALL
SELECT o.seq, 'product_sales', 'null_group_key', o.after FROM order_refs o LEFT JOIN pfirst f ON o.product_id = f.id
WHERE f.first_seq IS NULL OR o.seq < f.first_seq
UNION ALL
SELECT o.seq, 'customer_spent', 'null_group_key', o.after FROM order_refs o LEFT JOIN cfirst f ON o.purchaser = f.id
WHERE f.first_seq IS NULL OR o.seq < f.first_seq""")

