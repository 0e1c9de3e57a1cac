"""Jobs that audit the captured log itself: repeats, ordering, volume, lag and hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide import schemas
from rowtide.operators.aggregates import top_per_group
from rowtide.operators.cdc import captured, dedup_by_seq, key_id
from rowtide.operators.scan import Agg, running_scan
from rowtide.plans.capture import ShopCapture
from rowtide.sources.tables import read_change_log


def log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change record once, all tables and operations, every column as captured."""
    return dedup_by_seq(read_change_log(spark, data_dir))


def out_of_order(records: DataFrame) -> DataFrame:
    """Records that reached the log after a later change of the same source row.

    A record is overtaken when a record of the same table and key text has a higher
    seq but an earlier `captured_at`. Records that neither overtake nor are overtaken
    are left out first. The others are numbered by `captured_at`; of two numbers, the
    smaller one has a 0 and the larger one a 1 at the first bit that differs. So for each
    bit, counting the later 0s among records with equal leading bits counts every
    overtaker once, without pairing records.
    """
    base = records.select("seq", "source_table", "key", "captured_at").where(
        "source_table is not null and key is not null and captured_at is not null")
    row = Window.partitionBy("source_table", "key")
    earlier = Window.unboundedPreceding, -1
    involved = (base
                .withColumn("_before", F.max("captured_at").over(row.orderBy("seq").rowsBetween(*earlier)))
                .withColumn("_after", F.min("captured_at").over(
                    row.orderBy(F.desc("seq")).rowsBetween(*earlier)))
                .where("_before > captured_at or _after < captured_at").drop("_before", "_after"))
    numbered = (involved
                .withColumn("_place", F.row_number().over(row.orderBy("captured_at", "seq")))
                .withColumn("_bits", F.length(F.bin(F.count(F.lit(1)).over(row)))))
    levels = numbered.select(
        *base.columns, "_place", F.explode(F.sequence(F.lit(0), F.col("_bits") - 1)).alias("_bit")) \
        .withColumn("_lead", F.expr("shiftright(_place, _bit + 1)")) \
        .withColumn("_one", F.expr("shiftright(_place, _bit) & 1"))
    later = Window.partitionBy("source_table", "key", "_bit", "_lead").orderBy(F.desc("seq")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (levels.withColumn("_n", F.sum(1 - F.col("_one")).over(later)).where("_one = 1")
            .groupBy(*base.columns).agg(F.sum("_n").cast("long").alias("overtaken_by"))
            .where("overtaken_by > 0"))


def out_of_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records that arrived after a later change of the same source row."""
    log = read_change_log(spark, data_dir).select("seq", "source_table", "key", "captured_at")
    return out_of_order(dedup_by_seq(log))


def utc_day(ts: str):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily records (distinct seq) and deliveries per source table and operation.

    Two partial aggregations: deliveries per seq first, then per day, so no
    distinct-count expansion is needed.
    """
    log = read_change_log(spark, data_dir).select(
        "source_table", "op", utc_day("source_ts").alias("day"), "seq")
    per_record = log.groupBy("source_table", "op", "day", "seq").agg(F.count(F.lit(1)).alias("n"))
    return per_record.groupBy("source_table", "op", "day").agg(
        F.count(F.lit(1)).alias("records"), F.sum("n").cast("long").alias("deliveries"))


def capture_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of capture delay per source table.

    `percentile_approx` keeps a bounded sketch per table with rank error about
    1/accuracy of the count, well inside one percent.
    """
    log = dedup_by_seq(read_change_log(spark, data_dir).select(
        "seq", "source_table", "source_ts", "captured_at"))
    delay = (F.unix_micros("captured_at") - F.unix_micros("source_ts")) / F.lit(1_000_000.0)
    quantiles = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (log.groupBy("source_table")
            .agg(F.count(F.lit(1)).alias("records"), quantiles.alias("q"))
            .select("source_table", "records", F.col("q")[0].alias("p50_s"),
                    F.col("q")[1].alias("p95_s"), F.col("q")[2].alias("p99_s")))


def busiest_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most-changed source rows of each captured table."""
    log = dedup_by_seq(captured(read_change_log(spark, data_dir)).select("seq", "source_table", "key"))
    counts = log.groupBy("source_table", "key").agg(F.count(F.lit(1)).alias("records"))
    return top_per_group(counts, "source_table", "records", "key", k) \
        .select("source_table", "position", "key", "records")


def order_rows(capture: ShopCapture, unique: bool = True) -> DataFrame:
    """Snapshot orders and decodable order inserts and updates (each seq once if unique)."""
    return capture.states(schemas.ORDERS, unique)


def buyers_per_product_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct purchasers per product over all order rows (HyperLogLog++)."""
    orders = order_rows(ShopCapture(read_change_log(spark, data_dir), {
        "orders": spark.read.schema(schemas.SNAPSHOT_ORDERS).parquet(
            f"{data_dir.rstrip('/')}/shop_orders.parquet")}), unique=False)
    return (orders.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.approx_count_distinct("purchaser", rsd).cast("double").alias("buyers")))


def ignored_deletes_plan(capture: ShopCapture) -> DataFrame:
    """Deletes with the number of later records that still use the deleted row.

    Later uses are decodable order inserts and updates naming a deleted customer as
    purchaser or a deleted product as product, and inserts and updates of the same key
    in the same table. A running count of uses per (table, id) in seq order, split by
    log range, gives the uses up to each delete; the key's total minus that is the
    number after it.
    """
    log = dedup_by_seq(captured(capture.change_log).select("seq", "source_table", "op", "key"))
    deletes = []
    same_key = []
    for entity in schemas.ENTITIES:
        rows = log.where(F.col("source_table") == entity.source_table)
        ident = key_id(F.col("key"), entity)
        deletes.append(rows.where(F.col("op") == "d").select(
            "seq", "source_table", ident.alias("id")))
        same_key.append(rows.where(F.col("op").isin("c", "u")).select(
            "source_table", ident.alias("id"), "seq"))
    orders = dedup_by_seq(capture.decoded(schemas.ORDERS).where("decodes")
                          .select("seq", "purchaser", "product_id"))
    named = [orders.select(F.lit(schemas.CUSTOMERS.source_table).alias("source_table"),
                           F.col("purchaser").alias("id"), "seq"),
             orders.select(F.lit(schemas.PRODUCTS.source_table).alias("source_table"),
                           F.col("product_id").alias("id"), "seq")]
    uses = same_key[0]
    for frame in same_key[1:] + named:
        uses = uses.unionByName(frame)
    uses = uses.where(F.col("id").isNotNull()).withColumn("_use", F.lit(1).cast("long"))
    dels = deletes[0].unionByName(deletes[1]).unionByName(deletes[2])
    keyed_dels = dels.where(F.col("id").isNotNull())

    totals = uses.groupBy("source_table", "id").agg(F.sum("_use").alias("_total"))
    rows = uses.select("source_table", "id", "seq", "_use", F.lit(1).alias("_tier")).unionByName(
        keyed_dels.select("source_table", "id", "seq", F.lit(0).cast("long").alias("_use"),
                          F.lit(0).alias("_tier")))
    scanned = running_scan(rows, ["source_table", "id"], ["seq", "_tier"],
                           [Agg("_upto", "sum", "_use")], tie_rank="_tier",
                           layout=capture.layout)
    at_deletes = scanned.where(F.col("_tier") == 0).select("source_table", "id", "seq", "_upto")
    counted = (at_deletes.join(totals, ["source_table", "id"], "left")
               .select("seq", "source_table", "id",
                       (F.coalesce(F.col("_total"), F.lit(0))
                        - F.coalesce(F.col("_upto"), F.lit(0))).cast("long")
                       .alias("later_references")))
    unkeyed = dels.where(F.col("id").isNull()).select(
        "seq", "source_table", "id", F.lit(0).cast("long").alias("later_references"))
    return counted.unionByName(unkeyed)


def ignored_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured deletes that downstream tables ignore, with later uses of the deleted row."""
    return ignored_deletes_plan(ShopCapture(read_change_log(spark, data_dir), {}))


LOG_DEDUP_SQL = "SELECT DISTINCT seq, source_table, op, key, after, source_ts, captured_at FROM change_log"
OUT_OF_ORDER_RECORDS_SQL = """WITH d AS (SELECT DISTINCT seq, source_table, key, captured_at FROM change_log)
SELECT r.seq, r.source_table, r.key, r.captured_at, count(*) AS overtaken_by
FROM d r JOIN d s ON s.source_table = r.source_table AND s.key = r.key
 AND s.seq > r.seq AND s.captured_at < r.captured_at
GROUP BY r.seq, r.source_table, r.key, r.captured_at"""
CHANGE_COUNTS_SQL = """SELECT source_table, op, CAST(timezone('UTC', source_ts) AS DATE) AS day,
       count(DISTINCT seq) AS records, count(*) AS deliveries
FROM change_log GROUP BY ALL"""
BUSIEST_KEYS_SQL = """WITH d AS (SELECT DISTINCT seq, source_table, key FROM change_log
           WHERE source_table IN ('shop.customers', 'shop.products', 'shop.orders')),
c AS (SELECT source_table, key, count(*) AS records FROM d GROUP BY ALL),
r AS (SELECT source_table, CAST(row_number() OVER (PARTITION BY source_table
             ORDER BY records DESC, CAST(key AS BLOB)) AS INTEGER) AS position, key, records FROM c)
SELECT * FROM r WHERE position <= 10"""
IGNORED_DELETES_SQL = """WITH d AS (SELECT DISTINCT seq, source_table, op, key, after FROM change_log
           WHERE source_table IN ('shop.customers', 'shop.products', 'shop.orders')),
dels AS (SELECT seq, source_table,
                CAST(coalesce(json_extract_string(key, '$.id'),
                              json_extract_string(key, '$.order_number')) AS BIGINT) AS id
         FROM d WHERE op = 'd'),
same AS (SELECT source_table, seq,
                CAST(coalesce(json_extract_string(key, '$.id'),
                              json_extract_string(key, '$.order_number')) AS BIGINT) AS id
         FROM d WHERE op IN ('c', 'u')),
o AS (SELECT seq, TRY_CAST(after AS JSON) AS j FROM d
      WHERE source_table = 'shop.orders' AND op IN ('c', 'u') AND json_valid(after)),
ok AS (SELECT seq, CAST(j->>'$.purchaser' AS BIGINT) AS purchaser,
              CAST(j->>'$.product_id' AS BIGINT) AS product_id FROM o
       WHERE json_type(j) = 'OBJECT'
         AND coalesce(json_type(j, '$.quantity'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
         AND coalesce(json_type(j, '$.purchaser'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
         AND coalesce(json_type(j, '$.product_id'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
         AND coalesce(json_type(j, '$.order_number'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
         AND coalesce(json_type(j, '$.order_date'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
         AND coalesce(json_type(j, '$.total_price'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')),
uses AS (SELECT source_table, id, seq FROM same
         UNION ALL SELECT 'shop.customers', purchaser, seq FROM ok
         UNION ALL SELECT 'shop.products', product_id, seq FROM ok)
SELECT x.seq, x.source_table, x.id,
       (SELECT count(*) FROM uses u WHERE u.source_table = x.source_table AND u.id = x.id
          AND u.seq > x.seq) AS later_references
FROM dels x"""
