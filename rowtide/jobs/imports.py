"""Jobs that check and load a staged batch of customers, and check order foreign keys.

The source database enforces NOT NULL, varchar(255), a primary key, a unique email, a
generated key and foreign keys row by row. Here each rule is a table-wide job that
returns the violating rows, so a batch can be checked before it is loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide import schemas
from rowtide.operators.quality import (assign_keys, check_columns, check_foreign_key,
                                       check_unique, greedy_unique_accept)
from rowtide.jobs.capture_sql import with_capture
from rowtide.plans.capture import ShopCapture
from rowtide.session import run_folder
from rowtide.sinks.logs import append_batch, read_log
from rowtide.sinks.tables import save_table
from rowtide.sources.tables import read_change_log, read_customer_import, read_snapshot

TEXT_LIMIT = 255
REQUIRED_TEXT = ["first_name", "last_name", "email"]


def distinct_lines(staged: DataFrame) -> DataFrame:
    """Each staged line once: lines equal in line_no are copies."""
    return staged.distinct()


def customer_import_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines that break NOT NULL or the 255-character limit."""
    lines = distinct_lines(read_customer_import(spark, data_dir))
    return check_columns(lines, "line_no", REQUIRED_TEXT, TEXT_LIMIT)


def customer_import_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and email values that loading the batch would duplicate."""
    lines = distinct_lines(read_customer_import(spark, data_dir)).select(
        "id", "email", F.lit(True).alias("staged"))
    existing = read_snapshot(spark, data_dir, schemas.CUSTOMERS).select(
        "id", "email", F.lit(False).alias("staged"))
    return check_unique(lines.unionByName(existing), ["id", "email"], "staged")


def customer_import_assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines with their id as given, or the next free id in line order."""
    lines = distinct_lines(read_customer_import(spark, data_dir)).select("line_no", "id")
    existing = read_snapshot(spark, data_dir, schemas.CUSTOMERS).select("id")
    floor = existing.unionByName(lines.select("id")).agg(
        F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("m"))
    return assign_keys(lines, "id", "line_no", floor)


def order_foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows whose purchaser or product never exists among captured parents."""
    capture = ShopCapture(read_change_log(spark, data_dir),
                          {e.name: read_snapshot(spark, data_dir, e) for e in schemas.ENTITIES})
    orders = capture.states(schemas.ORDERS)
    found = []
    for column, parent in (("purchaser", schemas.CUSTOMERS), ("product_id", schemas.PRODUCTS)):
        parents = capture.states(parent, unique=False).select(F.col("id").alias(column))
        orphans = check_foreign_key(orders, parents, column).select(
            "order_number", "seq", F.lit(column).alias("column_name"), F.col(column).alias("value"))
        found.append(orphans)
    return found[0].unionByName(found[1])


def bulk_load_plan(staged: DataFrame, existing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) lines of a staged customer batch, as the source would load them.

    Lines are taken once per line_no in line_no order. A line is rejected when a text
    column is NULL or over 255 characters, when its id or email equals an existing
    customer's, or when it equals those of an earlier accepted line; comparison is
    exact. Accepted lines without an id get new ids above every id in the table and
    the batch, in line order. Text is loaded unchanged.
    """
    lines = distinct_lines(staged).select("line_no", "id", *REQUIRED_TEXT)
    problems = check_columns(lines, "line_no", REQUIRED_TEXT, TEXT_LIMIT) \
        .groupBy("line_no").agg(F.min(F.concat_ws("_", "problem", "column_name")).alias("reason"))
    taken_ids = existing.select(F.col("id").alias("_taken_id")).distinct()
    taken_emails = existing.select(F.col("email").alias("_taken_email")).distinct()
    checked = (lines.join(problems, "line_no", "left")
               .join(taken_ids, F.col("id") == F.col("_taken_id"), "left")
               .join(taken_emails, F.col("email") == F.col("_taken_email"), "left")
               .select("line_no", "id", *REQUIRED_TEXT,
                       F.when(F.col("reason").isNotNull(), F.col("reason"))
                       .when(F.col("_taken_id").isNotNull(), F.lit("existing_id"))
                       .when(F.col("_taken_email").isNotNull(), F.lit("existing_email"))
                       .alias("reason")))
    candidates = checked.where(F.col("reason").isNull())
    decided = greedy_unique_accept(candidates, "line_no", ["id", "email"])
    judged = candidates.join(decided, "line_no")
    accepted = judged.where("accepted").select("line_no", "id", *REQUIRED_TEXT)
    floor = existing.select("id").unionByName(lines.select("id")).agg(
        F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("m"))
    loaded = assign_keys(accepted, "id", "line_no", floor)
    rejected = (checked.where(F.col("reason").isNotNull()).select("line_no", "reason")
                .unionByName(judged.where(~F.col("accepted")).select(
                    "line_no", F.concat(F.lit("duplicate_"), F.col("clash")).alias("reason"))))
    return loaded, rejected


def customer_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged customers into the customers table; returns the accepted lines."""
    existing = read_snapshot(spark, data_dir, schemas.CUSTOMERS)
    loaded, rejected = bulk_load_plan(read_customer_import(spark, data_dir), existing)
    run = run_folder(spark, "customer_bulk_load")
    save_table(existing.unionByName(loaded.select(*schemas.CUSTOMERS.columns)), f"{run}/customers", "id")
    append_batch(rejected, f"{run}/rejects", 1)
    return loaded.select("line_no", *schemas.CUSTOMERS.columns)


def load_rejects(staged: DataFrame, existing: DataFrame, loaded: DataFrame) -> DataFrame:
    """Every rule that each rejected line breaks: line_no, column_name, reason and value.

    A value is a duplicate if an existing customer or an earlier accepted line has it. New
    ids given to accepted lines are above all submitted ones, so they never clash.
    """
    lines = distinct_lines(staged).select("line_no", "id", *REQUIRED_TEXT)
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                        for c in ("id", *REQUIRED_TEXT)])
    values = lines.select("line_no", F.inline(columns))
    text = F.col("column_name") != "id"
    broken = values.withColumn(
        "reason", F.when(text & F.col("value").isNull(), "null")
        .when(text & (F.char_length("value") > TEXT_LIMIT), "too_long")).where("reason is not null")
    unique = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                       for c in ("id", "email")])
    taken = (existing.select(F.lit(None).cast("long").alias("line_no"), F.inline(unique))
             .unionByName(loaded.select("line_no", F.inline(unique)))
             .groupBy("column_name", "value")
             .agg(F.min(F.coalesce("line_no", F.lit(-(1 << 63)))).alias("_taken_by")))
    duplicates = (values.where(F.col("column_name").isin("id", "email"))
                  .join(taken, ["column_name", "value"]).where("_taken_by < line_no")
                  .withColumn("reason", F.lit("duplicate")))
    order = ["line_no", "column_name", "reason", "value"]
    return broken.select(*order).unionByName(duplicates.select(*order))


def customer_bulk_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged lines that the bulk load turns away, with every rule each of them breaks."""
    existing = read_snapshot(spark, data_dir, schemas.CUSTOMERS)
    staged = read_customer_import(spark, data_dir)
    loaded, _ = bulk_load_plan(staged, existing)
    path = f"{run_folder(spark, 'customer_bulk_load_rejects')}/rejects"
    append_batch(load_rejects(staged, existing, loaded), path, 1)
    return read_log(spark, path).drop("batch")


CUSTOMER_IMPORT_COLUMN_CHECK_SQL = """WITH l AS (SELECT DISTINCT * FROM customer_import),
c AS (SELECT line_no, 'first_name' AS column_name, first_name AS v FROM l
      UNION ALL SELECT line_no, 'last_name', last_name FROM l
      UNION ALL SELECT line_no, 'email', email FROM l)
SELECT line_no, column_name, CASE WHEN v IS NULL THEN 'null' ELSE 'too_long' END AS problem
FROM c WHERE v IS NULL OR length(v) > 255"""
CUSTOMER_IMPORT_DUPLICATES_SQL = """WITH l AS (SELECT DISTINCT * FROM customer_import),
r AS (SELECT id, email, 1 AS staged FROM l UNION ALL SELECT id, email, 0 FROM shop_customers),
v AS (SELECT 'id' AS column_name, CAST(id AS VARCHAR) AS value, staged FROM r WHERE id IS NOT NULL
      UNION ALL SELECT 'email', email, staged FROM r WHERE email IS NOT NULL)
SELECT column_name, value, count(*) AS rows FROM v GROUP BY ALL
HAVING count(*) >= 2 AND max(staged) = 1"""
CUSTOMER_IMPORT_ASSIGN_IDS_SQL = """WITH l AS (SELECT DISTINCT line_no, id FROM customer_import),
m AS (SELECT max(id) AS m FROM (SELECT id FROM shop_customers UNION ALL SELECT id FROM l))
SELECT line_no, coalesce(id, m + row_number() OVER (PARTITION BY id IS NULL ORDER BY line_no)) AS id
FROM l, m"""
ORDER_FOREIGN_KEY_CHECK_SQL = with_capture("""cparents AS (SELECT DISTINCT id FROM customers_s WHERE id IS NOT NULL),
pparents AS (SELECT DISTINCT id FROM products_s WHERE id IS NOT NULL)
SELECT o.order_number, o.seq, 'purchaser' AS column_name, o.purchaser AS value FROM orders_s o
WHERE o.purchaser IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cparents c WHERE c.id = o.purchaser)
UNION ALL
SELECT o.order_number, o.seq, 'product_id', o.product_id FROM orders_s o
WHERE o.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pparents p WHERE p.id = o.product_id)""")
