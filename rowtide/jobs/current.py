"""Jobs for current-state tables, version histories, mirrors and the JSON export.

Each job takes (spark, data_dir), where data_dir holds the shop's Parquet tables, and
returns a DataFrame. Jobs that keep a sink write it below a fresh run folder in the
shared `spark.checkpoint.dir` and return what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide import schemas
from rowtide.functions.json_codec import encode_json
from rowtide.jobs.capture_sql import with_capture
from rowtide.jobs.rejected import with_rejects
from rowtide.plans import current
from rowtide.plans.capture import ShopCapture
from rowtide.session import run_folder
from rowtide.sinks.logs import append_batch
from rowtide.sinks.tables import save_table


def customer_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's last non-NULL first name, last name and email."""
    return current.customer_latest(with_rejects(
        ShopCapture.load(spark, data_dir), "customer_latest", schemas.CUSTOMERS))


def product_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's last non-NULL name, description, weight and price."""
    return current.product_latest(with_rejects(
        ShopCapture.load(spark, data_dir), "product_latest", schemas.PRODUCTS))


def order_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's last non-NULL date, purchaser, quantity, product and total."""
    return current.order_latest(ShopCapture.load(spark, data_dir))


def product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product state with the range of log positions it was valid for."""
    return current.product_versions(ShopCapture.load(spark, data_dir))


def customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer state with the range of log positions it was valid for."""
    return current.customer_versions(ShopCapture.load(spark, data_dir))


def publish_mirror(capture: ShopCapture, entity: schemas.Entity, target: str,
                   rejects: str | None = None, version: int = 1) -> DataFrame:
    """Upsert every state of `entity` into the mirror at `target`, last record per key wins."""
    if rejects:
        append_batch(capture.rejected(entity).select("seq", "op", "after"), rejects, version)
    return save_table(current.mirror_table(capture, entity), target, entity.key)


def _mirror_job(spark: SparkSession, data_dir: str, entity: schemas.Entity) -> DataFrame:
    run = run_folder(spark, f"{entity.name}_mirror")
    table = publish_mirror(ShopCapture.load(spark, data_dir), entity, f"{run}/{entity.name}",
                           rejects=f"{run}/rejects")
    return table.select(*entity.columns)


def customer_mirror_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers mirror an upserting sink keeps: whole rows of each key's last record."""
    return _mirror_job(spark, data_dir, schemas.CUSTOMERS)


def product_mirror_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products mirror an upserting sink keeps."""
    return _mirror_job(spark, data_dir, schemas.PRODUCTS)


def order_mirror_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders mirror an upserting sink keeps, the lake copy of the source's orders."""
    return _mirror_job(spark, data_dir, schemas.ORDERS)


def json_record_encode(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows as capture-style JSON key and value records; NULLs are written, never omitted."""
    return df.select(encode_json(key).alias("record_key"),
                     encode_json(*columns).alias("record_value"))


def customer_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current customer table as JSON key/value records."""
    latest = current.customer_latest(ShopCapture.load(spark, data_dir))
    return json_record_encode(latest, "id", schemas.CUSTOMERS.columns)


def _latest_sql(table: str, key: str, columns: list[str]) -> str:
    picks = ", ".join(f"arg_max({c}, seq) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in columns)
    return with_capture(f"SELECT {key}, {picks} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}")


def _mirror_sql(table: str, key: str, columns: list[str]) -> str:
    cols = ", ".join([key] + columns)
    return with_capture(f"""SELECT {cols} FROM {table} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq DESC) = 1""")


def _versions_sql(table: str, key: str, columns: list[str]) -> str:
    filled = ", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in columns)
    return with_capture(f"""SELECT {key}, seq AS valid_from_seq,
        lead(seq) OVER (PARTITION BY {key} ORDER BY seq) AS valid_to_seq, {filled}
        FROM {table} WHERE {key} IS NOT NULL
        WINDOW w AS (PARTITION BY {key} ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")


CUSTOMER_LATEST_SQL = _latest_sql("customers_s", "id", ["first_name", "last_name", "email"])
PRODUCT_LATEST_SQL = _latest_sql("products_s", "id", ["name", "description", "weight", "price"])
ORDER_LATEST_SQL = _latest_sql("orders_s", "order_number",
                               ["order_date", "purchaser", "quantity", "product_id", "total_price"])
CUSTOMER_MIRROR_SQL = _mirror_sql("customers_s", "id", ["first_name", "last_name", "email"])
PRODUCT_MIRROR_SQL = _mirror_sql("products_s", "id", ["name", "description", "weight", "price"])
ORDER_MIRROR_SQL = _mirror_sql("orders_s", "order_number",
                               ["order_date", "purchaser", "quantity", "product_id", "total_price"])
PRODUCT_VERSIONS_SQL = _versions_sql("products_s", "id", ["name", "description", "weight", "price"])
CUSTOMER_VERSIONS_SQL = _versions_sql("customers_s", "id", ["first_name", "last_name", "email"])
CUSTOMER_JSON_EXPORT_SQL = with_capture("""latest AS (
    SELECT id, arg_max(first_name, seq) FILTER (WHERE first_name IS NOT NULL) AS first_name,
           arg_max(last_name, seq) FILTER (WHERE last_name IS NOT NULL) AS last_name,
           arg_max(email, seq) FILTER (WHERE email IS NOT NULL) AS email
    FROM customers_s WHERE id IS NOT NULL GROUP BY id)
SELECT CAST(json_object('id', id) AS VARCHAR) AS record_key,
       CAST(json_object('id', id, 'first_name', first_name, 'last_name', last_name, 'email', email)
            AS VARCHAR) AS record_value
FROM latest""")


def customer_json_fields(df: DataFrame) -> DataFrame:
    """Parse exported records back into typed columns, for comparing as parsed values."""
    parsed = F.from_json("record_value", schemas.WIRE_CUSTOMER)
    return df.select(parsed.alias("v")).select("v.*")
