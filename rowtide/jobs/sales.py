"""Jobs for sales per product, spend per customer, their reports and change streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.capture_sql import with_capture
from rowtide.plans import rejects as rejects_plan
from rowtide.plans import sales
from rowtide.plans.capture import ShopCapture
from rowtide.session import run_folder
from rowtide.sinks.logs import append_batch
from rowtide.sinks.tables import save_table


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time units and revenue per product over counted order records."""
    return sales.product_sales(ShopCapture.load(spark, data_dir).decode_once())


def customer_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time spend per customer over counted order records."""
    return sales.customer_spent(ShopCapture.load(spark, data_dir).decode_once())


def publish_rollup(capture: ShopCapture, rollup: sales.Rollup, target: str, rejects: str,
                   version: int = 1) -> DataFrame:
    """Write a report's rejects and upsert the report into its target table.

    Rejects are the undecodable records and the order records the report drops.
    Upserting the same rows again leaves the target unchanged.
    """
    dropped = (rejects_plan.decode_rejects(capture)
               .unionByName(rejects_plan.unmatched_rejects(capture, rollup)))
    append_batch(dropped, rejects, version)
    return save_table(sales.enriched_rollup(capture, rollup), target, rollup.out_key)


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product sales report table: units, revenue and current product name."""
    run = run_folder(spark, "enriched_sales")
    table = publish_rollup(ShopCapture.load(spark, data_dir).decode_once(), sales.PRODUCT_SALES,
                           f"{run}/enriched_sales", f"{run}/rejects")
    return table.select("product_id", "name", "quantity", "total_sales")


def enriched_customer_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer spend report table: spend and current first and last name."""
    run = run_folder(spark, "enriched_customer_spent")
    table = publish_rollup(ShopCapture.load(spark, data_dir).decode_once(), sales.CUSTOMER_SPENT,
                           f"{run}/enriched_customer_spent", f"{run}/rejects")
    return table.select("id", "first_name", "last_name", "total_spent")


def enriched_sales_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive versions of each product's sales row, one per change."""
    return sales.enriched_sales_changelog(ShopCapture.load(spark, data_dir).decode_once())


def enriched_customer_spent_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive versions of each customer's spend row, one per change."""
    return sales.enriched_customer_spent_changelog(ShopCapture.load(spark, data_dir).decode_once())


def sales_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's sales row with its place by revenue."""
    return sales.sales_leaderboard(sales.enriched_sales(ShopCapture.load(spark, data_dir).decode_once()))


def spend_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's spend row with its place by spend."""
    return sales.spend_leaderboard(sales.enriched_customer_spent(ShopCapture.load(spark, data_dir).decode_once()))


def product_sales_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per product counting each order once with its current values."""
    return sales.product_sales_once(ShopCapture.load(spark, data_dir).decode_once())


def sales_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, how far running totals exceed once-per-order totals."""
    return sales.sales_overcount_audit(ShopCapture.load(spark, data_dir).decode_once())


_KNOWN_FIRSTS = """pfirst AS (SELECT id, min(seq) AS first_seq FROM products_s WHERE id IS NOT NULL GROUP BY id),
cfirst AS (SELECT id, min(seq) AS first_seq FROM customers_s WHERE id IS NOT NULL GROUP BY id),
p_counted AS (SELECT o.* FROM orders_s o JOIN pfirst f ON o.product_id = f.id AND o.seq >= f.first_seq),
c_counted AS (SELECT o.* FROM orders_s o JOIN cfirst f ON o.purchaser = f.id AND o.seq >= f.first_seq),
p_names AS (SELECT id, arg_max(name, seq) FILTER (WHERE name IS NOT NULL) AS name
            FROM products_s WHERE id IS NOT NULL GROUP BY id),
c_names AS (SELECT id, arg_max(first_name, seq) FILTER (WHERE first_name IS NOT NULL) AS first_name,
                   arg_max(last_name, seq) FILTER (WHERE last_name IS NOT NULL) AS last_name
            FROM customers_s WHERE id IS NOT NULL GROUP BY id),
p_sales AS (SELECT product_id AS id, CAST(sum(quantity) AS BIGINT) AS quantity,
                   CAST(sum(total_price) AS BIGINT) AS total_sales FROM p_counted GROUP BY product_id),
c_spent AS (SELECT purchaser AS id, CAST(sum(total_price) AS BIGINT) AS total_spent
            FROM c_counted GROUP BY purchaser),
e_sales AS (SELECT s.id AS product_id, n.name, s.quantity, s.total_sales
            FROM p_sales s LEFT JOIN p_names n ON n.id = s.id),
e_spent AS (SELECT s.id, n.first_name, n.last_name, s.total_spent
            FROM c_spent s LEFT JOIN c_names n ON n.id = s.id),
once AS (SELECT order_number, arg_max(product_id, seq) FILTER (WHERE product_id IS NOT NULL) AS product_id,
                arg_max(quantity, seq) FILTER (WHERE quantity IS NOT NULL) AS quantity,
                arg_max(total_price, seq) FILTER (WHERE total_price IS NOT NULL) AS total_price
         FROM orders_s WHERE order_number IS NOT NULL GROUP BY order_number),
once_sales AS (SELECT o.product_id, n.name, count(*) AS orders, CAST(sum(o.quantity) AS BIGINT) AS quantity,
                      CAST(sum(o.total_price) AS BIGINT) AS total_sales
               FROM once o LEFT JOIN p_names n ON n.id = o.product_id GROUP BY o.product_id, n.name)"""

PRODUCT_SALES_SQL = with_capture(_KNOWN_FIRSTS + "\nSELECT id, quantity, total_sales FROM p_sales")
CUSTOMER_SPENT_SQL = with_capture(_KNOWN_FIRSTS + "\nSELECT id, total_spent FROM c_spent")
ENRICHED_SALES_SQL = with_capture(_KNOWN_FIRSTS + "\nSELECT * FROM e_sales")
ENRICHED_CUSTOMER_SPENT_SQL = with_capture(_KNOWN_FIRSTS + "\nSELECT * FROM e_spent")
SALES_LEADERBOARD_SQL = with_capture(_KNOWN_FIRSTS + """
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, product_id) AS INTEGER) AS position, *
FROM e_sales""")
SPEND_LEADERBOARD_SQL = with_capture(_KNOWN_FIRSTS + """
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, id) AS INTEGER) AS position, * FROM e_spent""")
PRODUCT_SALES_ONCE_SQL = with_capture(_KNOWN_FIRSTS + "\nSELECT * FROM once_sales")
SALES_OVERCOUNT_AUDIT_SQL = with_capture(_KNOWN_FIRSTS + """
SELECT coalesce(s.id, o.product_id) AS product_id, coalesce(s.total_sales, 0) AS counted_total,
       coalesce(o.total_sales, 0) AS once_total,
       coalesce(s.total_sales, 0) - coalesce(o.total_sales, 0) AS excess
FROM p_sales s FULL OUTER JOIN once_sales o ON s.id = o.product_id""")


def _changelog_sql(counted: str, fact_key: str, dim: str, names: list[str], measures: dict[str, str],
                   out_key: str) -> str:
    sums = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {o}" for o, c in measures.items())
    each = ", ".join(f"CAST({c} AS BIGINT) AS {o}" for o, c in measures.items())
    nulls_m = ", ".join(f"CAST(NULL AS BIGINT) AS {o}" for o in measures)
    nulls_n = ", ".join(f"CAST(NULL AS VARCHAR) AS {n}" for n in names)
    name_cols = ", ".join(names)
    filled = ", ".join(f"last_value({n} IGNORE NULLS) OVER w AS {n}" for n in names)
    running = ", ".join(f"sum({o}) OVER w AS {o}" for o in measures)
    outs = ", ".join(measures)
    return with_capture(_KNOWN_FIRSTS + f""",
u AS (
    SELECT {fact_key} AS k, CAST(0 AS BIGINT) AS seq, 1 AS tier, {nulls_n}, {sums}, count(*) AS n
    FROM {counted} WHERE seq = 0 GROUP BY {fact_key}
    UNION ALL
    SELECT {fact_key}, seq, 1, {nulls_n}, {each}, 1 FROM {counted} WHERE seq > 0
    UNION ALL
    SELECT id, seq, 0, {name_cols}, {nulls_m}, NULL FROM {dim} WHERE id IS NOT NULL),
r AS (SELECT k, seq, tier, {filled}, {running}, sum(n) OVER w AS n FROM u
      WINDOW w AS (PARTITION BY k ORDER BY seq, tier ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, k AS {out_key}, {name_cols}, {outs} FROM r
WHERE tier = 1 OR (seq > 0 AND coalesce(n, 0) > 0)""")


ENRICHED_SALES_CHANGELOG_SQL = _changelog_sql(
    "p_counted", "product_id", "products_s", ["name"],
    {"quantity": "quantity", "total_sales": "total_price"}, "product_id")
ENRICHED_CUSTOMER_SPENT_CHANGELOG_SQL = _changelog_sql(
    "c_counted", "purchaser", "customers_s", ["first_name", "last_name"],
    {"total_spent": "total_price"}, "id")

