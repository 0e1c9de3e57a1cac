"""Entry points that take (spark, data_dir) and return a DataFrame.

`data_dir` holds the shop's Parquet tables: shop_customers, shop_products,
shop_orders, change_log and customer_import. Reference SQL constants (`*_SQL`) state
the same results for DuckDB over those tables, as an independent check.
"""
