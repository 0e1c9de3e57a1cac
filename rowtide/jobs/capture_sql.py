"""DuckDB statement of the capture input model, used as an independent check.

`CAPTURED_STATES_SQL` is a WITH-clause prefix over the tables registered as views
under their own names. It defines:

    log           captured-table records, one per seq
    cu            their inserts and updates with `after` parsed where it is valid JSON
    customers_s   customer states: snapshot rows at seq 0, then decodable records
    products_s    product states (weight as the shortest decimal of the float)
    orders_s      order states (order_date as a date)
    bad           undecodable inserts and updates (seq, after)

A record decodes when `after` is a JSON object whose declared fields, where present,
have the declared JSON types. Statements that use it append further CTEs and a SELECT.
"""

from __future__ import annotations

_CAPTURED = "('shop.customers', 'shop.products', 'shop.orders')"

# Declared wire fields per table: (field, kind); kinds are long, int, double, string.
_FIELDS = {
    "shop.customers": [("id", "long"), ("first_name", "string"), ("last_name", "string"),
                       ("email", "string")],
    "shop.products": [("id", "long"), ("name", "string"), ("description", "string"),
                      ("weight", "double"), ("price", "int")],
    "shop.orders": [("order_number", "long"), ("order_date", "int"), ("purchaser", "long"),
                    ("quantity", "int"), ("product_id", "long"), ("total_price", "int")],
}


def _field_ok(field: str, kind: str) -> str:
    t = f"json_type(j, '$.{field}')"
    if kind == "long":
        ok = f"{t} IN ('UBIGINT', 'BIGINT')"
    elif kind == "int":
        ok = f"({t} IN ('UBIGINT', 'BIGINT') AND TRY_CAST(j->>'$.{field}' AS INTEGER) IS NOT NULL)"
    elif kind == "double":
        ok = f"{t} IN ('UBIGINT', 'BIGINT', 'DOUBLE')"
    else:
        ok = f"{t} = 'VARCHAR'"
    return f"({t} IS NULL OR {t} = 'NULL' OR {ok})"


def _decodes(table: str) -> str:
    checks = " AND ".join(_field_ok(f, k) for f, k in _FIELDS[table])
    return f"(j IS NOT NULL AND json_type(j) = 'OBJECT' AND {checks})"


def _value(field: str, kind: str) -> str:
    sql_type = {"long": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR"}[kind]
    return f"CAST(j->>'$.{field}' AS {sql_type})"


CAPTURED_STATES_SQL = f"""
WITH log AS (
    SELECT DISTINCT seq, source_table, op, key, after FROM change_log
    WHERE source_table IN {_CAPTURED}
),
cu AS (
    SELECT seq, source_table, op, after,
           CASE WHEN after IS NOT NULL AND json_valid(after) THEN TRY_CAST(after AS JSON) END AS j
    FROM log WHERE op IN ('c', 'u')
),
cu_ok AS (
    SELECT *, CASE source_table
        WHEN 'shop.customers' THEN {_decodes('shop.customers')}
        WHEN 'shop.products' THEN {_decodes('shop.products')}
        ELSE {_decodes('shop.orders')} END AS decodes
    FROM cu
),
bad AS (SELECT seq, source_table, op, after FROM cu_ok WHERE NOT decodes),
customers_log AS (
    SELECT seq, op, {_value('id', 'long')} AS id, {_value('first_name', 'string')} AS first_name,
           {_value('last_name', 'string')} AS last_name, {_value('email', 'string')} AS email
    FROM cu_ok WHERE source_table = 'shop.customers' AND decodes
),
products_log AS (
    SELECT seq, op, {_value('id', 'long')} AS id, {_value('name', 'string')} AS name,
           {_value('description', 'string')} AS description, {_value('weight', 'double')} AS weight,
           {_value('price', 'int')} AS price
    FROM cu_ok WHERE source_table = 'shop.products' AND decodes
),
orders_log AS (
    SELECT seq, op, {_value('order_number', 'long')} AS order_number,
           CAST(DATE '1970-01-01' + {_value('order_date', 'int')} AS DATE) AS order_date,
           {_value('purchaser', 'long')} AS purchaser, {_value('quantity', 'int')} AS quantity,
           {_value('product_id', 'long')} AS product_id, {_value('total_price', 'int')} AS total_price
    FROM cu_ok WHERE source_table = 'shop.orders' AND decodes
),
customers_s AS (
    SELECT CAST(0 AS BIGINT) AS seq, 'r' AS op, id, first_name, last_name, email FROM shop_customers
    UNION ALL SELECT * FROM customers_log
),
products_s AS (
    SELECT CAST(0 AS BIGINT) AS seq, 'r' AS op, id, name, description,
           CAST(CAST(weight AS VARCHAR) AS DOUBLE) AS weight, price FROM shop_products
    UNION ALL SELECT * FROM products_log
),
orders_s AS (
    SELECT CAST(0 AS BIGINT) AS seq, 'r' AS op, order_number, order_date, purchaser, quantity,
           product_id, total_price FROM shop_orders
    UNION ALL SELECT * FROM orders_log
)"""


def with_capture(body: str) -> str:
    """A full statement: the capture CTEs, then `body` (more CTEs and a SELECT)."""
    body = body.strip()
    joiner = ",\n" if not body.upper().startswith("SELECT") else "\n"
    return CAPTURED_STATES_SQL + joiner + body
