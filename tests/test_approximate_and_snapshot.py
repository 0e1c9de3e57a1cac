"""Jobs without an exact reference: checked against exact counts and round trips."""

from __future__ import annotations

import json

import duckdb
import pytest

from rowtide.jobs import log_audit, records


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_capture_lag_quantiles_are_within_one_percent_of_rank(spark, data_dir):
    got = {r["source_table"]: r for r in log_audit.capture_lag_quantiles(spark, data_dir).collect()}
    con = duckdb.connect()
    delays = con.execute(f"""
        SELECT source_table, epoch_us(captured_at) - epoch_us(source_ts) AS d
        FROM (SELECT DISTINCT seq, source_table, source_ts, captured_at
              FROM read_parquet('{data_dir}/change_log.parquet'))""").fetchall()
    by_table: dict[str, list[float]] = {}
    for table, micros in delays:
        by_table.setdefault(table, []).append(micros / 1_000_000.0)
    assert set(got) == set(by_table)
    for table, values in by_table.items():
        values.sort()
        n = len(values)
        assert got[table]["records"] == n
        for q, column in ((0.5, "p50_s"), (0.95, "p95_s"), (0.99, "p99_s")):
            estimate = got[table][column]
            low = sum(1 for v in values if v < estimate)
            high = sum(1 for v in values if v <= estimate)
            # Some rank of the estimate lies within 0.01 n of q n.
            assert low - 0.01 * n <= q * n <= high + 0.01 * n, (table, q)


def test_buyers_per_product_is_within_five_percent(spark, data_dir):
    got = {r["product_id"]: r["buyers"]
           for r in log_audit.buyers_per_product_approx(spark, data_dir).collect()}
    con = duckdb.connect()
    exact = dict(con.execute(f"""
        WITH log AS (SELECT DISTINCT seq, op, after FROM read_parquet('{data_dir}/change_log.parquet')
                     WHERE source_table = 'shop.orders' AND op IN ('c', 'u') AND json_valid(after)),
        j AS (SELECT TRY_CAST(after AS JSON) AS j FROM log),
        rows AS (SELECT CAST(j->>'$.product_id' AS BIGINT) AS product_id,
                        CAST(j->>'$.purchaser' AS BIGINT) AS purchaser FROM j
                 WHERE json_type(j, '$.quantity') IN ('UBIGINT', 'BIGINT')
                 UNION ALL SELECT product_id, purchaser
                 FROM read_parquet('{data_dir}/shop_orders.parquet'))
        SELECT product_id, count(DISTINCT purchaser) FROM rows
        WHERE product_id IS NOT NULL GROUP BY product_id""").fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[p] - exact[p]) / exact[p] for p in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_cdc_snapshot_round_trips_every_row(spark, data_root):
    small = f"{data_root}/sf0.001"
    out = records.cdc_snapshot(spark, small).collect()
    con = duckdb.connect()
    products = con.execute(f"SELECT id, name, description, CAST(CAST(weight AS VARCHAR) AS DOUBLE), "
                           f"price FROM read_parquet('{small}/shop_products.parquet')").fetchall()
    orders = con.execute(f"SELECT order_number, CAST(order_date - DATE '1970-01-01' AS INTEGER), "
                         f"purchaser, quantity, product_id, total_price "
                         f"FROM read_parquet('{small}/shop_orders.parquet')").fetchall()
    customers = con.execute(f"SELECT * FROM read_parquet('{small}/shop_customers.parquet')").fetchall()
    assert {r["op"] for r in out} == {"r"} and {r["seq"] for r in out} == {0}
    by_table: dict[str, list] = {}
    for r in out:
        after = json.loads(r["after"])
        key = json.loads(r["key"])
        by_table.setdefault(r["source_table"], []).append((key, after))
    assert sorted(tuple(a.values()) for _, a in by_table["shop.products"]) == sorted(products)
    assert sorted(tuple(a.values()) for _, a in by_table["shop.orders"]) == sorted(orders)
    assert sorted(tuple(a.values()) for _, a in by_table["shop.customers"]) == sorted(customers)
    assert all(k == {"order_number": a["order_number"]} for k, a in by_table["shop.orders"])
    assert all(set(a) == {"id", "name", "description", "weight", "price"}
               for _, a in by_table["shop.products"])


def test_customer_bulk_load_matches_sequential_loading(spark, data_dir):
    from rowtide.jobs import imports
    got = {r["line_no"]: tuple(r) for r in imports.customer_bulk_load(spark, data_dir).collect()}
    con = duckdb.connect()
    lines = con.execute(f"SELECT DISTINCT line_no, id, first_name, last_name, email "
                        f"FROM read_parquet('{data_dir}/customer_import.parquet') ORDER BY line_no").fetchall()
    existing = con.execute(f"SELECT id, email FROM read_parquet('{data_dir}/shop_customers.parquet')").fetchall()
    ids, emails = {r[0] for r in existing}, {r[1] for r in existing}
    accepted = []
    for line in lines:
        _, ident, first, last, email = line
        texts = (first, last, email)
        if any(t is None or len(t) > 255 for t in texts):
            continue
        if (ident is not None and ident in ids) or email in emails:
            continue
        accepted.append(list(line))
        if ident is not None:
            ids.add(ident)
        emails.add(email)
    assert set(got) == {a[0] for a in accepted}
    top = max([r[0] for r in existing] + [line[1] for line in lines if line[1] is not None])
    new_ids = sorted(got[a[0]][1] for a in accepted if a[1] is None)
    assert len(set(new_ids)) == len(new_ids) and all(i > top for i in new_ids)
    for a in accepted:
        row = got[a[0]]
        assert row[2:] == tuple(a[2:]) and (a[1] is None or row[1] == a[1])
