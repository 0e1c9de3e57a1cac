"""Recovery, drift and import rejects on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from row_values import rows
from rowtide import schemas
from rowtide.jobs.drift import drift_report
from rowtide.jobs.imports import bulk_load_plan, load_rejects
from rowtide.jobs.recovery import last_records, order_problems
from rowtide.plans import orders
from shop_fixture import capture

T0 = dt.datetime(2023, 11, 1)


def test_last_record_decides_whether_a_row_exists(spark):
    last = last_records(capture(spark), schemas.ORDERS)
    assert rows(last, "_id", "op", "decodes") == [
        (1, "u", True), (2, "d", False), (3, "c", True), (4, "c", True), (5, "c", False)]
    earlier = last_records(capture(spark), schemas.PRODUCTS, up_to=9)
    assert rows(earlier.select("_id", "row.name", "row.description")) == [
        (1, "alpha2", None), (2, "beta", None)]


def test_order_problems(spark):
    cap = capture(spark)
    found = order_problems(orders.enriched_orders(cap), last_records(cap, schemas.ORDERS))
    assert rows(found) == [(2, "deleted"), (3, "unknown_customer"), (5, "missing")]


def test_drift_report_names_new_fields_and_types(spark):
    texts = ['{"id":1,"name":"a","price":5}', '{"id":"x","color":null,"size":2.0}',
             '{"id":12345678901234567890,"weight":2,"color":[1]}', '{"id":1} rest', "[1]", None,
             '{"id":1,"name":"b","price":7}']
    log = spark.createDataFrame(
        [(n + 1, "shop.products", "c", '{"id":1}', text, T0, T0) for n, text in enumerate(texts)]
        + [(1, "shop.products", "c", '{"id":1}', texts[0], T0, T0)], schemas.CHANGE_RECORD)
    assert rows(drift_report(log).drop("source_table")) == sorted([
        ("color", "array", 1, 3, 3, "new_field"), ("color", "null", 1, 2, 2, None),
        ("id", "integer", 3, 1, 7, None), ("id", "string", 1, 2, 2, "new_type"),
        ("name", "string", 2, 1, 7, None), ("price", "integer", 2, 1, 7, None),
        ("size", "decimal", 1, 2, 2, "new_field"), ("weight", "integer", 1, 3, 3, None)], key=str)


def test_import_rejects_name_every_broken_rule(spark):
    existing = spark.createDataFrame([(1, "Ada", "Lee", "ada@example.com")], schemas.SNAPSHOT_CUSTOMERS)
    staged = spark.createDataFrame([
        (1, 1, None, "x" * 256, "ada@example.com", T0),
        (2, 2, "A", "B", "new@example.com", T0),
        (3, None, "A", "B", "new@example.com", T0),
        (4, 2, "A", "B", "c@example.com", T0),
        (5, 3, "A", "B", "c@example.com", T0)], schemas.CUSTOMER_IMPORT)
    loaded, _ = bulk_load_plan(staged, existing)
    assert rows(loaded.select("line_no")) == [(2,), (5,)]
    assert rows(load_rejects(staged, existing, loaded).drop("value")) == [
        (1, "email", "duplicate"), (1, "first_name", "null"), (1, "id", "duplicate"),
        (1, "last_name", "too_long"), (3, "email", "duplicate"), (4, "id", "duplicate")]
