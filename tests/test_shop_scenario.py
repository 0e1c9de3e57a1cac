"""Golden rows for the hand-written shop history in `shop_fixture`."""

from __future__ import annotations

import datetime as dt

import pytest

from row_values import rows
from rowtide.plans import current, orders, rejects, sales
from shop_fixture import capture

DATE = dt.date(2023, 10, 28)


@pytest.fixture(params=["one bucket", "split", "decoded once"])
def cap(spark, request):
    # "split" cuts the log into one-position buckets, so every row needs what earlier
    # buckets carry over.
    if request.param == "decoded once":
        return capture(spark).decode_once()
    return capture(spark, bucket_rows=1) if request.param == "split" else capture(spark)


def test_product_latest_keeps_values_a_null_would_erase(cap):
    assert rows(current.product_latest(cap)) == [
        (1, "alpha3", "first", 1.5, 12), (2, "beta", None, None, 7)]


def test_product_mirror_takes_the_whole_last_record(cap):
    assert rows(current.mirror_table(cap, current.schemas.PRODUCTS)) == [
        (1, "alpha3", None, 1.5, 12), (2, "beta", None, None, 7)]


def test_enriched_orders_freeze_dimensions_as_of_the_last_record(cap):
    assert rows(orders.enriched_orders(cap)) == [
        (1, 1, "alpha2", 3, DATE, 1, "ada@example.com", 36),
        (2, None, None, 1, DATE, 1, "ada@example.com", 7),
        (3, 2, "beta", 4, DATE, None, None, 28),
        (4, 2, "beta", 1, DATE, 1, "kim@example.com", 7),
    ]


def test_enriched_sales_counts_updates_again_and_uses_current_names(cap):
    assert rows(sales.enriched_sales(cap)) == [(1, "alpha3", 5, 56), (2, "beta", 5, 35)]


def test_enriched_customer_spent(cap):
    assert rows(sales.enriched_customer_spent(cap)) == [(1, "Ada", "Kim", 70)]


def test_sales_changelog_emits_one_row_per_change(cap):
    assert rows(sales.enriched_sales_changelog(cap)) == [
        (3, 1, "alpha", 2, 20), (6, 1, "alpha2", 2, 20), (7, 1, "alpha2", 5, 56),
        (8, 2, "beta", 4, 28), (11, 2, "beta", 5, 35), (13, 1, "alpha3", 5, 56)]


def test_rejects_name_stage_and_reason(cap):
    assert rows(rejects.rejects_log(cap), "seq", "stage", "reason") == [
        (4, "product_sales", "null_group_key"), (8, "customer_spent", "null_group_key"),
        (14, "decode", "malformed_json")]


def test_product_versions_have_validity_ranges(cap):
    assert rows(current.product_versions(cap)) == [
        (1, 0, 6, "alpha", "first", 1.5, 10), (1, 6, 13, "alpha2", "first", 1.5, 12),
        (1, 13, None, "alpha3", "first", 1.5, 12), (2, 5, None, "beta", None, None, 7)]


def test_sales_once_and_overcount(cap):
    assert rows(sales.product_sales_once(cap)) == [
        (1, "alpha3", 1, 3, 36), (2, "beta", 3, 6, 42)]
    assert rows(sales.sales_overcount_audit(cap)) == [(1, 56, 36, 20), (2, 35, 42, -7)]


def test_leaderboards_number_every_row(cap):
    board = sales.sales_leaderboard(sales.enriched_sales(cap))
    assert rows(board) == [(1, 1, "alpha3", 5, 56), (2, 2, "beta", 5, 35)]
