"""Most similar items against a plain comparison of all pairs, and jobs on a made-up history."""

from __future__ import annotations

import random

import pytest

from rowtide import schemas
from rowtide.jobs.gaps import lost_changes
from rowtide.jobs.privacy import deleted_customers, erase_from_log, erase_from_snapshot
from rowtide.jobs.retries import retry_rejects
from shop_fixture import capture


def plain_most_similar(rows, k):
    members = {}
    for item, member in rows:
        if item is not None and member is not None:
            members.setdefault(item, set()).add(member)
    out = []
    for a, x in members.items():
        found = sorted((-len(x & y) / len(x | y), b, len(x & y)) for b, y in members.items()
                       if b != a and x & y)
        out += [(a, i, b, n, -s) for i, (s, b, n) in enumerate(found[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("bucket_rows", [2, 1000])
def test_records_that_cannot_follow_reveal_lost_changes(spark, bucket_rows):
    rows = lost_changes(capture(spark, bucket_rows)).collect()
    # Order 2 is deleted at 12 as it should be; nothing else misses its insert or delete.
    assert rows == []
    history = capture(spark, bucket_rows)
    cut = history.change_log.where("seq not in (3, 5)")
    lost = lost_changes(type(history)(cut, history.snapshots, bucket_rows))
    assert sorted((r.seq, r.id, r.op, r.lost, r.previous_seq) for r in lost.collect()) \
        == [(7, 1, "u", "c", None), (10, 2, "d", "c", None)]


def test_erasing_deleted_customers_twice_changes_nothing_more(spark):
    ts = "timestamp'2024-01-01'"
    # Made-up customer records: 1 is deleted, 2 comes back after a delete.
    log = spark.sql(f"""SELECT seq, 'shop.customers' AS source_table, op, key, after,
        {ts} AS source_ts, {ts} AS captured_at FROM VALUES
        (1L, 'u', '{{"id":1}}', '{{"id":1,"email":"a@exa'), (2L, 'd', '{{"id":1}}', 'x'),
        (3L, 'd', '{{"id":2}}', NULL), (4L, 'c', '{{"id":2}}', '{{"id":2,"email":"b@example.com"}}'),
        (4L, 'c', '{{"id":2}}', '{{"id":2,"email":"b@example.com"}}') AS t(seq, op, key, after)""")
    once = erase_from_log(log, deleted_customers(log))
    rows = sorted(once.collect())
    assert [r.after for r in rows] == [
        '{"id":1,"first_name":null,"last_name":null,"email":null}', None, None,
        '{"id":2,"email":"b@example.com"}']
    assert sorted(erase_from_log(once, deleted_customers(once)).collect()) == rows
    people = spark.createDataFrame([(1, "Ann", "Oak", "a@example.com"), (2, "Ben", "Elm", "b@example.com")],
                                   schemas.SNAPSHOT_CUSTOMERS)
    assert sorted(map(tuple, erase_from_snapshot(people, deleted_customers(log)).collect())) == [
        (1, None, None, None), (2, "Ben", "Elm", "b@example.com")]


def test_retried_orders_complete_the_totals(spark, scratch):
    history = capture(spark)
    for _ in range(2):  # a second run counts nothing twice
        rows = retry_rejects(history, scratch)
        assert sorted((r.seq, r.stage, r.missing_id, r.found_seq) for r in rows.collect()) == [
            (4, "product_sales", 2, 5), (8, "customer_spent", 2, None)]
        sales = {r.id: r.total_sales for r in spark.read.parquet(f"{scratch}/product_sales").collect()}
        assert sales == {1: 56, 2: 42}
        assert [r.seq for r in spark.read.parquet(f"{scratch}/rejects").collect()] == [8]
