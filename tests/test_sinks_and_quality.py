"""Upsert sink, append log, Avro round trip, row numbering and constraint checks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from row_values import rows
from rowtide.operators.quality import (assign_keys, check_columns, check_unique,
                                       greedy_unique_accept)
from rowtide.sinks.logs import append_batch, avro_reencode, read_log
from rowtide.sinks.tables import newest_rows, save_table


def test_saving_replaces_whole_rows_and_repeats_are_no_ops(spark, scratch):
    columns = "id long, name string, price int"
    first = spark.createDataFrame([(1, "a", 10), (2, "b", None), (3, "c", 30)], columns)
    assert rows(save_table(first, f"{scratch}/t", "id")) == rows(first)
    change = spark.createDataFrame([(2, None, 22), (4, "d", 40)], columns)
    for _ in range(2):
        table = save_table(change, f"{scratch}/t", "id")
        assert rows(table) == [(1, "a", 10), (2, None, 22), (3, "c", 30), (4, "d", 40)]
    assert all(f.nullable for f in table.schema.fields if f.name != "id")


def test_newest_rows_of_a_change_log(spark):
    log = spark.createDataFrame([(1, "x", 0), (1, None, 2), (2, "y", 1)], "id long, name string, batch int")
    assert rows(newest_rows(log, "id")) == [(1, None), (2, "y")]


def test_append_log_replaces_only_a_retried_batch(spark, scratch):
    path = f"{scratch}/log"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    append_batch(df, path, 0, key="k")
    append_batch(df.limit(1), path, 1, key="k")
    append_batch(df.limit(1), path, 1, key="k")
    assert rows(read_log(spark, path), "batch", "k") == [(0, 1), (0, 2), (1, 1)]


def test_avro_round_trip_keeps_types_and_nulls(spark, scratch):
    df = spark.createDataFrame([(1, None, 3)], "seq long, order_date date, quantity int") \
        .withColumn("order_date", F.to_date(F.lit("2023-10-28")))
    df = df.unionByName(spark.createDataFrame([(2, None, None)], "seq long, order_date date, quantity int"))
    back = avro_reencode(df, f"{scratch}/avro")
    assert back.schema.simpleString() == df.schema.simpleString()
    assert rows(back) == rows(df)


def test_check_columns_counts_characters(spark):
    # Made-up staged lines: a NULL name, a 256-character name of multi-byte letters,
    # and an empty string, which is allowed.
    long_name = "é" * 256
    df = spark.createDataFrame([(1, None, "x"), (2, long_name, "y"), (3, "", "z"), (4, "é" * 255, "w")],
                               "line long, a string, b string")
    assert rows(check_columns(df, "line", ["a", "b"], 255)) == [(1, "a", "null"), (2, "a", "too_long")]


def test_check_unique_needs_a_flagged_row(spark):
    df = spark.createDataFrame([(1, "a", True), (1, "b", False), (2, "c", False), (2, "d", False),
                                (None, "a", False)], "id long, email string, staged boolean")
    assert rows(check_unique(df, ["id", "email"], "staged")) == [("email", "a", 2), ("id", "1", 2)]


def test_assign_keys_are_consecutive_in_order(spark):
    df = spark.createDataFrame([(3, None), (1, None), (2, 50), (4, None)], "line long, id long")
    floor = spark.createDataFrame([(100,)], "m long")
    assert rows(assign_keys(df, "id", "line", floor)) == [(1, 101), (2, 50), (3, 102), (4, 103)]


def _greedy(lines):
    taken = {"id": set(), "email": set()}
    out = {}
    for line, ident, email in sorted(lines):
        if (ident is not None and ident in taken["id"]) or email in taken["email"]:
            out[line] = False
            continue
        out[line] = True
        if ident is not None:
            taken["id"].add(ident)
        taken["email"].add(email)
    return out


def test_greedy_unique_accept_matches_sequential_loading(spark):
    rnd = random.Random(9)
    lines = [(n, rnd.choice([None, None, 1, 2, 3, 4]), rnd.choice(["a", "b", "c", "d", "e", "f"]))
             for n in range(1, 120)]
    df = spark.createDataFrame(lines, "line long, id long, email string")
    got = {r["line"]: r["accepted"] for r in greedy_unique_accept(df, "line", ["id", "email"]).collect()}
    assert got == _greedy(lines)
