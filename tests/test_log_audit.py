"""Overtaken records are counted rightly and without pairing the records of a row."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rowtide.jobs.log_audit import out_of_order


def test_overtakers_against_brute_force(spark):
    rng = random.Random(5)
    made = [(seq, "t", rng.choice(["a", "b", None]), rng.choice([None, *range(30)])) for seq in range(300)]
    log = spark.createDataFrame(made, "seq long, source_table string, key string, at int") \
        .withColumn("captured_at", F.timestamp_seconds("at")).drop("at")
    want = {}
    for seq, _, key, at in made:
        n = sum(key is not None and k == key and s > seq and None not in (at, a) and a < at
                for s, _, k, a in made)
        if n:
            want[seq] = n
    assert {r["seq"]: r["overtaken_by"] for r in out_of_order(log).collect()} == want


def test_one_row_with_very_many_changes(spark):
    n = 100_000
    log = spark.range(n).select(F.col("id").alias("seq"), F.lit("t").alias("source_table"),
                                F.lit("k").alias("key"), F.timestamp_seconds(n - F.col("id"))
                                .alias("captured_at"))
    found = out_of_order(log).agg(F.sum("overtaken_by").alias("n"), F.count("*").alias("rows")).first()
    assert (found["n"], found["rows"]) == (n * (n - 1) // 2, n - 1)
