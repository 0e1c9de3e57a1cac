"""The running scan and the as-of lookup against brute-force computations.

Inputs are generated: a hot key holding about a third of the rows, rows at the
snapshot position (seq 0), NULL values and keys without dimension records.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from row_values import rows
from rowtide.operators.asof import asof_lookup
from rowtide.operators.scan import Agg, ScanLayout, running_scan
from rowtide.operators.versions import version_ranges

LAYOUTS = [ScanLayout(), ScanLayout((1, 7, 11, 30), start_parts=4), ScanLayout(tuple(range(100)))]


def _rows(seed=3, n=400):
    # Rows tied at seq 0 are unordered among themselves, so at most one of them per
    # key carries a value; the running results then do not depend on their order.
    rnd = random.Random(seed)
    out, seq, valued_at_start = [], 0, set()
    for i in range(n):
        key = 1 if rnd.random() < 0.34 else rnd.randint(2, 12)
        value = None if rnd.random() < 0.3 else rnd.randint(-50, 50)
        if rnd.random() < 0.1:
            position = 0
            if key in valued_at_start:
                value = None
            elif value is not None:
                valued_at_start.add(key)
        else:
            seq += rnd.randint(1, 3)
            position = seq
        out.append((key, position, i, value))
    return out


def _brute_scan(data):
    result = {}
    by_key = {}
    for key, pos, rid, value in data:
        by_key.setdefault(key, []).append((pos, rid, value))
    for key, items in by_key.items():
        items.sort(key=lambda t: (t[0], t[1]))
        total, last, seen = None, None, []
        for pos, rid, value in items:
            if value is not None:
                total = (total or 0) + value
                last = value
            seen.append(pos)
            result[rid] = (total, last)
    return result


@pytest.mark.parametrize("layout", LAYOUTS)
def test_running_scan_matches_brute_force(spark, layout):
    data = _rows()
    df = spark.createDataFrame(data, "k long, seq long, rid long, v long")
    out = running_scan(df, ["k"], ["seq", "rid"], [Agg("s", "sum", "v"), Agg("l", "last", "v")],
                       spread="rid", layout=layout)
    got = {r["rid"]: (r["s"], r["l"]) for r in out.collect()}
    # Results of rows at seq 0 depend on the order of ties; compare the rows after it.
    want = _brute_scan(data)
    after_start = {rid for k, pos, rid, v in data if pos > 0}
    assert {r: got[r] for r in after_start} == {r: want[r] for r in after_start}


def _brute_asof(facts, dims):
    out = []
    for fid, key, pos in facts:
        state, known = {}, False
        for dkey, dpos, name, price in sorted(dims, key=lambda d: d[1]):
            if dkey == key and dpos <= pos:
                known = True
                if name is not None:
                    state["name"] = name
                if price is not None:
                    state["price"] = price
        out.append((fid, key, pos, key if known else None, state.get("name"), state.get("price")))
    return sorted(out, key=lambda t: t[0])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_asof_lookup_matches_brute_force(spark, layout):
    rnd = random.Random(11)
    dims, seq = [], 0
    for key in range(1, 6):
        dims.append((key, 0, f"p{key}", key * 10))
    for _ in range(40):
        seq += rnd.randint(1, 4)
        dims.append((rnd.choice([1, 1, 1, 2, 3, 6]), seq,
                     None if rnd.random() < 0.4 else f"n{seq}",
                     None if rnd.random() < 0.4 else seq))
    facts = []
    for fid in range(300):
        pos = 0 if rnd.random() < 0.2 else rnd.randint(1, seq + 5)
        facts.append((fid, rnd.choice([1, 1, 1, 2, 3, 6, 7, None]), pos))
    fdf = spark.createDataFrame(facts, "fid long, pid long, seq long")
    ddf = spark.createDataFrame(dims, "id long, seq long, name string, price int")
    out = asof_lookup(fdf, ddf, fact_key="pid", dim_key="id",
                      columns={"product_id": "id", "name": "name", "price": "price"}, spread="fid",
                      layout=layout)
    got = rows(out, "fid", "pid", "seq", "product_id", "name", "price")
    assert got == _brute_asof(facts, dims)


def test_version_ranges(spark):
    df = spark.createDataFrame([(1, 0, "a", None), (1, 5, None, 3), (1, 9, "c", None),
                                (2, 4, None, None)], "id long, seq long, name string, p int")
    for layout in LAYOUTS:
        out = version_ranges(df, "id", ["name", "p"], layout=layout)
        assert rows(out) == [(1, 0, 5, "a", None), (1, 5, 9, "a", 3), (1, 9, None, "c", 3),
                             (2, 4, None, None, None)]


def test_hot_key_is_spread_over_buckets(spark):
    data = [(1, s, s, 1) for s in range(1, 2001)] + [(2, s, 5000 + s, 1) for s in range(1, 50)]
    df = spark.createDataFrame(data, "k long, seq long, rid long, v long")
    out = running_scan(df, ["k"], ["seq"], [Agg("s", "sum", "v")], layout=ScanLayout((100, 200)))
    assert out.where(F.col("k") == 1).agg(F.max("s")).first()[0] == 2000
    assert rows(out.where(F.col("seq") == 1500), "k", "s") == [(1, 1500)]


def test_buckets_are_even_where_positions_are_not(spark):
    """Sparse positions, then a burst that holds nine tenths of the records."""
    log = spark.range(1000).select(F.when(F.col("id") < 100, F.col("id") * 10 ** 12)
                                   .otherwise(10 ** 15 + F.col("id")).alias("seq"))
    layout = ScanLayout.plan(log, 250, bucket_rows=100)
    sizes = [r["count"] for r in log.groupBy(layout.bucket(F.col("seq"))).count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 102 and layout.start_parts == 3
    assert ScanLayout.plan(log.limit(0), 0) == ScanLayout()
