"""Column functions: strict JSON decoding, JSON encoding, epoch days, float widening."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide import schemas
from rowtide.functions.dates import date_to_days, days_to_date
from rowtide.functions.floats import widen_float
from rowtide.functions.json_codec import decode_json, encode_json


def _decode(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "after string")
    parsed, ok = decode_json(F.col("after"), schemas.WIRE_PRODUCT)
    return [(r["ok"], r["v"]) for r in df.select(parsed.alias("v"), ok.alias("ok")).collect()]


def test_decode_accepts_declared_types_and_ignores_extra_fields(spark):
    (ok, v), = _decode(spark, ['{"id":1,"name":"a","weight":2.56,"price":3,"sku":"X-1"}'])
    assert ok and (v["id"], v["name"], v["weight"], v["price"]) == (1, "a", 2.56, 3)


def test_decode_rejects_mistyped_truncated_and_non_objects(spark):
    # Made-up malformed payloads: quoted quantity, fraction in an integer, truncation,
    # a JSON array, a bare string and a missing value.
    texts = ['{"id":1,"price":"3 pcs"}', '{"id":1,"price":3.5}', '{"id":1,"na',
             '[{"id":1}]', '"text"', None]
    assert [ok for ok, _ in _decode(spark, texts)] == [False] * len(texts)


def test_decode_reads_missing_and_null_fields_as_null(spark):
    (ok, v), = _decode(spark, ['{"id":7,"description":null}'])
    assert ok and v["id"] == 7 and v["name"] is None and v["description"] is None


def test_decode_keeps_text_exactly(spark):
    text = "  Zoë ®™ 漢字\t"
    (ok, v), = _decode(spark, [json.dumps({"id": 1, "name": text})])
    assert ok and v["name"] == text


def test_encode_json_writes_nulls(spark):
    df = spark.createDataFrame([(1, None)], "id long, name string")
    text = df.select(encode_json("id", "name").alias("j")).first()["j"]
    assert json.loads(text) == {"id": 1, "name": None}


def test_epoch_days_round_trip(spark):
    days = [-1, 0, 19658, 2932896]
    df = spark.createDataFrame([(d,) for d in days], "d int")
    back = df.select(days_to_date("d").alias("date")).select(
        "date", date_to_days("date").alias("d")).collect()
    assert [r["d"] for r in back] == days
    assert back[2]["date"] == dt.date(2023, 10, 28)


def test_widen_float_gives_the_shortest_decimal(spark):
    rng = np.random.default_rng(7)
    values = [2.56, 17.19, 0.1, 1e-7, 3.4028235e38, 123456.79, 0.0, -5.25]
    values += [float(x) for x in rng.uniform(0, 100, 300).round(2)]
    values += [float(np.float32(x)) for x in rng.normal(0, 1e4, 200)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)],
                               T.StructType([T.StructField("w", T.FloatType())]))
    got = [r["x"] for r in df.select(widen_float("w").alias("x")).collect()]
    # numpy prints a float32 as its shortest round-tripping decimal.
    want = [float(str(np.float32(v))) for v in values] + [None]
    assert got == want
