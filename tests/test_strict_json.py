"""Text that only looks like a record of the declared type does not decode."""

import pytest
from pyspark.sql import functions as F

from rowtide.functions.json_codec import decode_json, with_decoded

SCHEMA = "id bigint, name string, weight double"


@pytest.mark.parametrize(("text", "decodes"), [
    ('{"id":1,"name":"a","weight":2.5}', True),
    ('{"id":1,"name":null,"weight":3,"sku":"x"}', True),
    ('{"id":1}', True),
    ('{"id":1,"name":5}', False),
    ('{"id":1,"name":{"a":1}}', False),
    ('{"id":1} garbage', False),
    ("{'id':1}", False),
    ('{"id":1,"weight":"NaN"}', False),
    ('{"id":"3 pcs"}', False),
    ('{"id":1', False),
    ("[1]", False),
    (None, False),
])
def test_only_strict_records_decode(spark, text, decodes):
    rows = spark.createDataFrame([(text,)], "after string")
    schema = spark.createDataFrame([], SCHEMA).schema
    assert rows.select(decode_json(F.col("after"), schema)[1].alias("ok")).first().ok is decodes


def test_text_is_parsed_once_however_many_fields_it_has(spark):
    rows = spark.createDataFrame([(n, text) for n, text in enumerate(
        ['{"id":1,"name":"a","weight":2.5}', '{"id":1,"name":5}', None])], "n int, after string")
    schema = spark.createDataFrame([], SCHEMA).schema
    decoded = with_decoded(rows, "after", schema, "row", "ok")
    assert decoded.columns == ["n", "after", "row", "ok"]
    good = decoded.where("ok").select("n", "ok", "row.id", "row.name", "row.weight")
    assert [tuple(r) for r in good.collect()] == [(0, True, 1, "a", 2.5)]

    stored = spark.range(3).select(F.col("id").cast("string").alias("after"))
    plan = with_decoded(stored, "after", schema, "row", "ok").where("ok").select("ok", "row.id")
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("parseJson(") == 1
