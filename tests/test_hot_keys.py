"""Rows of hot keys are dealt to parts by the key's weight, and joins stay complete."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from row_values import rows
from rowtide.operators.hot_keys import HotKeys
from rowtide.operators.quality import check_foreign_key


def _orders(spark, size):
    return spark.range(size).select(
        F.when(F.col("id") < 0.6 * size, 1).when(F.col("id") < 0.9 * size, 2)
        .otherwise(F.col("id")).alias("key"), F.col("id").alias("n"))


@pytest.mark.parametrize(("size", "parts"), [(100, []), (1000, [(1, 3), (2, 2)]), (2000, [(1, 6), (2, 3)])])
def test_parts_grow_with_the_data(spark, size, parts):
    orders = _orders(spark, size)
    hot = HotKeys.find(orders, "key", part_rows=200)
    assert rows(hot.table) == parts
    dealt = hot.deal(orders, "key", F.col("n"))
    assert dealt.groupBy("key", "part").count().agg(F.max("count")).first()[0] < 280
    others = hot.copy(orders.select("key").distinct(), "key")
    assert others.count() == orders.select("key").distinct().count() + sum(n - 1 for _, n in parts)
    assert dealt.join(others, ["key", "part"]).count() == size


def test_orphans_are_found_among_rows_without_and_with_a_key(spark):
    child = spark.createDataFrame([(1, 7), (2, 7), (2, 7), (3, None), (4, 8)], "n long, parent long")
    parents = spark.createDataFrame([(8,), (8,), (None,)], "parent long")
    assert rows(check_foreign_key(child, parents, "parent")) == [(1, 7), (2, 7), (2, 7)]
    assert check_foreign_key(child.limit(0), parents, "parent").count() == 0
