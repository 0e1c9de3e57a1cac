"""Current state per key from a sequence of row states.

Two notions of "latest" exist in the pipeline:

* `latest_by_key`: each column holds its own last non-NULL value, so setting a value
  to NULL keeps the earlier one (how a continuous table keeps latest values).
* `last_record_by_key`: the whole row of the key's last record, NULLs included (how an
  upserting sink replaces rows).

Both are single aggregations with a map-side partial step, so a hot key is combined
inside every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(records: DataFrame, key: str, columns: list[str], order: list[str]) -> DataFrame:
    """One row per non-NULL key; each column its last non-NULL value in `order`."""
    position = F.struct(*[F.col(c) for c in order])
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), position)).alias(c) for c in columns]
    return records.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def last_record_by_key(records: DataFrame, key: str, columns: list[str],
                       order: list[str]) -> DataFrame:
    """One row per non-NULL key holding the values of its last record in `order`."""
    position = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in columns])
    return (records.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(row, position).alias("_row"))
            .select(key, *[F.col("_row").getField(c).alias(c) for c in columns]))


def first_position_by_key(records: DataFrame, key: str, order: str = "seq",
                          out: str = "first_seq") -> DataFrame:
    """The earliest position of each non-NULL key."""
    return records.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias(out))
