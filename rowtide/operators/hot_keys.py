"""Join rows of hot keys in several tasks, as many as a key's weight asks for.

A shuffle join sends all rows of a key to one task. So a frequency sketch first finds the heavy
keys and about how many rows each has. Their rows are dealt to `part`s of `part_rows` rows, and
the other side gets a copy for each part. All other keys stay whole and are copied once.

The sketch is one small aggregate for each task, so finding the keys takes no shuffle of rows.
Its errors change how evenly rows are dealt, never a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_ROWS = 1_000_000
MOST_KEYS = 10_000  # heavy keys at most; lighter ones have less than that share of the rows
TRACKED = 100_000   # keys that a sketch keeps
UNKEYED_PARTS = 64  # rows without a key match nothing, so they needn't be together


class HotKeys:
    """Heavy keys and the number of parts of each; at most MOST_KEYS rows."""

    def __init__(self, table: DataFrame):
        self.table = table.select("key", "parts")

    @classmethod
    def find(cls, rows: DataFrame, key: str, part_rows: int = PART_ROWS) -> HotKeys:
        """The keys that have more than `part_rows` rows."""
        heavy = rows.where(F.col(key).isNotNull()).agg(
            F.expr(f"approx_top_k(`{key}`, {MOST_KEYS}, {TRACKED})").alias("top"))
        return cls(heavy.select(F.inline("top").alias("key", "n")).where(F.col("n") > part_rows)
                   .select("key", F.ceil(F.col("n") / part_rows).cast("int").alias("parts")))

    def _beside(self, rows: DataFrame, key: str) -> DataFrame:
        heavy = F.broadcast(self.table.select(F.col("key").alias("_hot_key"), F.col("parts").alias("_parts")))
        return rows.join(heavy, F.col(key) == F.col("_hot_key"), "left").drop("_hot_key")

    def deal(self, rows: DataFrame, key: str, by: Column) -> DataFrame:
        """Rows with the `part` of their key that they belong to, chosen by a hash of `by`."""
        parts = F.when(F.col(key).isNull(), UNKEYED_PARTS).otherwise(F.coalesce("_parts", F.lit(1)))
        return self._beside(rows, key).withColumn(
            "part", F.pmod(F.xxhash64(by), parts).cast("int")).drop("_parts")

    def copy(self, rows: DataFrame, key: str) -> DataFrame:
        """Rows of the other side, once for every part of their key."""
        return self._beside(rows, key).withColumn("part", F.explode(F.sequence(
            F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))).drop("_parts")
