"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.common import stored


class Unions:
    """Disjoint sets of hashable items; the smallest item stands for its set."""

    def __init__(self) -> None:
        self.above: dict = {}

    def find(self, item):
        """The smallest item known to be in the same set."""
        root = item
        while (up := self.above.get(root, root)) != root:
            root = up
        while item != root:
            self.above[item], item = root, self.above.get(item, item)
        return root

    def join(self, a, b) -> bool:
        """Put two items' sets together; false if they were one."""
        a, b = self.find(a), self.find(b)
        if a == b:
            return False
        self.above[max(a, b)] = min(a, b)
        return True

    def stars(self) -> np.ndarray:
        """Rows (item, smallest item of its set) for all items but the smallest."""
        return np.array([(x, self.find(x)) for x in self.above], np.int64).reshape(-1, 2)


def join_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges (a, b) that connect the same nodes of a partition by a star for each set."""
    unions = Unions()
    for batch in batches:
        pairs = np.unique(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], 1), axis=0)
        for a, b in pairs.tolist():
            unions.join(a, b)
    stars = unions.stars()
    yield pa.record_batch([pa.array(stars[:, 0]), pa.array(stars[:, 1])], names=["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for nodes of the edges (a, b).

    Roots themselves have no row. Each round links every node's neighbours to the smallest
    of them, first the larger neighbours and then the smaller ones, until only stars are
    left. The number of rounds grows with the logarithm of the component's size.
    """
    edges = stored(edges.select("a", "b").where("a != b").mapInArrow(join_locally, "a bigint, b bigint"),
                   "component-edges")
    before = None
    while True:
        print_of = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if print_of == before or not print_of[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = print_of
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "m").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.unionByName(least.withColumnRenamed("m", "b")).distinct(),
                       "component-edges")
