"""Hard negatives for embedding training: rows of another label that score nearly as high.

Vectors are packed in blocks. Next to its vectors a block stores, for segments of two sizes,
each segment's mean and its deviation from it. The product of two means, plus or minus that of
the deviations, bounds what two segments add to a score. Bounds over few long segments come
first; pairs that may still count get bounds over shorter ones, and only what is left after
that is scored exactly.

Every anchor is compared with every block: first to find its positives, the best rows of its
own label, then for rows of other labels whose score lies in the range that a positive sets.
Each pair of an anchor block and a vector block gives at most a few rows for each anchor, and
these are merged by anchor. The anchors are a chosen set of rows, not all pairs of the table.

Defined results: rows with a null id, label or vector, or with a null or infinite component or
one that is no number, take no part. Components are whole numbers after scaling. A shorter
vector counts as if zeros followed. Rows that repeat an id count once. Ties go to the smaller id. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.common import read_table, stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80  # of a positive's score that a hard negative needs
BLOCK_ROWS = 4096
ANCHOR_ROWS = 1024
SEGMENTS = (4, 16)  # segments that the two levels of bounds cut a vector into
DENSE = 0.2  # share of pairs from which all pairs of a block are scored at once
BLOCK_SCHEMA = "width int, ids binary, labels binary, vectors binary, summaries array<binary>"
_EXACT = 1 << 53
_LOWEST = np.iinfo(np.int64).min


def summarise(vectors: np.ndarray, segments: int) -> np.ndarray:
    """For each vector and segment: its mean, and its deviation, scaled by the segment's length.

    For two vectors, products of the first halves of their rows plus or minus those of the second halves
    bound their score.
    """
    size = -(-vectors.shape[1] // segments)
    padded = np.pad(vectors.astype(np.float64), ((0, 0), (0, size * segments - vectors.shape[1])))
    parts = padded.reshape(len(vectors), segments, size)
    mean = parts.mean(2)
    deviation = np.sqrt(((parts - mean[:, :, None]) ** 2).sum(2))
    return np.concatenate([mean * np.sqrt(size), deviation], 1)


def pack_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Blocks of vectors from rows (id, label, vector), with their summaries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                part = batch.slice(start, block_rows)
                lists = part.column("vector")
                sizes = np.diff(lists.offsets.to_numpy())
                width = max(int(sizes.max()), 1)
                vectors = np.zeros((len(sizes), width), np.int64)
                vectors[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
                yield pa.record_batch(
                    [pa.array([width], pa.int32()),
                     *(pa.array([part.column(x).to_numpy().astype(np.int64).tobytes()])
                       for x in ("id", "label")), pa.array([vectors.tobytes()]),
                     pa.array([[summarise(vectors, n).tobytes() for n in SEGMENTS]],
                              pa.list_(pa.binary()))],
                    names=["width", "ids", "labels", "vectors", "summaries"])

    return rows.select("id", "label", "vector").mapInArrow(run, BLOCK_SCHEMA)


class Block:
    """The vectors of a block, with what bounds their scores."""

    def __init__(self, row: dict, prefix: str = ""):
        self.ids = np.frombuffer(row[f"{prefix}ids"], np.int64)
        self.labels = np.frombuffer(row[f"{prefix}labels"], np.int64)
        n, self.width = len(self.ids), row[f"{prefix}width"]
        self.vectors = np.frombuffer(row[f"{prefix}vectors"], np.int64).reshape(n, self.width)
        self.summaries = [np.frombuffer(x, np.float64).reshape(n, -1) for x in row[f"{prefix}summaries"]]
        self.largest = int(np.abs(self.vectors).max(initial=0))

    def widened(self, width: int) -> Block:
        """The block with zeros behind its vectors, so that they have `width` components."""
        if width > self.width:
            self.vectors = np.pad(self.vectors, ((0, 0), (0, width - self.width)))
            self.summaries, self.width = [summarise(self.vectors, n) for n in SEGMENTS], width
        return self


class Scores:
    """Scores between an anchor block and a vector block, worked out where they may count."""

    def __init__(self, anchors: Block, others: Block):
        width = max(anchors.width, others.width)
        self.anchors, self.others = anchors.widened(width), others.widened(width)
        exact = anchors.largest * others.largest * width < _EXACT
        self.kind = np.float64 if exact else np.int64

    def bounds(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible scores, rounded outwards."""
        a, b = self.anchors.summaries[level], self.others.summaries[level]
        half = a.shape[1] // 2
        middle, spread = a[:, :half] @ b[:, :half].T, a[:, half:] @ b[:, half:].T
        spread += 1 + np.abs(middle) * 1e-9 + spread * 1e-9
        return middle - spread, middle + spread

    def exact(self, wanted: np.ndarray) -> np.ndarray:
        """The scores of wanted pairs; all others are _LOWEST."""
        a, b = self.anchors.vectors.astype(self.kind), self.others.vectors.astype(self.kind)
        if wanted.mean() > DENSE:
            return np.where(wanted, (a @ b.T).astype(np.int64), _LOWEST)
        scores = np.full(wanted.shape, _LOWEST)
        rows, columns = np.nonzero(wanted)
        for start in range(0, len(rows), 1 << 16):
            r, c = rows[start:start + (1 << 16)], columns[start:start + (1 << 16)]
            scores[r, c] = np.einsum("ij,ij->i", a[r], b[c]).astype(np.int64)
        return scores

    def within(self, wanted: np.ndarray, least: np.ndarray, most: np.ndarray, keep: int) -> np.ndarray:
        """Scores of wanted pairs that lie from `least` to `most` (one value for each anchor).

        Pairs that surely aren't among an anchor's `keep` best in that range may be left out.
        """
        for level in range(len(SEGMENTS)):
            low, high = self.bounds(level)
            # So many scores that surely count are at least as high as this.
            sure = np.where(wanted & (high <= most[:, None]), low, -np.inf)
            if sure.shape[1] > keep:
                floor = -np.partition(-sure, keep - 1, axis=1)[:, keep - 1]
                least = np.maximum(least, floor)
            wanted = wanted & (high >= least[:, None]) & (low <= most[:, None])
            if not wanted.any():
                break
        scores = self.exact(wanted)
        return np.where((scores >= least[:, None]) & (scores <= most[:, None]), scores, _LOWEST)


def best_of_row(scores: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Columns of the `keep` best scores, ties by smaller id; none for _LOWEST."""
    found = np.flatnonzero(scores > _LOWEST)
    if len(found) > keep:
        floor = -np.partition(-scores[found], keep - 1)[keep - 1]
        found = found[scores[found] >= floor]
    found = found[np.lexsort((ids[found], -scores[found]))]
    return found[:keep]


def pairs_of_blocks(anchors: DataFrame, vectors: DataFrame) -> DataFrame:
    """Each vector block beside each anchor block, whose columns begin with `a_`."""
    n = anchors.count()
    anchors = anchors.select(*[F.col(x).alias(f"a_{x}" if x != "block" else x) for x in anchors.columns])
    return (vectors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).join(anchors, "block")
            if n else vectors.join(anchors, F.lit(False)))


def find_positives(keep: int):
    """A function that gives each anchor's best rows of its own label in a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                anchors, others = Block(row, "a_"), Block(row)
                same = anchors.labels[:, None] == others.labels
                same &= anchors.ids[:, None] != others.ids
                everything = np.full(len(anchors.ids), np.inf)
                scores = Scores(anchors, others).within(same, -everything, everything, keep)
                found = [best_of_row(x, others.ids, keep) for x in scores]
                at = np.repeat(np.arange(len(found)), [len(x) for x in found])
                columns = np.concatenate(found)
                yield pa.record_batch(
                    [pa.array(np.full(len(at), row["block"], np.int32)), pa.array(anchors.ids[at]),
                     pa.array(others.ids[columns]), pa.array(scores[at, columns])],
                    names=["block", "anchor_id", "positive_id", "positive_score"])

    return run


def find_negatives(keep: int, percent: int):
    """A function that gives, for each positive, a block's best rows of other labels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                anchors, others = Block(row, "a_"), Block(row)
                pairs = np.array([(p["anchor_id"], p["positive_id"], p["positive_score"])
                                  for p in row["a_positives"]], np.int64).reshape(-1, 3)
                pairs = pairs[pairs[:, 2] >= 0]  # below zero the range is empty
                order = np.argsort(anchors.ids)
                place = order[np.searchsorted(anchors.ids, pairs[:, 0], sorter=order)]
                # The ranges of an anchor's positives lie between these two scores.
                least, most = np.full(len(order), np.inf), np.full(len(order), -np.inf)
                np.minimum.at(least, place, -(-percent * pairs[:, 2] // 100))
                np.maximum.at(most, place, pairs[:, 2])
                other = anchors.labels[:, None] != others.labels
                other &= np.isfinite(least)[:, None]
                # Every positive keeps rows of its own, so none is left out for a better one.
                scores = Scores(anchors, others).within(other, least, most, others.ids.size)
                rows = []
                for at, (anchor, positive, score) in zip(place.tolist(), pairs.tolist(), strict=True):
                    near = scores[at]
                    near = np.where((near <= score) & (100 * near >= percent * score), near, _LOWEST)
                    rows += [(anchor, positive, score, int(others.ids[k]), int(near[k]))
                             for k in best_of_row(near, others.ids, keep)]
                columns = np.array(rows, np.int64).reshape(-1, 5)
                yield pa.record_batch([pa.array(x) for x in columns.T],
                                      names=["anchor_id", "positive_id", "positive_score", "negative_id",
                                             "negative_score"])

    return run


def first_rows(rows: DataFrame, group: list[str], score: str, tie: str, keep: int) -> DataFrame:
    """The `keep` best rows of each group, with their `rank` from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(rows: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        percent: int = LEAST_PERCENT) -> DataFrame:
    """Hard negatives for the anchors of `rows`.

    `rows` has id, label, vector (whole numbers) and is_anchor. For each anchor and each of its best
    `positives` the result has the best `negatives` rows of another label with at least `percent`
    % of the positive's score, and no more than that score.
    """
    rows = rows.where("id is not null and label is not null and vector is not null").dropDuplicates(["id"])
    rows = stored(rows, "labelled-vectors")
    vectors = stored(pack_blocks(rows, BLOCK_ROWS), "vector-blocks")
    # Each anchor block gets a number; `positives` are sent to that of their anchor.
    anchors = pack_blocks(rows.where("is_anchor").repartition("id"), ANCHOR_ROWS)
    anchors = stored(anchors.withColumn("place", F.monotonically_increasing_id()), "anchor-blocks")
    numbers = anchors.select("place", F.row_number().over(Window.orderBy("place")).alias("block"))
    anchors = anchors.join(numbers, "place").withColumn("block", F.col("block") - 1).drop("place")
    near = pairs_of_blocks(anchors, vectors).mapInArrow(
        find_positives(positives),
        "block int, anchor_id bigint, positive_id bigint, positive_score bigint")
    chosen = (first_rows(near, ["anchor_id"], "positive_score", "positive_id", positives)
              .groupBy("block").agg(F.collect_list(
                  F.struct("anchor_id", "positive_id", "positive_score")).alias("positives")))
    ready = stored(anchors.join(chosen, "block"), "anchors-with-positives")
    # Blocks whose anchors have no positives are gone, so the numbers are given anew.
    ready = ready.withColumn("block", F.row_number().over(Window.orderBy("block")) - 1)
    far = pairs_of_blocks(ready, vectors).mapInArrow(
        find_negatives(negatives, percent),
        "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, "
        "negative_score bigint")
    return first_rows(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def scaled(vector, scale: int = SCALE):
    """Whole numbers for a vector's components; null if one is missing or isn't finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth row of the embeddings table.

    Every seventh row's label is moved on by one, as if mislabelled.
    """
    table = read_table(spark, sf_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(table.select(
        F.col("vec_id").alias("id"), label.cast("bigint").alias("label"),
        scaled(F.col("embedding")).alias("vector"), (F.col("vec_id") % 100 == 0).alias("is_anchor")))
