"""Exact duplicates by sorting the texts themselves.

Texts are normalised (each run of white space becomes one space) and range-partitioned
between splitters that Spark samples from the data. The external sort of each partition
puts equal texts side by side, where each is compared in full with its neighbour.

The splitters end in the document id, so a text with very many copies spreads over
several partitions. Only the groups that touch a partition's edges can go on in the next
partition; they are put together afterwards, from one row per partition edge.

Defined results: null counts as the empty text, and all empty texts are equal. A null id
comes after all others, so it stays only if no copy has an id. Among repeated rows with one
id (or none) and one text, one row stays. An empty table gives an empty
result. Only the id and text columns are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.common import SPACE_PATTERN, read_table, stored, whole_text

# Enough leading characters to order most texts without comparing them whole.
HEAD_CHARS = 24
GROUPS_SCHEMA = ("doc_id bigint, head_id bigint, n bigint, leads boolean, text_sha256 string, "
                 "edge binary")
_ARROW = pa.schema([("doc_id", pa.int64()), ("head_id", pa.int64()), ("n", pa.int64()),
                    ("leads", pa.bool_()), ("text_sha256", pa.string()), ("edge", pa.binary())])


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of equal neighbours in one sorted partition, a row per document.

    A group may go on beyond the partition if its hash is that of the first or last row;
    the first row of such a group carries the text in `edge`.
    """
    first_tie = None
    group: list[int] = []
    text, tie = None, None
    held: list[tuple] = []  # groups of the current hash: they are at the edge if it is the last
    rows: list[tuple] = []

    def close() -> None:
        if group:
            held.append((text, group.copy()))
            group.clear()

    def release(edge: bool) -> None:
        for body, ids in held:
            digest = hashlib.sha256(body).hexdigest()
            rows.extend((i, ids[0], len(ids), k == 0, digest, body if edge and k == 0 else None)
                        for k, i in enumerate(ids))
        held.clear()

    def out() -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) if rows else [[] for _ in _ARROW]
        rows.clear()
        return pa.record_batch([pa.array(c, t.type) for c, t in zip(columns, _ARROW, strict=True)],
                               schema=_ARROW)

    for batch in batches:
        bodies = batch.column("norm").cast(pa.binary()).to_pylist()
        for body, at, doc in zip(bodies, batch.column("tie").to_pylist(),
                                 batch.column("doc_id").to_pylist(), strict=True):
            if body != text:
                close()
                if at != tie:
                    first_tie = at if first_tie is None else first_tie
                    release(tie == first_tie)
                text, tie = body, at
            group.append(doc)
        yield out()
    close()
    release(True)
    yield out()


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """For each document: the one that stays for its text, and the size of its group."""
    keyed = (docs.select(docs[id_column].cast("bigint").alias("doc_id"),
                         F.regexp_replace(whole_text(docs, text_column), SPACE_PATTERN, " ")
                         .alias("norm"))
             .withColumn("head", F.substring("norm", 1, HEAD_CHARS))
             .withColumn("tie", F.xxhash64("norm")))
    by_id = F.col("doc_id").asc_nulls_last()
    ordered = (keyed.repartitionByRange("head", "tie", by_id)
               .sortWithinPartitions("head", "tie", "norm", by_id)
               .select("doc_id", "norm", "tie"))
    groups = stored(ordered.mapInArrow(compare_neighbours, GROUPS_SCHEMA), "content-sort")
    # A few rows for each partition, whatever the size of the input.
    edges = (groups.where(F.col("edge").isNotNull()).groupBy("edge")
             .agg(F.min("head_id").alias("first_id"), F.sum("n").alias("total"),
                  F.first("text_sha256").alias("text_sha256"))
             .drop("edge"))
    return groups.join(F.broadcast(edges), "text_sha256", "left").select(
        "doc_id",
        F.coalesce("first_id", "head_id").alias("keep_id"),
        F.coalesce("total", "n").alias("group_size"),
        (F.col("leads") & F.col("doc_id").eqNullSafe(F.coalesce("first_id", "head_id"))).alias("kept"),
        "text_sha256")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each text, with all its columns."""
    digest = F.sha2(F.regexp_replace(whole_text(docs), SPACE_PATTERN, " "), 256)
    kept = duplicate_groups(docs).where("kept").select(
        F.col("doc_id").alias("_doc"), F.col("text_sha256").alias("_text"))
    found = docs.withColumn("_digest", digest)
    return (found.join(kept, found["doc_id"].eqNullSafe(kept["_doc"])
                       & (found["_digest"] == kept["_text"]), "left_semi")
            .dropDuplicates(["doc_id", "_digest"]).drop("_digest"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the documents of the table by equal text."""
    return duplicate_groups(read_table(spark, sf_dir, "documents"))
