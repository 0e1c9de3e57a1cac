"""Passages of benchmark items in training texts, found by winnowing.

Every text is cut into overlapping groups of `gram` words. Of each window of neighbouring
groups only the one with the smallest hash is kept, with the hashes of the words around it.
The windows are so long that any `span` consecutive words hold a whole one, so a passage of
that length keeps the same group in a document as in an item. Equal groups are joined, and
their surroundings tell how far the match goes on.

An item with fewer than `span` words counts as one passage; all its words are one group, and
documents keep every group of that length. Only groups that may occur in an item leave the
task that reads a document: a table of bits with a fixed size, SLOTS, says which.

Defined results: a text is lower-cased (A-Z only) and cut into words of digits, letters and
characters beyond ASCII. A null text or one without words matches nothing. Repeated rows get
a result each; a repeated item counts once. Items are told apart by their id as a string;
those without one are left out. Only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.byte_bpe import text_blocks
from rowtide.llm.common import read_table, stored
from rowtide.llm.shingles import _ODD, hash_words, mix

SPAN = 10
SLOTS = 1 << 24  # bits in the table of groups that items have
SLOT_ROW = 1 << 15  # bits that Spark's bitmap aggregate puts in a row
BLOCK_CHARS = 4 << 20
# A-Z become a-z; all other characters of ASCII but digits and a-z separate words.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_NEVER = np.uint64((1 << 64) - 1)
MARK = pa.struct([("key", pa.int64()), ("at", pa.int64()), ("near", pa.binary())])


class Words:
    """The hashed words of many texts, one after the other."""

    def __init__(self, texts: list[str]):
        bodies = [x.encode().translate(_PLAIN) for x in texts]
        places, self.hashes = hash_words(b" ".join(bodies))
        ends = np.cumsum(np.fromiter(map(len, bodies), np.int64, len(bodies)) + 1)
        self.ends = np.searchsorted(places, ends)
        self.counts = np.diff(self.ends, prepend=0)
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    def groups(self, gram: int) -> np.ndarray:
        """A hash for the `gram` words from each word on; _NEVER where the text ends before."""
        rows = max(len(self.hashes) - gram + 1, 0)
        found = np.full(rows, np.uint64(gram))
        for k in range(gram):
            found = mix(found * _ODD + self.hashes[k:k + rows])
        found[self.text[:rows] != self.text[gram - 1:gram - 1 + rows]] = _NEVER
        return found

    def around(self, at: np.ndarray, span: int, blank: int) -> np.ndarray:
        """The words from `span` - 1 before to `span` - 1 after each place, as a matrix.

        `blank` stands where the text has no word.
        """
        places = at[:, None] + np.arange(1 - span, span)
        inside = np.clip(places, 0, max(len(self.hashes) - 1, 0))
        own = (places == inside) & (self.text[inside] == self.text[at][:, None])
        return np.where(own, self.hashes[inside], np.uint64(blank))


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of every `window` neighbours; ties are all kept."""
    if window == 1 or len(hashes) < window:
        return np.flatnonzero(hashes != _NEVER)
    least = np.lib.stride_tricks.sliding_window_view(hashes, window).min(1)
    around = np.concatenate([np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)])
    highest = np.lib.stride_tricks.sliding_window_view(around, window).max(1)
    return np.flatnonzero((hashes == highest) & (hashes != _NEVER))


def gram_and_window(span: int) -> tuple[int, int]:
    """Words in a group, and groups in a window; together they fill `span` words."""
    gram = (span + 1) // 2
    return gram, span - gram + 1


def mark_items(items: DataFrame, span: int) -> DataFrame:
    """key, gram, near and the items that have this group with these words around it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, window = gram_and_window(span)
        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            for first, last in text_blocks(texts, BLOCK_CHARS):
                words = Words(texts[first:last])
                lengths = words.counts[words.text] if len(words.text) else words.text
                for size in (span, *np.unique(lengths[lengths < span]).tolist()):
                    # `span` stands for all items that are not short.
                    short = size < span
                    k = size if short else gram
                    hashes = words.groups(k)
                    of_size = lengths[:len(hashes)] == size if short else lengths[:len(hashes)] >= span
                    at = window_minima(hashes, 1 if short else window)
                    at = at[of_size[at]]
                    near = words.around(at, span, blank=1)
                    yield pa.record_batch(
                        [pa.array(mix(hashes[at] + np.uint64(short)).view(np.int64)),
                         pa.array(np.full(len(at), k, np.int32)), pa.array(np.full(len(at), short)),
                         pa.array([x.tobytes() for x in near], pa.binary()),
                         batch.column(0)[first:last].take(pa.array(words.text[at]))],
                        names=["key", "gram", "short", "near", "item_id"])

    marks = items.where(F.col("item_id").isNotNull()).mapInArrow(
        run, "key bigint, gram int, short boolean, near binary, item_id string")
    return marks.groupBy("key", "gram", "short", "near").agg(F.collect_set("item_id").alias("items"))


def bit_table(marks: DataFrame) -> np.ndarray:
    """SLOTS bits, set where the keys of `marks` fall."""
    slot = F.pmod("key", F.lit(SLOTS))
    rows = (marks.groupBy(F.floor(slot / SLOT_ROW).alias("row"))
            .agg(F.bitmap_construct_agg((slot % SLOT_ROW).cast("bigint")).alias("bits")).collect())
    table = np.zeros((SLOTS // SLOT_ROW, SLOT_ROW // 8), np.uint8)
    for row in rows:
        table[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def mark_documents(docs: DataFrame, span: int, short_sizes: list[int], bits: np.ndarray) -> DataFrame:
    """For each document its number of words and the groups that an item may have, too."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, window = gram_and_window(span)
        table, row = shared.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            for first, last in text_blocks(texts, BLOCK_CHARS):
                words = Words(texts[first:last])
                places, keys = [], []
                for k, w, short in [(gram, window, 0), *((size, 1, 1) for size in short_sizes)]:
                    hashes = words.groups(k)
                    at = window_minima(hashes, w)
                    key = mix(hashes[at] + np.uint64(short))
                    slot = (key & np.uint64(SLOTS - 1)).view(np.int64)
                    known = (table[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
                    places.append(at[known])
                    keys.append(key[known])
                at, key = np.concatenate(places), np.concatenate(keys)
                order = np.argsort(at, kind="stable")
                at, key = at[order], key[order]
                near = words.around(at, span, blank=0)
                begins = words.ends - words.counts
                marks = pa.StructArray.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(at - begins[words.text[at]]),
                     pa.array([x.tobytes() for x in near], pa.binary())], fields=list(MARK))
                cuts = np.searchsorted(at, np.concatenate([[0], words.ends])).astype(np.int32)
                n = last - first
                yield pa.record_batch(
                    [pa.array(np.arange(row, row + n)), batch.column(0)[first:last],
                     pa.array(words.counts), pa.ListArray.from_arrays(pa.array(cuts), marks)],
                    names=["row", "doc_id", "n_words", "marks"])
                row += n

    return docs.mapInArrow(run, "row bigint, doc_id bigint, n_words bigint, "
                                "marks array<struct<key: bigint, at: bigint, near: binary>>")


def extend_matches(span: int):
    """A function that follows joined groups to both sides as far as the words are equal."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, middle = batch.num_rows, span - 1
            at, gram = batch.column("at").to_numpy(), batch.column("gram").to_numpy()
            own, other = (np.frombuffer(b"".join(batch.column(x).to_pylist()), np.uint64)
                          .reshape(n, 2 * span - 1) for x in ("near", "item_near"))
            same = own == other
            before = np.cumprod(same[:, :middle][:, ::-1], 1, np.int64).sum(1)
            after = np.cumprod(same[:, middle:], 1, np.int64).sum(1)
            needed = np.where(batch.column("short").to_numpy(zero_copy_only=False), gram, span)
            found = (after >= gram) & (before + after >= needed)
            part = batch.filter(pa.array(found))
            yield pa.record_batch(
                [part.column("row"), pa.array((at - before)[found]), pa.array((at + after)[found]),
                 part.column("items")], names=["row", "start", "stop", "items"])

    return run


def find_passages(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """doc_id, n_words, `spans` (start, stop: words from 0) and `items`, the ids found there.

    `docs` has doc_id and text, `items` has item_id and text. Spans may overlap.
    """
    docs = docs.select(docs["doc_id"].cast("bigint"), docs["text"].cast("string"))
    items = items.select(items["item_id"].cast("string"), items["text"].cast("string"))
    marks = stored(mark_items(items, span), "item-passages")
    # At most one number for each length below `span`.
    short_sizes = [r["gram"] for r in marks.where("short").select("gram").distinct().collect()]
    texts = stored(mark_documents(docs, span, short_sizes, bit_table(marks)), "document-passages")
    met = (texts.where(F.size("marks") > 0).select("row", F.inline("marks"))
           .join(marks.withColumnRenamed("near", "item_near"), "key")
           .mapInArrow(extend_matches(span), "row bigint, start bigint, stop bigint, items array<string>"))
    found = met.groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return texts.drop("marks").join(found, "row", "left").select(
        "doc_id", "n_words",
        F.coalesce("spans", F.array().cast("array<struct<start: bigint, stop: bigint>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def covered_words(spans: str = "spans"):
    """How many words lie in at least one of the sorted spans."""
    start = F.struct(F.lit(0).cast("bigint").alias("stop"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(spans, start, lambda a, x: F.struct(
        F.greatest(a["stop"], x["stop"]).alias("stop"),
        (a["n"] + F.greatest(F.lit(0), x["stop"] - F.greatest(x["start"], a["stop"]))).alias("n")),
        lambda a: a["n"])


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with the benchmark passages of ten words that they contain."""
    found = find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    hit = covered_words()
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
