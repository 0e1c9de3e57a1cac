"""Text quality by the perplexity of an n-gram model trained on trusted text.

The model is an interpolated modified Kneser-Ney model over four bytes. Both its counts
and the n-gram counts of the documents are split into shards by the middle two bytes of
each n-gram. A shard then holds every context and shorter n-gram that its n-grams need, so
joining the two sides shard by shard gives the probability of each n-gram in a document.
The sums over the shards give the document's perplexity per byte.

A text is kept if its perplexity is at most its language's threshold: a high quantile of
the perplexities of trusted texts in that language. Where a language has fewer than
MIN_TRUSTED trusted texts, those of all languages together set the threshold.

The counts cover every trusted document. A text that the model has counted looks more likely
than a new one as good, so trusted texts are counted in two halves, and each is scored by the
half it isn't in. Their quantile then holds for new texts too. All other texts are scored by
both halves together.

Defined results: a null or empty text has no perplexity and isn't kept, nor has a row without
doc_id. Rows with one id are scored together. If nothing is trusted, every text that isn't
empty is kept. Columns other than doc_id, text and lang are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.byte_bpe import text_blocks
from rowtide.llm.common import read_table, stored

QUANTILE = 0.99
MIN_TRUSTED = 30
SHARDS = 32
BLOCK_BYTES = 2 << 20
# Keys hold the four bytes w1 w2 w3 w4 of an n-gram in the order w2 w3 w1 w4.
_SHARD_OF = ((np.arange(1 << 16, dtype=np.uint64) * np.uint64(0x9E3779B1)) >> np.uint64(15)
             ).astype(np.int64) % SHARDS
_START = b"\n\n\n"


def gram_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all four-byte n-grams, and for each the number of its text."""
    bodies = [x.encode() for x in texts]
    buffer = np.frombuffer(_START + _START.join(bodies), np.uint8).astype(np.int64)
    keys = (buffer[1:-2] << 24 | buffer[2:-1] << 16 | buffer[:-3] << 8 | buffer[3:])
    sizes = np.fromiter(map(len, bodies), np.int64, len(bodies))
    ends = np.cumsum(sizes + len(_START))
    # The n-grams that end in a text's own bytes; each text has three start bytes before it.
    owner = np.repeat(np.arange(len(bodies)), sizes)
    last = np.arange(len(owner)) + np.repeat(ends - np.cumsum(sizes), sizes)
    return keys[last - len(_START)], owner


def _planes(values: np.ndarray, kind: str) -> bytes:
    """Values as separate byte planes, which compress well."""
    return np.ascontiguousarray(values.astype(kind).view(np.uint8)
                                .reshape(len(values), -1).T).tobytes()


def _values(planes: memoryview, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T) \
        .view(kind).ravel()


def sharded_counts(docs: DataFrame) -> DataFrame:
    """n-gram counts of blocks of documents: a compressed row for each block and shard.

    The body lists the distinct n-grams with the number of their documents, then the
    documents (as steps from the one before) with their counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            ids = batch.column(0).to_numpy().astype("<i8")
            for first, last in text_blocks(texts, BLOCK_BYTES):
                keys, owner = gram_keys(texts[first:last])
                if not len(keys):
                    continue
                full = np.sort(_SHARD_OF[keys >> 16] << 52 | keys << 20 | owner)
                heads = np.flatnonzero(np.diff(full, prepend=-1))
                counts, full = np.diff(np.append(heads, len(full))), full[heads]
                borders = np.searchsorted(full, np.arange(SHARDS + 1) << 52).tolist()
                rows = []
                for shard, (a, b) in enumerate(zip(borders, borders[1:], strict=False)):
                    if a == b:
                        continue
                    gram, doc = full[a:b] >> 20 & 0xFFFFFFFF, full[a:b] & 0xFFFFF
                    starts = np.flatnonzero(np.diff(gram, prepend=-1))
                    steps = np.diff(doc, prepend=0)
                    steps[starts] = doc[starts]
                    sizes = np.array([len(starts), b - a], "<i8").tobytes()
                    rows.append((shard, pack(ids[first:last].tobytes()), pack(
                        sizes + _planes(np.diff(gram[starts], prepend=0), "<u4")
                        + _planes(np.diff(np.append(starts, b - a)), "<u4")
                        + _planes(steps, "<u4") + _planes(counts[a:b], "<u4"))))
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                        pa.int32(), pa.binary(), pa.binary()), strict=True)],
                    names=["shard", "ids", "body"])

    return docs.where(docs["doc_id"].isNotNull()) \
        .select(docs["doc_id"].cast("bigint"), docs["text"].cast("string")) \
        .mapInArrow(run, "shard int, ids binary, body binary")


def count_grams(docs: DataFrame) -> DataFrame:
    """gram and its counts in the two halves of the texts, `first` and `second`.

    Documents are halved by a hash of their id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or "" for x in batch.column(0).to_pylist()]
            half = batch.column(1).to_numpy()
            for first, last in text_blocks(texts):
                keys, owner = gram_keys(texts[first:last])
                found, n = np.unique(keys << 1 | half[first:last][owner], return_counts=True)
                yield pa.record_batch([pa.array(found >> 1), pa.array(np.where(found & 1, 0, n)),
                                       pa.array(np.where(found & 1, n, 0))],
                                      names=["gram", "first", "second"])

    return (docs.select(docs["text"].cast("string"), half_of(docs["doc_id"]))
            .mapInArrow(run, "gram bigint, first bigint, second bigint")
            .groupBy("gram").agg(F.sum("first").alias("first"), F.sum("second").alias("second")))


def half_of(doc_id: Column) -> Column:
    """The half, 0 or 1, in which a trusted document is counted."""
    return F.pmod(F.xxhash64(doc_id.cast("bigint")), F.lit(2)).cast("bigint")


def discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Kneser-Ney discounts for counts of 0, 1, 2, and 3 or more."""
    n1, n2, n3, n4 = (max(1, counts_of_counts.get(k, 0)) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    found = [0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.1), k - 0.05) for k, d in enumerate(found[1:], 1))])


def interpolate(context: np.ndarray, counts: np.ndarray, discount: np.ndarray):
    """Discounted shares of the counts in their contexts, and each context's left-over share."""
    contexts, at = np.unique(context, return_inverse=True)
    total = np.bincount(at, counts, len(contexts))
    cut = discount[np.minimum(counts, 3)]
    return (counts - cut) / total[at], contexts, np.bincount(at, cut, len(contexts)) / total


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    """The values of the wanted keys; `keys` is sorted."""
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


class ShardModel:
    """The part of the model that scores one shard's n-grams."""

    def __init__(self, grams: np.ndarray, n: np.ndarray, pairs: np.ndarray, cuts: dict):
        """`grams` is sorted; those with a count of 0 aren't in the model."""
        self.grams, n = grams[n > 0], n[n > 0]
        self.pairs = pairs
        self.high, self.contexts, self.rest = interpolate(self.grams >> 8, n, cuts[4])
        # Shorter n-grams count the different bytes seen before them.
        self.triples, before = np.unique(self.grams >> 16 << 8 | self.grams & 0xFF,
                                         return_counts=True)
        self.low, self.low_contexts, self.low_rest = interpolate(self.triples >> 8, before, cuts[3])

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """log p(w4 | w1 w2 w3) of each n-gram."""
        middle, last = grams >> 16, grams & 0xFF
        p = self.pairs[(middle & 0xFF) << 8 | last]
        p = look_up(self.triples, self.low, middle << 8 | last, 0.0) \
            + look_up(self.low_contexts, self.low_rest, middle, 1.0) * p
        p = look_up(self.grams, self.high, grams, 0.0) \
            + look_up(self.contexts, self.rest, grams >> 8, 1.0) * p
        return np.log(p)


def pair_probabilities(pairs: dict[int, int], cut: np.ndarray) -> np.ndarray:
    """p(w4 | w3) for all 65,536 pairs, from the numbers of different bytes seen before them."""
    seen = np.zeros((256, 256))
    for pair, n in pairs.items():
        seen[pair >> 8, pair & 0xFF] = n
    single = (seen > 0).sum(0) + 0.01
    single /= single.sum()
    taken = cut[np.minimum(seen, 3).astype(int)]
    total = np.maximum(seen.sum(1, keepdims=True), 1e-9)
    rest = np.where(seen.sum(1, keepdims=True) > 0, taken.sum(1, keepdims=True) / total, 1.0)
    return ((seen - taken) / total + rest * single).ravel()


def shared_tables(grams: DataFrame) -> tuple[np.ndarray, dict]:
    """What all shards of a model need: p(w4 | w3) and the discounts. `grams` has gram and n."""
    middle, last = F.shiftright("gram", 16), F.col("gram").bitwiseAND(0xFF)
    grams = grams.where("n > 0")
    triples = grams.groupBy(middle.alias("middle"), last.alias("last")).agg(F.count("*").alias("n"))
    few = lambda df: {r["n"]: r["k"] for r in df.where("n <= 4").groupBy("n")
                      .agg(F.count("*").alias("k")).collect()}
    # There are 65,536 pairs of bytes at most.
    pairs = {r["pair"]: r["n"] for r in triples.groupBy(
        (F.col("middle").bitwiseAND(0xFF) * 256 + F.col("last")).alias("pair"))
        .agg(F.count("*").alias("n")).collect()}
    sizes = {k: sum(n == k for n in pairs.values()) for k in range(1, 5)}
    return (pair_probabilities(pairs, discounts(sizes)),
            {4: discounts(few(grams)), 3: discounts(few(triples))})


def score(docs: DataFrame, grams: DataFrame) -> DataFrame:
    """doc_id, n_bytes and the log-probability of the whole text under three models.

    `log_p` comes from all of the stored counts `grams`, `log_p_0` from those without the first
    half of the trusted texts, and `log_p_1` from those without the second.
    """
    weights = [(1, 1), (0, 1), (1, 0)]
    tables = [shared_tables(grams.select("gram", (a * F.col("first") + b * F.col("second")).alias("n")))
              for a, b in weights]
    # With more partitions than shards, several tasks share a shard's documents.
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // SHARDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        shard, model, parts = None, None, []
        for batch in batches:
            for own, ids, body, part in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if (own, part) != shard:
                    shard, model, parts = (own, part), None, []
                body = memoryview(unpack(body))
                if ids is None:  # the model's counts come first in each shard
                    parts.append(np.frombuffer(body, "<i8").reshape(3, -1))
                    continue
                if model is None:
                    counted = np.concatenate([np.zeros((3, 0), np.int64), *parts], axis=1)
                    known, *halves = counted[:, np.argsort(counted[0])]
                    model = [ShardModel(known, a * halves[0] + b * halves[1], *shared)
                             for (a, b), shared in zip(weights, tables, strict=True)]
                g, n = np.frombuffer(body[:16], "<i8").tolist()
                ends = np.cumsum([16, 4 * g, 4 * g, 4 * n, 4 * n]).tolist()
                steps, sizes, docs, counts = (_values(body[a:b], "<u4").astype(np.int64)
                                              for a, b in zip(ends, ends[1:], strict=False))
                starts = np.cumsum(sizes) - sizes
                docs = np.cumsum(docs)
                docs -= np.repeat(np.where(starts > 0, docs[starts - 1], 0), sizes)
                wanted, ids = np.cumsum(steps), np.frombuffer(unpack(ids), "<i8")
                n_bytes = np.bincount(docs, counts, len(ids)).astype(np.int64)
                some = n_bytes > 0
                sums = [np.bincount(docs, counts * np.repeat(m.log_probability(wanted), sizes), len(ids))
                        for m in model]
                yield pa.record_batch([pa.array(x[some]) for x in (ids, n_bytes, *sums)],
                                      names=["doc_id", "n_bytes", "log_p", "log_p_0", "log_p_1"])

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            gram, *halves = (batch.column(k).to_numpy() for k in range(3))
            own = _SHARD_OF[gram >> 16]
            shards = np.unique(own)
            yield pa.record_batch([
                pa.array(shards, pa.int32()), pa.nulls(len(shards), pa.binary()),
                pa.array([pack(np.array([x[own == s] for x in (gram, *halves)], "<i8").tobytes())
                          for s in shards], pa.binary())], names=["shard", "ids", "body"])

    model = (grams.select("gram", "first", "second").mapInArrow(bodies, "shard int, ids binary, body binary")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    blocks = sharded_counts(docs).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))
    return (blocks.unionByName(model).repartition("shard", "part")
            .sortWithinPartitions("part", "shard", F.col("ids").isNotNull())
            .select("shard", "ids", "body", "part")
            .mapInArrow(run, "doc_id bigint, n_bytes bigint, log_p double, log_p_0 double, log_p_1 double")
            .groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_bytes", "log_p", "log_p_0", "log_p_1")]))


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """doc_id, lang, perplexity, threshold and kept for every document.

    `trusted` holds the doc_id of trusted documents.
    """
    trusted = stored(trusted.select("doc_id").distinct(), "trusted-documents")
    # The texts are shuffled once, at every size.
    texts = docs.select("doc_id", "text").join(trusted.hint("merge"), "doc_id", "left_semi")
    grams = stored(count_grams(texts), "gram-counts")
    # No text is scored by a model that has counted it.
    log_p = (F.when(~F.col("trusted"), F.col("log_p"))
             .when(half_of(F.col("doc_id")) == 0, F.col("log_p_0")).otherwise(F.col("log_p_1")))
    scores = (score(docs, grams).join(trusted.withColumn("trusted", F.lit(True)), "doc_id", "left")
              .withColumn("trusted", F.coalesce("trusted", F.lit(False)))
              .select("doc_id", "trusted", F.exp(-log_p / F.col("n_bytes")).alias("perplexity")))
    language = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    scored = stored(docs.select("doc_id", language.alias("lang")).join(scores, "doc_id", "left"),
                    "perplexities")
    known = scored.where("trusted and perplexity is not null")
    quantile = F.percentile_approx("perplexity", F.lit(QUANTILE), F.lit(10_000))
    limits = stored(known.groupBy("lang").agg(quantile.alias("own"), F.count("*").alias("n")),
                    "language-limits")
    overall = F.lit(known.agg(quantile).first()[0]).cast("double")
    return (scored.join(limits, "lang", "left")
            .withColumn("threshold", F.when(F.col("n") >= MIN_TRUSTED, F.col("own"))
                        .otherwise(overall))
            .select("doc_id", "lang", "perplexity", "threshold",
                    (F.col("perplexity").isNotNull()
                     & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))).alias("kept")))


def document_perplexity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document by a model of those labelled as good and not toxic."""
    trusted = read_table(spark, sf_dir, "labels").where("quality = 1 and toxic = 0")
    return judge(read_table(spark, sf_dir, "documents"), trusted)
