"""Near duplicates: an exact Jaccard self-join of word n-gram sets.

Every set is put in one global order, that of its n-grams' hashes.

1. *Meeting.* The order is cut into so many segments that two similar sets must agree in a
   whole segment of two n-grams or more: similar sets differ in few n-grams, and there are
   more segments than that. Sets that agree in a segment belong to one family. A segment
   of common n-grams only is no key: a line that many texts have would make them one family,
   which would grow faster than the corpus. (A set with more short or common segments than
   allowed for is also known by its rarest pairs of n-grams, as below.) Only hashes are
   shuffled.

   Where less similarity is asked for than SEGMENTED, most segments would be short, so pairs
   of neighbouring n-grams are used. They come in another order, the rarest first, so that
   common phrases bring few sets together. A table of SLOTS hashed counts, one byte each,
   says how rare an n-gram is. It need not be exact: any order that is the same for all sets
   finds every similar pair. An n-gram that only one set has is no key at all.
2. *Joining.* Within a family, the n-grams that fewest of its sets have come first. Only sets
   with one of their first n-grams in common are compared, unless they are connected already.
   So the work grows with the texts that are really alike, not with the square of the family.
3. *Connecting.* Linked sets form components.

Copies with equal sets are one node throughout. A family too large for one task is cut into
blocks that have one member in common. If that leaves it in several components, the members
outside the largest one are compared with all blocks.

Defined results: a text with fewer than `width` words has one n-gram of all its words; a
null or empty text, or one without words, has none and is linked with nothing. Rows that
repeat an id are treated as separate texts under that id. Only id and text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.byte_bpe import text_blocks
from rowtide.llm.common import read_table, stored
from rowtide.llm.components import Unions, components
from rowtide.llm.shingles import mix, shingle_sets

WIDTH = 5
PERCENT = 80
SEGMENTED = 85  # least similarity in % for which sets are cut into segments
PAIRED = 70  # least similarity in % for which n-grams are taken in pairs
BLOCK_CHARS = 2 << 20
FAMILY_BLOCK = 4_000_000  # n-grams in the sets that one task joins
CELLS = 256  # a power of two
PAIRS = 1 << 14  # compared at once
SLOTS = 1 << 24  # counts of n-grams; more of them tell rare ones apart in a larger corpus
SLOT_ROW = 1 << 16
COMMON = 32  # steps above the median count, 8 of them for each doubling, from which n-grams are common
_U = np.uint64


def signature(grams: np.ndarray) -> np.uint64:
    """A hash of a whole set."""
    return mix(np.array([grams.sum(dtype=np.uint64) + _U(len(grams))]))[0]


def size_bands(percent: int, largest: int) -> np.ndarray:
    """Upper limits of size bands; similar sets are in one band or in neighbouring ones."""
    limits = [1]
    while limits[-1] < largest:
        limits.append(max(limits[-1] + 1, limits[-1] * 100 // percent))
    return np.array([*limits, max(limits[-1] + 1, limits[-1] * 100 // percent)])


def slots_of(grams: np.ndarray) -> np.ndarray:
    """The place of each n-gram in the table of counts."""
    return (grams & _U(SLOTS - 1)).astype(np.int64)


def count_grams(docs: DataFrame, width: int) -> np.ndarray:
    """For each slot, how many sets have n-grams there, on a scale from 0 (one at most) to 255."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.uint8)
        for batch in batches:
            texts = [x or "" for x in batch.column(0).to_pylist()]
            for first, last in text_blocks(texts, BLOCK_CHARS):
                slots, n = np.unique(slots_of(np.concatenate(shingle_sets(texts[first:last], width))),
                                     return_counts=True)
                counts[slots] = np.minimum(counts[slots] + n, 255)
        pack = zstandard.ZstdCompressor(level=1).compress
        for row, part in enumerate(counts.reshape(-1, SLOT_ROW)):
            if part.any():
                yield pa.record_batch([pa.array([row], pa.int32()), pa.array([pack(part.tobytes())])],
                                      names=["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        unpack, total = zstandard.ZstdDecompressor().decompress, np.zeros(SLOT_ROW, np.int64)
        for counts in table.column("counts").to_pylist():
            total += np.frombuffer(unpack(counts), np.uint8)
        steps = np.minimum(np.ceil(8 * np.log2(np.maximum(total, 1))), 255).astype(np.uint8)
        return pa.table({"part": table.column("part")[:1], "counts": pa.array([steps.tobytes()])})

    schema, table = "part int, counts binary", np.zeros((SLOTS // SLOT_ROW, SLOT_ROW), np.uint8)
    parts = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema)
    for part, counts in parts.collect():
        table[part] = np.frombuffer(counts, np.uint8)
    return table.ravel()


def rarest(grams: np.ndarray, percent: int, counts: np.ndarray) -> np.ndarray:
    """Keys of a set: its rarest pairs of neighbours, without those that no other set can have.

    Neighbours follow each other in the order of hashes, the last one being followed by the
    first. An n-gram that only one of two sets has parts one pair of neighbours at most, so
    similar sets have most pairs in common. Below PAIRED, single n-grams are the keys.
    """
    n, scale, keys = len(grams), counts[slots_of(grams)], mix(grams)
    least = -(-n * percent // 100)
    common = least
    if percent >= PAIRED:
        scale = np.minimum(scale, np.roll(scale, -1))
        keys = mix(keys + np.roll(grams, -1))
        common = -(-(n + least) * (2 * percent - 100) // (100 + percent))
    first = n - common + 1
    place = scale.astype(np.uint64) << _U(56) | keys >> _U(8)
    chosen = np.argpartition(place, first - 1)[:first] if first < n else np.arange(n)
    return keys[chosen[scale[chosen] > 0]]


def meeting_keys(sets: list[np.ndarray], percent: int, counts: np.ndarray | None = None,
                 common: int = 255) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the segments of each set, and for each key the number of its set.

    Two sets with at least `percent` % similarity have a key in common. `counts` tells how rare
    n-grams are; those above `common` there are common ones. Without it, all are equally rare.
    """
    counts = np.ones(SLOTS, np.uint8) if counts is None else counts
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    if not sizes.sum():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams = np.concatenate(sets)
    limits = size_bands(percent, int(sizes.max()))
    band = np.searchsorted(limits, sizes)
    owner = np.repeat(np.arange(len(sets)), sizes)
    keys, owners, sparse = [], [], np.full(len(sets), percent < SEGMENTED)
    scale = counts[slots_of(grams)] if percent >= SEGMENTED else None
    # Once with the band above its own, once with the band below.
    for shift in (1, 0) if percent >= SEGMENTED else ():
        # Similar sets, one of them in the lower band, differ in so many n-grams at most.
        limit = limits[band + shift]
        both = limit + limits[np.maximum(band + shift - 1, 0)]
        differ = both * (100 - percent) // (100 + percent)
        spare = np.where(differ > 0, 1 + differ // 4, 0)
        segments = differ + 1 + spare
        segment = (grams >> _U(32)) * segments[owner].astype(np.uint64) >> _U(32)
        new = np.ones(len(grams), bool)
        new[1:] = (segment[1:] != segment[:-1]) | (owner[1:] != owner[:-1])
        heads = np.flatnonzero(new)
        content = np.add.reduceat(grams, heads)
        place = segment[heads] + (limit[owner[heads]].astype(np.uint64) << _U(32))
        used = (np.diff(heads, append=len(grams)) > 1) & (np.minimum.reduceat(scale, heads) <= common)
        keys.append(mix(content ^ mix(place))[used])
        owners.append(owner[heads][used])
        sparse |= segments - np.bincount(owners[-1], minlength=len(sets)) > spare
    for k in np.flatnonzero(sparse & (sizes > 0)).tolist():
        keys.append(rarest(sets[k], percent, counts))
        owners.append(np.full(len(keys[-1]), k))
    return np.concatenate(keys), np.concatenate(owners)


def describe_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """A row for each document (doc_id, node, n) and for each of its keys (key, node)."""
    table = count_grams(docs, width)
    common = int(np.median(table)) + COMMON
    counts = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            for first, last in text_blocks(texts, BLOCK_CHARS):
                sets = shingle_sets(texts[first:last], width)
                nodes = np.array([signature(x) for x in sets], np.uint64).view(np.int64)
                keys, owner = meeting_keys(sets, percent, counts.value, common)
                n = last - first
                ids = pa.concat_arrays([batch.column(0)[first:last].cast(pa.int64()),
                                        pa.nulls(len(keys), pa.int64())])
                yield pa.record_batch([
                    pa.array(np.concatenate([nodes, keys.view(np.int64)])),
                    pa.array(np.concatenate([nodes, nodes[owner]])), ids,
                    pa.array(np.concatenate([np.fromiter(map(len, sets), np.int64, n),
                                             np.zeros(len(keys), np.int64)]))],
                    names=["key", "node", "doc_id", "n"])

    return docs.mapInArrow(run, "key bigint, node bigint, doc_id bigint, n bigint")


def link_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as they are, and edges (node, other) between sets with a key in common."""
    last_key, last_node, unions = None, None, Unions()
    for batch in batches:
        is_doc = batch.column(2).is_valid()
        yield batch.filter(is_doc).select(["node", "doc_id", "n"]).append_column(
            "other", pa.nulls(int(pa.compute.sum(is_doc).as_py() or 0), pa.int64()))
        rest = batch.filter(pa.compute.invert(is_doc))
        if not rest.num_rows:
            continue
        keys, nodes = rest.column(0).to_numpy(), rest.column(1).to_numpy()
        if last_key == keys[0] and last_node != nodes[0]:
            unions.join(last_node, int(nodes[0]))
        met = (keys[1:] == keys[:-1]) & (nodes[1:] != nodes[:-1])
        for a, b in np.unique(np.stack([nodes[:-1][met], nodes[1:][met]], 1), axis=0).tolist():
            unions.join(a, b)
        last_key, last_node = int(keys[-1]), int(nodes[-1])
    stars = unions.stars()
    yield pa.record_batch([pa.array(stars[:, 0]), pa.nulls(len(stars), pa.int64()),
                           pa.array(np.zeros(len(stars), np.int64)), pa.array(stars[:, 1])],
                          names=["node", "doc_id", "n", "other"])


class SimilarSets:
    """Finds the similar ones among sets that fit into memory, and their components.

    N-grams are taken in the order of how many of these sets have them. Two similar sets have
    one of their first n-grams in common, and an n-gram that a single set has needs no look.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent, self.unions = sets, percent, Unions()
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        self.grams = np.concatenate(sets)
        self.owner = np.repeat(np.arange(len(sets)), self.sizes)
        # How many n-grams of a set fall into each cell: sets differ in no fewer than the cells do.
        self.cells = np.zeros((len(sets), CELLS), np.uint8)
        where, n = np.unique(self.owner * CELLS + (self.grams & _U(CELLS - 1)).astype(np.int64),
                             return_counts=True)
        self.cells.ravel()[where] = np.minimum(n, 255)

    def _meetings(self) -> tuple[np.ndarray, np.ndarray]:
        """The first n-grams of all sets, sorted, and the set that each belongs to."""
        _, gram, often = np.unique(self.grams, return_inverse=True, return_counts=True)
        order = np.lexsort((gram, often[gram], self.owner))
        place = np.arange(len(order)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        first = self.sizes + 1 + -self.sizes * self.percent // 100
        gram = gram[order]
        used = (place < first[self.owner]) & (often[gram] > 1)
        gram, owner = gram[used], self.owner[used]
        order = np.argsort(gram, kind="stable")
        return gram[order], owner[order]

    def _similar(self, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int]]:
        """Those of the pairs that are similar."""
        both = self.sizes[a] + self.sizes[b]
        needed = -(-self.percent * both // (100 + self.percent))
        fits = np.minimum(self.sizes[a], self.sizes[b]) >= needed
        a, b, both, needed = a[fits], b[fits], both[fits], needed[fits]
        for low in range(0, len(a), PAIRS):
            x, y = self.cells[a[low:low + PAIRS]], self.cells[b[low:low + PAIRS]]
            differ = (np.maximum(x, y) - np.minimum(x, y)).sum(1, dtype=np.int64)
            for k in (low + np.flatnonzero(differ <= (both - 2 * needed)[low:low + PAIRS])).tolist():
                i, j = int(a[k]), int(b[k])
                if self.unions.find(i) == self.unions.find(j):
                    continue
                one, other = self.sets[i], self.sets[j]
                at = np.minimum(np.searchsorted(other, one), len(other) - 1)
                if np.count_nonzero(other[at] == one) >= needed[k]:
                    yield i, j

    def connect(self) -> None:
        """Join the components of all similar sets."""
        gram, owner = self._meetings()
        step, joined, root = 0, True, np.zeros(0, np.int64)
        while len(gram):
            if joined:
                root = np.fromiter(map(self.unions.find, range(len(self.sets))), np.int64, len(self.sets))
            # An n-gram is done with once its sets are one component or all were compared.
            heads = np.flatnonzero(np.diff(gram, prepend=-1))
            sizes = np.diff(heads, append=len(gram))
            roots = root[owner]
            open_ = (sizes > step + 1) & (np.minimum.reduceat(roots, heads) < np.maximum.reduceat(roots, heads))
            left = np.repeat(open_, sizes)
            gram, owner, step, joined = gram[left], owner[left], step + 1, False
            a, b = owner[:-step], owner[step:]
            met = (gram[:-step] == gram[step:]) & (root[a] != root[b])
            pairs = np.unique(a[met] * len(self.sets) + b[met])
            for i, j in self._similar(pairs // len(self.sets), pairs % len(self.sets)):
                joined |= self.unions.join(i, j)


def join_family(width: int, percent: int):
    """A function that joins the texts of one block and returns edges between similar sets."""

    def run(table: pa.Table) -> pa.Table:
        texts = [x or "" for x in table.column("text").to_pylist()]
        rows = zip(table.column("node").to_pylist(), table.column("root").to_pylist(), strict=True)
        sets: dict[int, tuple] = {}
        for first, last in text_blocks(texts, BLOCK_CHARS):
            for grams in shingle_sets(texts[first:last], width):
                node, root = next(rows)
                if int(signature(grams).view(np.int64)) == node:
                    sets[node] = grams, root
        if not sets:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        nodes, seeds = sorted(sets), {}
        similar = SimilarSets([sets[x][0] for x in nodes], percent)
        for number, node in enumerate(nodes):
            similar.unions.join(seeds.setdefault(sets[node][1], number), number)
        similar.connect()
        stars = [(nodes[a], nodes[b]) for a, b in similar.unions.stars().tolist()]
        return pa.table({"a": pa.array([x[0] for x in stars], pa.int64()),
                         "b": pa.array([x[1] for x in stars], pa.int64())})

    return run


def join_sets(docs: DataFrame, nodes: DataFrame, families: DataFrame, width: int,
              percent: int) -> DataFrame:
    """node and root for all sets that are similar to another one."""
    own = nodes.join(families, "node", "left").withColumn("family", F.coalesce("root", "node")).drop("root")
    sizes = (own.groupBy("family").agg(F.count("*").alias("members"), F.sum("n").alias("grams"))
             .where("members > 1")
             .select("family", F.ceil(F.col("grams") / FAMILY_BLOCK).cast("int").alias("blocks")))
    # The texts are shuffled once, at every size; only those of families are kept.
    members = own.join(sizes, "family").select("family", "blocks", "node", "doc_id")
    members = stored(docs.join(members.hint("merge"), "doc_id")
                     .select("family", "blocks", "node", "text"), "family-members")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    one = F.array(F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))

    def join(rows: DataFrame) -> DataFrame:
        return (rows.select("family", "block", "node", "root", "text").groupBy("family", "block")
                .applyInArrow(join_family(width, percent), "a bigint, b bigint"))

    # All blocks of a family have its first member.
    blocks = members.withColumn("block", F.explode(
        F.when(F.col("node") == F.col("family"), every).otherwise(one)))
    links = stored(join(blocks.withColumn("root", F.col("node"))), "similar-sets")
    joined = components(links)
    large = members.where("blocks > 1")
    if large.isEmpty():
        return joined
    large = large.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    parts = large.groupBy("family", "root").count()
    main = parts.groupBy("family").agg(F.max_by("root", F.struct("count", "root")).alias("main"),
                                       F.count("*").alias("parts")).where("parts > 1")
    again = large.join(main, "family").withColumn("block", F.explode(
        F.when(F.col("root") == F.col("main"), one).otherwise(every)))
    return components(links.unionByName(join(again)))


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id reachable over similar texts."""
    docs = docs.select(docs[id_column].cast("bigint").alias("doc_id"),
                       docs[text_column].cast("string").alias("text"))
    found = stored(describe_sets(docs, width, percent).repartition("key")
                   .sortWithinPartitions("key", "node")
                   .mapInArrow(link_neighbours, "node bigint, doc_id bigint, n bigint, other bigint"),
                   "n-gram-sets")
    rows = found.where("doc_id is not null").select("doc_id", "node", "n")
    families = components(found.where("other is not null")
                          .select(F.col("node").alias("a"), F.col("other").alias("b")))
    nodes = stored(rows.where("n > 0").groupBy("node")
                   .agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n")), "distinct-sets")
    similar = join_sets(docs, nodes, families, width, percent)
    labelled = nodes.join(similar, "node", "left").select(
        "node", "doc_id", F.coalesce("root", "node").alias("root"))
    first = stored(labelled.groupBy("root").agg(F.min("doc_id").alias("component_id")), "first-ids")
    ids = stored(labelled.join(first, "root").select("node", "component_id"), "component-ids")
    return rows.join(ids, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def first_of_each_component(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each component, with all its columns.

    Ids may be null or repeated, since rows are told apart by a hash of id and text; null ids
    come last. Of rows with one id (or none) and one text, one stays.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(rows, id_column="_row").select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_row")
    first = (rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id")
             .agg(F.min(order).alias("first")).select("first._row"))
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the documents of the table that share 85 % of their four-word n-grams."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), width=4, percent=85)
