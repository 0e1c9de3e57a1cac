"""A prefix trie of conversations: what they share, and what sharing would save.

A conversation is a path of turns. The paths are sorted and cut into shards, so a shard
holds neighbouring branches of the trie. Each shard numbers its turns and puts its paths into
a ternary search tree, the middle one first, which keeps the tree balanced. One pass over the
tree then adds up members, leaves and savings from the ends to the root.

Nodes on the border of two shards are known to both. Each shard knows the last path before it
and the first one behind it, so only the first shard of such a node counts it as a node and
only the last one counts it as a leaf; their parts are then added.

Defined results: turns are ordered by number, null first, and those with equal numbers by
content. Null role or text is empty. Rows without a conversation id are left out. Repeated
rows are turns of their own. No conversations, no nodes. A turn takes 24 bytes in the task
that handles its conversation. Only the columns conv_id, turn, role and text are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.common import read_table, stored
from rowtide.session import work_root

TURN_BYTES = 20  # a digest of 16 bytes and the text's length
ENDS_BLOCK = 100_000  # ids that are joined at once
PART_SCHEMA = ("node binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, "
               "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
               "ends_sha256 string, ends binary")
PART_NAMES = [x.split()[0] for x in PART_SCHEMA.split(", ")]


def turn_paths(conversations: DataFrame) -> DataFrame:
    """conv_id and `path`: TURN_BYTES for each turn, in order."""
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    # The length keeps "a", "bc" apart from "ab", "c".
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    size = F.unhex(F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    return (conversations.where("conv_id is not null")
            .select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
                    F.concat(digest, size).alias("code"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "code"))).alias("turns"))
            .select("conv_id", joined(F.col("turns.code")).alias("path")))


def joined(parts):
    """An array of binary values as one value."""
    return F.unhex(F.array_join(F.transform(parts, F.hex), ""))


class SearchTree:
    """A ternary search tree over paths of numbers, which is also their trie.

    A cell has the cells with smaller and larger turns at the same depth, and the first cell
    of the next depth. Cell 0 stands for the empty path.
    """

    def __init__(self) -> None:
        self.turn, self.depth, self.parent = [-1], [0], [0]
        self.less, self.more, self.down = [0], [0], [0]

    def add(self, path: list[int]) -> int:
        """Put a path into the tree; returns its last cell."""
        turn, less, more, down = self.turn, self.less, self.more, self.down
        above = 0
        for x in path:
            cell, side, last = down[above], down, above
            while cell and turn[cell] != x:
                side, last = (less, cell) if x < turn[cell] else (more, cell)
                cell = side[cell]
            if not cell:
                cell = side[last] = len(turn)
                turn.append(x)
                self.parent.append(above)
                self.depth.append(self.depth[above] + 1)
                for links in (less, more, down):
                    links.append(0)
            above = cell
        return above


def middle_first(n: int) -> Iterator[int]:
    """The numbers below n, each range's middle one before those on its sides."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many first turns two paths have in common; -1 if one is missing."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b)) // TURN_BYTES
    x, y = (np.frombuffer(p, f"V{TURN_BYTES}", n) for p in (a, b))
    apart = np.flatnonzero(x != y)
    return int(apart[0]) if len(apart) else n


def id_list(ids: np.ndarray) -> bytes:
    """Ids in decimal, joined by commas."""
    return ",".join(map(str, ids.tolist())).encode()


def shard_nodes(paths: list[bytes], first: np.ndarray, count: np.ndarray, least: np.ndarray,
                ids: np.ndarray, before: bytes | None, behind: bytes | None) -> Iterator[dict]:
    """The nodes of a shard's distinct sorted paths.

    The members of path k are `count[k]` of `ids` from `first[k]` on, the smallest `least[k]`.
    `before` and `behind` are the nearest paths of the neighbouring shards.
    """
    turns = [np.frombuffer(p, f"V{TURN_BYTES}") for p in paths]
    codes = np.frombuffer(b"".join(paths), f"V{TURN_BYTES}")
    known: dict[bytes, int] = {}
    numbers = [known.setdefault(x, len(known)) for x in codes.tolist()]
    sizes = [int.from_bytes(x[16:], "big") for x in known]
    tree, ends, at = SearchTree(), {}, np.cumsum([0, *map(len, turns)]).tolist()
    for k in middle_first(len(paths)):
        ends[tree.add(numbers[at[k]:at[k + 1]])] = k
    cells = len(tree.turn)
    members, smallest = np.zeros(cells, np.int64), np.full(cells, np.iinfo(np.int64).max)
    own = np.fromiter(ends, np.int64, len(ends))
    of = np.fromiter(ends.values(), np.int64, len(ends))
    members[own], smallest[own] = count[of], least[of]
    members, smallest = members.tolist(), smallest.tolist()

    # Cells that a neighbour has too, and those on the way that are not this shard's own.
    earlier, later = set(), set()
    for path, other, cells_there in ((paths[0], before, earlier), (paths[-1], behind, later)):
        depth = shared_turns(path, other)
        k = 0 if cells_there is earlier else len(paths) - 1
        cell = tree.add(numbers[at[k]:at[k] + max(depth, 0)])
        while depth >= 0:
            cells_there.add(cell)
            cell, depth = tree.parent[cell], depth - 1
    children, leaves, saved = ([0] * cells for _ in range(3))
    for cell in range(cells - 1, -1, -1):  # a cell's number is higher than its parent's
        size = sizes[tree.turn[cell]] if cell else 0
        mine, above = cell not in earlier, tree.parent[cell]
        saved[cell] += (members[cell] - mine) * size
        leaves[cell] += not tree.down[cell] and cell not in later
        if cell:
            members[above] += members[cell]
            smallest[above] = min(smallest[above], smallest[cell])
            children[above] += mine
            leaves[above] += leaves[cell]
            saved[above] += saved[cell]

    def key(cell: int) -> bytes:
        """The name of a node that several shards have."""
        depth, k = tree.depth[cell], 0 if cell in earlier else -1
        return hashlib.blake2b(paths[k][:depth * TURN_BYTES], digest_size=16).digest() + depth.to_bytes(4)

    shared = {cell: key(cell) for cell in earlier | later}
    nothing = hashlib.sha256().hexdigest()
    for cell in range(cells):
        above, k, name = tree.parent[cell], ends.get(cell), shared.get(cell)
        row = {"node": name, "parent": shared.get(above) if cell else None, "conv_id": smallest[cell],
               "depth": tree.depth[cell], "n_convs": members[cell], "n_children": children[cell],
               "n_leaves": leaves[cell], "saved_tokens": saved[cell], "ends_sha256": nothing,
               "parent_conv_id": smallest[above] if cell and above not in shared else None}
        if k is not None:
            stop = int(first[k] + count[k])
            if name is None:
                row["ends_sha256"] = hashlib.sha256(id_list(ids[first[k]:stop])).hexdigest()
            else:  # other shards may have conversations that end here
                for start in range(int(first[k]), stop, ENDS_BLOCK):
                    part = ids[start:min(start + ENDS_BLOCK, stop)]
                    yield {"node": name, "conv_id": int(part[0]), "ends": id_list(part)}
        yield row


def walk_shards(borders: dict[int, tuple[bytes | None, bytes | None]]):
    """A function that turns the sorted conversations of each task into nodes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b for b in batches if b.num_rows]
        if not table:
            return
        ids = np.concatenate([b.column("conv_id").to_numpy() for b in table])
        paths, first, last = [], [], None
        for n, path in enumerate(x for b in table for x in b.column("path").to_pylist()):
            if path != last:
                paths.append(path)
                first.append(n)
                last = path
        first = np.array(first)
        count = np.diff(first, append=len(ids))
        before, behind = borders[TaskContext.get().partitionId()]
        rows = []
        for row in shard_nodes(paths, first, count, ids[first], ids, before, behind):
            rows.append(row)
            if len(rows) == 10_000:
                yield as_batch(rows)
                rows = []
        yield as_batch(rows)

    return run


def as_batch(rows: list[dict]) -> pa.RecordBatch:
    """Partial nodes as an Arrow batch."""
    binary, text = {"node", "parent", "ends"}, {"ends_sha256"}
    return pa.record_batch(
        [pa.array([r.get(x) for r in rows],
                  pa.binary() if x in binary else pa.string() if x in text else pa.int64())
         for x in PART_NAMES], names=PART_NAMES)


def hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node and the hash of its id lists, which come sorted and one after the other."""
    node, state = None, None
    for batch in batches:
        for name, part in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(),
                              strict=True):
            if name != node:
                if node is not None:
                    yield pa.record_batch([pa.array([node]), pa.array([state.hexdigest()])],
                                          names=["node", "ends_sha256"])
                node, state = name, hashlib.sha256(part)
            else:
                state.update(b"," + part)
    if node is not None:
        yield pa.record_batch([pa.array([node]), pa.array([state.hexdigest()])],
                              names=["node", "ends_sha256"])


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The trie's nodes for conversations given as (conv_id, path), one row for each id.

    A node has its depth, its smallest member as conv_id and that of its parent, the numbers of
    members, children and leaves below it, the bytes that sharing saves in its subtree, and
    the hash of the ids of conversations that end there.
    """
    work_root(paths.sparkSession)
    # Equal paths are sorted by id, so a shard border may run through them.
    shards = paths.orderBy("path", "conv_id").checkpoint()
    # Two paths for each shard.
    bounds = sorted(shards.groupBy(F.spark_partition_id().alias("shard"))
                    .agg(F.min("path").alias("low"), F.max("path").alias("high")).collect())
    borders = {}
    for n, (shard, _, _) in enumerate(bounds):
        borders[shard] = (bytes(bounds[n - 1]["high"]) if n else None,
                          bytes(bounds[n + 1]["low"]) if n + 1 < len(bounds) else None)
    parts = stored(shards.mapInArrow(walk_shards(borders), PART_SCHEMA), "trie-nodes")
    border_nodes = parts.where("node is not null and ends is null")
    merged = border_nodes.groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(x).alias(x) for x in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    ends = (parts.where("ends is not null").select("node", "conv_id", "ends").repartition("node")
            .sortWithinPartitions("node", "conv_id")
            .mapInArrow(hash_in_order, "node binary, ends_sha256 string"))
    merged = stored(merged.join(ends, "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))), "trie-border-nodes")
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return (parts.where("node is null").drop("ends").unionByName(merged).join(above, "parent", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))


def borrow_openings(paths: DataFrame) -> DataFrame:
    """Let conversations of the same five ids begin with turns of the first of them.

    A conversation c takes the first h turns of c - c % 5 and its own turns after its first h,
    where h is the CRC-32 of its id modulo 9.
    """
    paths = paths.withColumn("base", F.expr("conv_id - conv_id % 5"))
    opening = paths.where("conv_id = base").select("base", F.col("path").alias("opening"))
    h = (F.crc32(F.col("conv_id").cast("string")) % 9).cast("int") * TURN_BYTES
    return paths.join(opening, "base", "left").select("conv_id", F.concat(
        F.coalesce(F.substring("opening", F.lit(1), h), F.lit(b"")),
        F.substring("path", h + 1, F.octet_length("path"))).alias("path"))


def conversation_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefix trie of the conversations table, with borrowed openings."""
    return prefix_trie(borrow_openings(turn_paths(read_table(spark, sf_dir, "conversations"))))
