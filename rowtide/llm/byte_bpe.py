"""Byte-level BPE encoding and decoding with an index of pair positions.

The distinct pieces of a block of texts are laid out in one array. An index maps each
mergeable pair to all its positions there. The active ranks are applied in ascending
order: a rank merges all its positions at once, and only the pairs next to them are
indexed anew. Each piece is worked out once per worker and looked up afterwards.

A merge always makes pairs of a later rank than its own in a vocabulary built by BPE, so
this order gives the same tokens as merging each piece by itself.

Defined results: a null text is encoded as the empty text, which has no tokens; repeated
rows each get their own result. Only the id and text columns are read.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from rowtide.llm.common import read_table

# How byte-level vocabularies split a text before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space between two white-space characters, or last after one, belongs to a longer run.
SPACE_RUN = regex.compile(r"\s \s|\s \Z")
BLOCK_BYTES = 8 << 20
CACHED_PIECES = 400_000
SCHEMA = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def byte_letters() -> list[str]:
    """The printable letter by which vocabularies of this kind write each byte."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class PairIndexBpe:
    """Encoder and decoder for a byte-level BPE vocabulary file in JSON."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = byte_letters()
        self.byte_ids = np.array([vocabulary[x] for x in letters], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in merges]
        codes = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        self.made = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.rank_of = np.argsort(codes)
        self.codes = codes[self.rank_of]
        self.pairs = codes
        byte_of = {x: b for b, x in enumerate(letters)}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, number in vocabulary.items():
            self.token_bytes[number] = bytes(byte_of[x] for x in token)
        for token, number in self.special.items():
            self.token_bytes[number] = token.encode()
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pieces: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as little-endian unsigned 32-bit integers."""
        buffer = np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)
        symbols = self.byte_ids[buffer]
        borders = np.concatenate([[0], np.cumsum(np.fromiter(map(len, pieces), np.int64) + 1)])
        symbols[borders] = -1
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        after[-1] = len(symbols) - 1
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(places: np.ndarray) -> None:
            a, b = symbols[places], symbols[after[places]]
            inside = (a >= 0) & (b >= 0)
            places, code = places[inside], a[inside] << 32 | b[inside]
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            known = self.codes[at] == code
            places, ranks = places[known], self.rank_of[at[known]]
            if not len(places):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(ranks)]
            for (start, end), rank in zip(pairwise(cuts), ranks[cuts[:-1]].tolist(), strict=True):
                if rank in index:
                    index[rank].append(places[start:end])
                else:
                    index[rank] = [places[start:end]]
                    heapq.heappush(active, rank)

        add(np.arange(len(symbols) - 1))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            left, right = self.pairs[rank] >> 32, self.pairs[rank] & 0xFFFFFFFF
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right and len(at) > 1:  # in a run of equal symbols, every other pair
                at = np.unique(at)
                linked = np.concatenate([[False], after[at[:-1]] == at[1:]])
                starts = np.maximum.accumulate(np.where(linked, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - starts) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = self.made[rank], -2
            beyond = after[gone]
            after[at], before[beyond] = beyond, at
            add(np.concatenate([before[at], at]))
        alive = symbols >= 0
        ends = np.cumsum(alive)[borders].tolist()
        ids = symbols[alive].astype("<u4").tobytes()
        return [ids[4 * a:4 * b] for a, b in pairwise(ends)]

    def _learn(self, texts: set[str], known: dict[str, bytes], lead: str) -> None:
        """Encode the texts, each with `lead` before it, that `known` lacks."""
        new = [x for x in texts if x not in known]
        split = [PIECES.findall(lead + x) for x in new]
        fresh = list({p for ps in split for p in ps if p not in self.pieces})
        if fresh:
            self.pieces.update(zip(fresh, self.merge([x.encode() for x in fresh]), strict=True))
        known.update((x, b"".join(map(self.pieces.__getitem__, ps)))
                     for x, ps in zip(new, split, strict=True))

    def encode_block(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Words after single spaces are encoded once and looked up."""
        if len(self.pieces) > CACHED_PIECES:
            self.pieces, self.spaced = {}, {}
        parts = []  # for each text: (looked up with a space before, piece or special id)
        for text in texts:
            own = []
            for k, run in enumerate(self.special_split.split(text)):
                if k % 2:
                    own.append((None, [run]))
                elif SPACE_RUN.search(run):
                    own.append((self.pieces, PIECES.findall(run)))
                elif run:
                    first, *rest = run.split(" ")
                    own += [(self.pieces, PIECES.findall(first)), (self.spaced, rest)]
            parts.append(own)
        wanted = {id(self.pieces): set(), id(self.spaced): set()}
        for own in parts:
            for table, items in own:
                if table is not None:
                    wanted[id(table)].update(items)
        fresh = [x for x in wanted[id(self.pieces)] if x not in self.pieces]
        if fresh:
            self.pieces.update(zip(fresh, self.merge([x.encode() for x in fresh]), strict=True))
        self._learn(wanted[id(self.spaced)], self.spaced, " ")
        special = {x: i.to_bytes(4, "little") for x, i in self.special.items()}
        return [b"".join(b"".join(map((special if table is None else table).__getitem__, items))
                         for table, items in own) for own in parts]

    def decode(self, ids: bytes) -> bytes:
        """The text of ids, in UTF-8; broken characters become U+FFFD."""
        joined = b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return joined.decode("utf-8", "replace").encode()


_LOADED: dict[str, PairIndexBpe] = {}


def load(path: str) -> PairIndexBpe:
    """The encoder for a vocabulary file, kept for later tasks of the same worker."""
    if path not in _LOADED:
        _LOADED[path] = PairIndexBpe(path)
    return _LOADED[path]


def text_blocks(texts: list[str], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about `limit` characters each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def encode(docs: DataFrame, vocabulary: str, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """doc_id and `ids`, the tokens of every text as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            for start, end in text_blocks(texts):
                yield pa.record_batch([batch.column(0)[start:end],
                                       pa.array(bpe.encode_block(texts[start:end]), pa.binary())],
                                      names=["doc_id", "ids"])

    return _id_and_text(docs, id_column, text_column).mapInArrow(run, "doc_id bigint, ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and `text`, from the rows that `encode` gives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        for batch in batches:
            texts = [bpe.decode(x or b"").decode() for x in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())],
                                  names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, text string")


def _id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(docs[id_column].cast("bigint").alias("doc_id"),
                       docs[text_column].cast("string").alias("text"))


def digests(docs: DataFrame, vocabulary: str, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """Token counts with digests of the ids and of the text decoded from them.

    Encodes and decodes in one step, so neither ids nor texts travel back to Spark.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            for start, end in text_blocks(texts):
                ids = bpe.encode_block(texts[start:end])
                yield pa.record_batch([
                    batch.column(0)[start:end], pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                    pa.array([hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids])],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _id_and_text(docs, id_column, text_column).mapInArrow(run, SCHEMA)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; `tokenizers` defaults to the folder in TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return digests(read_table(spark, sf_dir, "documents"), f"{folder}/byte_bpe_50k.json")
