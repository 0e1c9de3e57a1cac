"""Pack tokenised documents into sequences of fixed length, leaving as little room as can be.

The plan needs only how many pieces there are of each length, at most one number per
possible length, so it is made in one place for any number of documents. It first uses up
single lengths, pairs, triples and quadruples that fill a sequence exactly, as far as the
counts allow: for each length, the gap it leaves is looked up among the lengths, their
pair sums and their triple sums. What remains is placed by best fit, longest first.
Every piece then finds its place from its length and its number among the pieces of that
length; these numbers are counted per task, so no length gathers in one place. The token ids
travel with the pieces, in two bytes each where the vocabulary allows.

Defined results: a null or empty text is one piece that holds only the end token. Repeated
rows are packed one by one. An empty table gives an empty result. Only the id and text
columns are read.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.byte_bpe import text_blocks
from rowtide.llm.common import read_table, stored

SEQUENCE_LENGTH = 4096
END_ID = 1
CACHED_WORDS = 1_000_000
LATIN_LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
# A sign behind a Latin letter. An apostrophe isn't one, as it may belong to the letters after it.
SIGN_BEHIND_LETTER = re.compile(r"[!-&(-/:-@\[-`{-~](?<=[A-Za-zÀ-ÖØ-öø-ÿ].)")
JOINED_WORDS = 2_000
BORDER = "\x01"
PLACED_ROWS = 1_000  # pieces that are placed at once
PIECES_SCHEMA = ("doc_id bigint, piece int, start bigint, length bigint, body binary, "
                 "task int, nth bigint")


def plain_words(text: str) -> list[str]:
    """The text's words between spaces, made alike where that surely changes no token.

    Letters and the signs behind them are always tokens of their own, so they are parted. The
    tokenizer ignores case, but beyond Latin-1 lower case may depend on neighbours. The names of
    special tokens are left as they are.
    """
    if "<|" not in text:
        text = SIGN_BEHIND_LETTER.sub(r" \g<0>", text)
        try:
            text.encode("latin-1")
            text = text.lower()
        except UnicodeEncodeError:
            pass
    return text.replace("\n", " ").split(" ")


class WordTokenizer:
    """A tokenizer that ignores white space, with the ids of words looked up once known."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.id_type = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        # A control character marks the borders when many words are encoded in one call.
        self.border_id, = self._ids(BORDER)
        # A run of letters is one word, whose last token says that it ends there.
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[n for token, n in vocabulary.items() if token.endswith("</w>")]] = True
        self.words = {"": b""}

    def _ids(self, text: str) -> np.ndarray:
        found, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, self.id_type)

    def _learn(self, words: list[str], letters: bool) -> None:
        """Encode words without white space or special tokens, many in one call."""
        size = self.id_type.itemsize
        for start in range(0, len(words), JOINED_WORDS):
            group = words[start:start + JOINED_WORDS]
            ids = self._ids((" " if letters else f" {BORDER} ").join(group))
            if letters:
                stops = np.flatnonzero(self.is_last[ids]) + 1
                starts = [0, *stops[:-1].tolist()]
            else:
                stops = np.append(np.flatnonzero(ids == self.border_id), len(ids))
                starts = [0, *(stops[:-1] + 1).tolist()]
            blob = ids.tobytes()
            for word, a, b in zip(group, starts, stops.tolist(), strict=True):
                self.words[word] = blob[size * a:size * b]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian integers of `id_type`."""
        if len(self.words) > CACHED_WORDS:
            self.words = {"": b""}
        encoded, known, new = [], self.words.get, set()
        for text in texts:
            words = plain_words(text)
            ids = [*map(known, words)]
            gaps = [n for n, own in enumerate(ids) if own is None]
            missing = [words[n] for n in gaps]
            new.update(missing)
            encoded.append((ids, gaps, missing))
        self._add_words(new)
        for ids, gaps, missing in encoded:
            for n, word in zip(gaps, missing, strict=True):
                ids[n] = self.words[word]
        return [b"".join(ids) for ids, _, _ in encoded]

    def _add_words(self, new: set[str]) -> None:
        letters = [*filter(LATIN_LETTERS, new)]
        self._learn(letters, letters=True)
        others = new.difference(letters)
        whole = {word for word in others if "<|" in word or BORDER in word}
        self._learn([*others - whole], letters=False)
        self.words.update((word, self._ids(word).tobytes()) for word in whole)


_LOADED: dict[str, WordTokenizer] = {}


def cut_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_LENGTH,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise the texts and cut those of more than `size` tokens into pieces.

    `body` holds a piece's token ids as little-endian integers of two or four bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _LOADED:
            _LOADED[vocabulary] = WordTokenizer(vocabulary)
        tokenizer, task = _LOADED[vocabulary], TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        width = tokenizer.id_type.itemsize
        end = END_ID.to_bytes(width, "little")
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), [x or "" for x in batch.column(1).to_pylist()]
            for first, last in text_blocks(texts):
                rows = []
                for doc, own in zip(ids[first:last], tokenizer.encode(texts[first:last]),
                                    strict=True):
                    own += end
                    for piece, at in enumerate(range(0, len(own), width * size)):
                        part = own[at:at + width * size]
                        length = len(part) // width
                        rows.append((doc, piece, at // width, length, part, task, int(seen[length])))
                        seen[length] += 1
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(),
                         pa.int64())
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    names=["doc_id", "piece", "start", "length", "body", "task", "nth"])

    return docs.select(docs[id_column].cast("bigint"), docs[text_column].cast("string")) \
        .mapInArrow(run, PIECES_SCHEMA)


def plan_packing(counts: dict[int, int], size: int = SEQUENCE_LENGTH) -> list[tuple]:
    """Patterns ([(length, copies), ...], number of sequences) that use up all the counts."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    patterns: list[tuple] = []

    def use(items: list[int]) -> bool:
        """Fill as many sequences with these lengths as the counts allow."""
        copies = {x: items.count(x) for x in items}
        n = min(int(left[x]) // k for x, k in copies.items())
        if n:
            patterns.append(([*copies.items()], n))
            for x, k in copies.items():
                left[x] -= n * k
        return n > 0

    def partners(total: int, most: int) -> list[int]:
        """Lengths b, at most `most`, for which b and total - b are both left; longest first."""
        b = np.arange(min(most, total - 1), (total - 1) // 2, -1)
        return b[(left[b] > 0) & (left[total - b] > 0)].tolist()

    if left[size]:
        use([size])
    for a in range(size - 1, size // 2 - 1, -1):  # a is the longest of its combination
        if left[a]:
            use([a, size - a])
    for a in range(size - 1, size // 3, -1):
        for b in partners(size - a, a) if left[a] else ():
            use([a, b, size - a - b])
    for a in range(size - 1, size // 4 - 1, -1):
        if not left[a]:
            continue
        present = np.flatnonzero(left).tolist()
        ones = sum(1 << b for b in present)
        sums = 0  # bit s: two lengths that are left have the sum s
        for b in present:
            sums |= ones << b
        for b in present:
            if b > a or b >= size - a or not left[a]:
                break
            if left[b] and sums >> (size - a - b) & 1:
                for c in partners(size - a - b, a):
                    use([a, b, c, size - a - b - c])
    # Best fit for the rest: sequences alike are kept as one entry, by the room they have.
    room: dict[int, list[tuple[list, int]]] = {}
    for a in np.flatnonzero(left)[::-1].tolist():
        n = int(left[a])
        for gap in [*sorted(g for g in room if g >= a), size]:
            while n and (gap == size or room.get(gap)):
                items, same = room[gap].pop() if gap != size else ([], n)
                copies = min(gap // a, n)
                used = min(same, n // copies)
                if same > used and gap != size:
                    room[gap].append((items, same - used))
                room.setdefault(gap - copies * a, []).append(([*items, (a, copies)], used))
                n -= used * copies
            if not room.get(gap):
                room.pop(gap, None)
            if not n:
                break
    return patterns + [entry for entries in room.values() for entry in entries]


def pack(pieces: DataFrame, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """Give every piece its sequence, its offset there and its `ids`. `pieces` must be stored.

    `ids` holds the token ids as little-endian unsigned 32-bit integers.
    """
    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    firsts = per_task.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)))
    # At most one row for each possible length.
    counts = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for items, n in plan_packing(counts, size):
        offset = 0
        for length, copies in items:
            slots.append((length, taken[length], copies, sequence, offset))
            taken[length] += n * copies
            offset += length * copies
        sequence += n
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    key = table[:, 0] << 48 | table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, PLACED_ROWS):
                batch = whole.slice(start, PLACED_ROWS)
                length, rank = (batch.column(n).to_numpy() for n in ("length", "rank"))
                slot = table[np.searchsorted(key, length << 48 | rank, "right") - 1]
                past = rank - slot[:, 1]
                ids = [x if len(x) == 4 * n else np.frombuffer(x, "<u2").astype("<u4").tobytes()
                       for n, x in zip(length.tolist(), batch.column("body").to_pylist(), strict=True)]
                yield pa.record_batch(
                    [*batch.columns[:4], pa.array(slot[:, 3] + past // slot[:, 2]),
                     pa.array(slot[:, 4] + past % slot[:, 2] * length), pa.array(ids, pa.binary())],
                    names=[*batch.schema.names[:4], "sequence_id", "offset", "ids"])

    # The few rows of `firsts` are the hashed side, so that the pieces needn't be sorted.
    return (pieces.join(firsts.drop("n").hint("shuffle_hash"), ["task", "length"])
            .select("doc_id", "piece", "start", "length", "body",
                    (F.col("first") + F.col("nth")).alias("rank"))
            .mapInArrow(place, "doc_id bigint, piece int, start bigint, length bigint, "
                               "sequence_id bigint, offset bigint, ids binary"))


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenise, cut and pack the texts of `docs`."""
    return pack(stored(cut_documents(docs, vocabulary, size), "packing"), size)


def document_sequences(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pack every document; `tokenizers` defaults to the folder in TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    packed = pack_documents(read_table(spark, sf_dir, "documents"), f"{folder}/word_bpe_49k.json")
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
