"""Language identification in two steps: the family first, then the language within it.

Texts become vectors of hashed byte bigrams and trigrams. Linear support vector machines,
one for each family against the rest, choose the family. Within it, one machine for each
pair of languages votes, so it can attend to what sets close relatives apart.

The machines are fitted on a bounded sample of labelled documents (SAMPLE_PER_LANGUAGE);
every document is then classified from its whole text.

Defined results: a text that is null or has no letter is `und` with score 0, as is every
text if nothing is labelled. Repeated rows each get their own result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.common import read_table

SAMPLE_PER_LANGUAGE = 400
DIMENSIONS = 1 << 13
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"),
}
UNDETERMINED = "und"
# A-Z become lower case; other ASCII characters that aren't letters become spaces.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def family_of(language: str) -> str:
    """The family of a language; one not listed is a family of its own."""
    return next((f for f, members in FAMILIES.items() if language in members), language)


def has_letter(text: str) -> bool:
    """Whether any character is a letter; numerals such as ½ or Ⅷ are none."""
    return any(map(str.isalpha, text))


def features(text: str) -> np.ndarray:
    """Square roots of the n-gram counts, scaled to length 1."""
    letters = np.frombuffer(f" {text} ".encode().translate(_LETTERS), np.uint8).astype(np.uint32)
    pairs = letters[:-1] * 257 + letters[1:]
    triples = pairs[:-1] * 263 + letters[2:]
    hashed = np.concatenate([pairs * np.uint32(2654435761) ^ np.uint32(0x5BD1E995),
                             triples * np.uint32(2246822519)]) >> np.uint32(19)
    vector = np.sqrt(np.bincount(hashed, minlength=DIMENSIONS)).astype(np.float32)
    return vector / np.linalg.norm(vector)


def fit_machine(x: np.ndarray, positive: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Weights and bias of a linear machine, by accelerated descent on the squared hinge loss."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.25 * (1e-4 * ahead - 2 * x.T @ (weight * slack * y).astype(np.float32))
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w


class LanguageModel:
    """The machines for the families and for the pairs of languages in each."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        families = np.array([family_of(x) for x in languages])
        self.families = sorted(set(families.tolist()))
        self.members = {f: sorted(set(languages[families == f].tolist())) for f in self.families}
        self.by_family = np.array([fit_machine(x, families == f) for f in self.families])
        self.by_pair = {}
        for f, members in self.members.items():
            pairs = [*combinations(members, 2)]
            fitted = []
            for a, b in pairs:
                rows = (languages == a) | (languages == b)
                fitted.append(fit_machine(x[rows], languages[rows] == a))
            self.by_pair[f] = pairs, np.array(fitted).reshape(len(pairs), x.shape[1] + 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text, and how sure the machines are, from 0 to 1."""
        if not text or not self.families or not has_letter(text):
            return UNDETERMINED, 0.0
        x = np.append(features(text), np.float32(1))
        margins = self.by_family @ x
        family = self.families[int(np.argmax(margins))]
        sure = 1 / (1 + np.exp(-2 * float(margins.max()))) if len(self.families) > 1 else 1.0
        pairs, machines = self.by_pair[family]
        votes = dict.fromkeys(self.members[family], 0.0)
        for (a, b), margin in zip(pairs, (machines @ x).tolist(), strict=True):
            share = 1 / (1 + np.exp(-2 * margin))
            votes[a] += share
            votes[b] += 1 - share
        language = max(votes, key=votes.__getitem__)
        return language, sure * (votes[language] / (len(votes) - 1) if pairs else 1.0)


def labelled_sample(docs: DataFrame, per_language: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and languages of at most `per_language` documents of each language."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where("lang is not null and text is not null").select("doc_id", "lang")
              .withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_language).select("doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang.as_py(), features(text.as_py()).astype("<f2")) for lang, text in
                     zip(batch.column(0), batch.column(1), strict=True) if has_letter(text.as_py())]
            yield pa.record_batch([pa.array([x[0] for x in found], pa.string()),
                                   pa.array([x[1].tobytes() for x in found], pa.binary())],
                                  names=["lang", "x"])

    # The sample holds so many rows at most, whatever the size of the table.
    rows = (docs.join(F.broadcast(chosen), "doc_id", "left_semi")
            .where("lang is not null and text is not null").select("lang", "text")
            .mapInArrow(run, "lang string, x binary").collect())
    x = np.array([np.frombuffer(r["x"], "<f2") for r in rows], np.float32)
    return x.reshape(-1, DIMENSIONS), np.array([r["lang"] for r in rows], object)


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit the machines on labelled documents (doc_id, text, lang)."""
    return LanguageModel(*labelled_sample(docs.select("doc_id", "text", "lang"), per_language))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score for every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([x[0] for x in found], pa.string()),
                                   pa.array([x[1] for x in found], pa.float64())],
                                  names=["doc_id", "lang_pred", "score"])

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"].cast("string")) \
        .mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn from three quarters of the documents and predict the language of all."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify(docs, train(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
