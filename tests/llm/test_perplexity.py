"""The sharded n-gram model against a plain one that looks at every text on its own."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from rowtide.llm import perplexity


class PlainModel:
    """Interpolated modified Kneser-Ney over four bytes, kept in dictionaries."""

    def __init__(self, texts: list[str]):
        grams = Counter(g for t in texts for g in self.grams(t))
        self.levels = [grams]
        for _ in range(2):  # shorter n-grams count the different bytes before them
            self.levels.append(Counter(g[1:] for g in self.levels[-1]))
        ends = Counter(g[1:] for g in self.levels[-1])
        total = sum(ends.values()) + 2.56
        self.single = [(ends[bytes([b])] + 0.01) / total for b in range(256)]
        self.cuts, self.contexts = [], []
        for counts in self.levels:
            n = [max(1, sum(c == k for c in counts.values())) for k in range(1, 5)]
            y = n[0] / (n[0] + 2 * n[1])
            self.cuts.append([min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.05) for k in (1, 2, 3)])
            followers = defaultdict(list)
            for g, c in counts.items():
                followers[g[:-1]].append(c)
            self.contexts.append(followers)

    @staticmethod
    def grams(text: str) -> list[bytes]:
        padded = b"\n\n\n" + text.encode()
        return [padded[i:i + 4] for i in range(len(padded) - 3)]

    def probability(self, gram: bytes, level: int = 0) -> float:
        if level == 3:
            return self.single[gram[0]]
        lower = self.probability(gram[1:], level + 1)
        followers = self.contexts[level].get(gram[:-1])
        if not followers:
            return lower
        cut = lambda c: self.cuts[level][min(c, 3) - 1]
        own = self.levels[level].get(gram, 0)
        return ((own - cut(own) if own else 0) + sum(map(cut, followers)) * lower) / sum(followers)

    def perplexity(self, text: str) -> float:
        grams = self.grams(text)
        return math.exp(-sum(math.log(self.probability(g)) for g in grams) / len(grams))


@pytest.mark.parametrize("trusted_texts", [0, 1, 60])
def test_perplexity_matches_a_plain_model(spark, trusted_texts):
    rng = random.Random(8)
    words = "river mill stone bridge ünder quiet past two old nine \U0001f642".split()
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 40))) for _ in range(75)]
    texts += ["mill " * 50, "\n\n", "#%&!?" * 9]
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, "no id", "en"), (500, None, None), (501, "", "en")],
                                 "doc_id bigint, text string, lang string")
    half = dict(map(tuple, docs.where("doc_id is not null")
                    .select("doc_id", perplexity.half_of(docs["doc_id"])).collect()))
    trusted = range(trusted_texts)
    models = {None: PlainModel([texts[i] for i in trusted]),
              **{h: PlainModel([texts[i] for i in trusted if half[i] != h]) for h in (0, 1)}}
    judged = {r["doc_id"]: r for r in perplexity.judge(
        docs, docs.where(f"doc_id < {trusted_texts}").select("doc_id")).collect()}
    assert len(judged) == len(texts) + 3
    for i, text in enumerate(texts):
        # Trusted texts are scored by the half that they aren't in.
        expected = models[half[i] if i in trusted else None].perplexity(text)
        assert judged[i]["perplexity"] == pytest.approx(expected, rel=1e-9)
        assert judged[i]["kept"] == (judged[i]["threshold"] is None
                                     or judged[i]["perplexity"] <= judged[i]["threshold"])
    for odd in (None, 500, 501):
        assert judged[odd]["perplexity"] is None and not judged[odd]["kept"]
    assert (judged[0]["threshold"] is None) == (trusted_texts == 0)
