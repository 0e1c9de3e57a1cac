"""Licence scans with a suffix automaton over the words of known licence texts.

One generalised suffix automaton holds the word sequences of all templates. A file's words
stream through it and give matching statistics: at each word, the longest run ending there
that any template contains. Whole short phrases are read off the automaton's states. So are
all places in templates where the run, or an end of it, occurs; a template's own run ends
where the file leaves that template. Long runs are chained, in file order and template order,
into spans; a licence is reported when its span covers enough of the template. Where such
spans overlap, as those of licences with a common beginning do, the template that is covered
best is reported, and of several covered alike the longest.

Defined results: a null or empty text has no words, no places, empty labels and score 0.
Repeated rows each get their own result. Only the id and text columns are read.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.common import read_table

# Phrases that name a licence outright.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
# Opening or characteristic sentences of widely used licences.
TEMPLATES = {
    "gpl": "This work is licensed under the GNU General Public License, version",
    "lgpl": "This work is licensed under the GNU Lesser General Public License, version",
    "agpl": "This work is licensed under the GNU Affero General Public License, version",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under "
                  "the terms of the GNU General Public License as published by the Free Software "
                  "Foundation",
    "lgpl-notice": "This program is free software: you can redistribute it and/or modify it under "
                   "the terms of the GNU Lesser General Public License as published by the Free "
                   "Software Foundation",
    "agpl-notice": "This program is free software: you can redistribute it and/or modify it under "
                   "the terms of the GNU Affero General Public License as published by the Free "
                   "Software Foundation",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of "
                "this software and associated documentation files, to deal in the Software "
                "without restriction",
    "bsd-text": "Redistribution and use in source and binary forms, with or without modification, "
                "are permitted provided that the following conditions are met",
    "apache-2-text": "you may not use this file except in compliance with the License. You may "
                     "obtain a copy of the License at",
    "mpl-2-text": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "cc-by-sa": "licensed under a Creative Commons Attribution-ShareAlike",
    "cc-by-nd": "licensed under a Creative Commons Attribution-NoDerivatives",
    "cc-by-nc": "licensed under a Creative Commons Attribution-NonCommercial",
    "cc-by-nc-sa": "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives",
    "cc-by": "licensed under a Creative Commons Attribution",
    "all-rights-reserved": "All rights reserved. No part of this publication may be reproduced",
}
MIN_RUN = 3          # words in a run that a chain may use
MIN_COVERAGE = 0.8   # share of a template's words that its span must cover
MAX_GAP = 5          # words between two runs of one chain

# Words are runs of letters, digits and all non-ASCII characters; A-Z become lower case.
_SPLIT = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
SCHEMA = ("doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
          "base_labels string, labels string, score double, spans string")


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text."""
    return (text or "").encode().translate(_SPLIT).split()


class LicenceAutomaton:
    """Generalised suffix automaton of templates and phrases, with their ends by state."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.templates = {name: words_of(text) for name, text in templates.items()}
        self.phrases = [(label, len(words_of(text))) for label, text in phrases.items()]
        prefixes = defaultdict(set)  # by state: the template positions where its strings end
        for name, words in self.templates.items():
            last = 0
            for position, word in enumerate(words):
                last = self._extend(last, word)
                prefixes[last].add((name, position))
        for text in phrases.values():
            last = 0
            for word in words_of(text):
                last = self._extend(last, word)
        self.ends: list[tuple] = [()] * len(self.next)
        for (label, size), text in zip(self.phrases, phrases.values(), strict=True):
            state = 0
            for word in words_of(text):
                state = self.next[state][word]
            self.ends[state] += ((label, size),)
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(by_length):
            prefixes[self.link[state]] |= prefixes[state]
        # For each state: (template, position, longest common run that can end there).
        self.places: list[tuple] = [()] * len(self.next)
        for state in by_length:
            self.ends[state] += self.ends[self.link[state]]
            if self.length[state] >= MIN_RUN:
                own = prefixes[state]
                self.places[state] = (
                    *((*end, self.length[state]) for end in sorted(own)),
                    *(x for x in self.places[self.link[state]] if x[:2] not in own))
        self.vocabulary = frozenset(w for edges in self.next for w in edges)

    def _state(self, length: int, edges: dict, link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, parent: int, word: bytes, child: int) -> int:
        """The state for the longest string of `parent` followed by `word`."""
        if self.length[child] == self.length[parent] + 1:
            return child
        twin = self._state(self.length[parent] + 1, dict(self.next[child]), self.link[child])
        self.link[child] = twin
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = twin
            parent = self.link[parent]
        return twin

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def runs(self, words: list[bytes]) -> tuple[list[tuple], list[tuple]]:
        """Phrase places (start, label) and longest runs (start, length, template, its start)."""
        places, runs = [], []
        state, length, before = 0, 0, -2
        vocabulary, edges = self.vocabulary, self.next
        for i in [i for i, w in enumerate(words) if w in vocabulary]:
            word = words[i]
            if i != before + 1:
                state, length = 0, 0
            while state and word not in edges[state]:
                state = self.link[state]
                length = self.length[state]
            if word in edges[state]:
                state, length = edges[state][word], length + 1
            before = i
            for label, size in self.ends[state]:
                if size <= length:
                    places.append((i - size + 1, label))
            if length >= MIN_RUN:
                following = words[i + 1:i + 2]
                for name, position, longest in self.places[state]:
                    if following and self.templates[name][position + 1:position + 2] == following:
                        continue  # the template's run goes on
                    own = min(length, longest)
                    if own >= MIN_RUN:
                        runs.append((i - own + 1, own, name, position - own + 1))
        return places, runs

    def spans(self, runs: Iterable[tuple]) -> list[tuple]:
        """Chains of runs as (start, end, template, number of the template's words covered).

        `runs` are in the order of their ends. Each run goes on from the earlier run of its
        template that gives the most words; words that both have count once.
        """
        by_template = defaultdict(list)
        for start, length, name, at in runs:
            by_template[name].append((start, length, at))
        found = []
        for name, own in by_template.items():
            chains: list[tuple[int, int]] = []  # for each run: words covered, start of the chain
            continued = set()
            for k, (start, length, at) in enumerate(own):
                best, first, previous = length, start, None
                for j in range(k - 1, -1, -1):
                    earlier, size, there = own[j]
                    if start - earlier - size > MAX_GAP:
                        break
                    both = max(0, earlier + size - start, there + size - at)
                    if earlier <= start and there <= at and both < length \
                            and chains[j][0] + length - both > best:
                        best, first, previous = chains[j][0] + length - both, chains[j][1], j
                chains.append((best, first))
                continued.add(previous)
            found += [(first, own[k][0] + own[k][1], name, covered)
                      for k, (covered, first) in enumerate(chains) if k not in continued]
        return found

    def share(self, span: tuple) -> float:
        """The share of its template's words that a span covers."""
        return span[3] / len(self.templates[span[2]])

    def best_spans(self, spans: list[tuple]) -> list[tuple]:
        """The spans that cover enough of their template, without those that a better one overlaps."""
        kept: list[tuple] = []
        whole = [x for x in spans if self.share(x) >= MIN_COVERAGE]
        for span in sorted(whole, key=lambda x: (-self.share(x), -x[3], x)):
            at = bisect(kept, span)
            if (not at or kept[at - 1][1] <= span[0]) and (at == len(kept) or span[1] <= kept[at][0]):
                kept.insert(at, span)
        return kept


def scan_text(automaton: LicenceAutomaton, text: str | None) -> tuple:
    """Counts, places, labels and spans of one text."""
    words = words_of(text)
    places, runs = automaton.runs(words)
    spans = automaton.spans(runs)
    whole = automaton.best_spans(spans)
    base = sorted({label for _, label in places})
    labels = sorted({*base, *(s[2] for s in whole)})
    starts = [start for start, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(base), ",".join(labels), 1.0 if places else max(map(automaton.share, spans), default=0.0),
            ",".join(f"{name}:{start}:{end}" for start, end, name, _ in whole))


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence phrases, labels and template spans of every text."""
    automaton = LicenceAutomaton(phrases, templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [re.match(r"\s*(\w+)", part)[1] for part in SCHEMA.split(",")]
        types = [pa.int64()] * 5 + [pa.string(), pa.string(), pa.float64(), pa.string()]
        for batch in batches:
            rows = [(doc.as_py(), *scan_text(automaton, text.as_py()))
                    for doc, text in zip(batch.column(0), batch.column(1), strict=True)]
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                  names=names)

    return docs.select(docs[id_column].cast("bigint").alias("doc_id"),
                       docs[text_column].cast("string").alias("text")).mapInArrow(run, SCHEMA)


def read_templates(spark: SparkSession, folder: str) -> dict[str, str]:
    """Whole licence texts from a folder of files, to be used as templates under the files' names.

    They are sent to every task, so the folder should hold licences, not the files to scan.
    """
    name = F.regexp_extract(F.input_file_name(), r"([^/]+?)(\.[^./]*)?$", 1)
    return {r["name"]: r["value"] for r in
            spark.read.text(folder, wholetext=True).select(name.alias("name"), "value").collect()}


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan every document of the table for licence notices."""
    return scan(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels",
        F.round("score", 4).alias("score"), "spans")
