"""The text operators against brute force, on small rows that include odd ones."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.llm import (
    byte_bpe,
    exact_dedup,
    jaccard_join,
    language_id,
    licenses,
    packing,
    perplexity,
    personal_data,
    quality_rules,
    web_archive,
)
from rowtide.llm.components import Unions

WORDS = "the old river runs past nine quiet mills and under two stone bridges before it turns".split()
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sample_texts() -> list[str | None]:
    """Made-up texts: random ones, near copies, copies, and odd cases."""
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \t\n", "one", "a b c", "  spaced\tout \n", "é \U0001f642 z"]
    for _ in range(25):
        words = [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(rng.choice([30, 60, 200]))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(3)):
            changed = words.copy()
            changed[rng.randrange(len(words))] = "other"
            texts.append(" ".join(changed))
        texts.append("\n ".join(words))
    return [*texts, "again and again " * 40, "same line\nsame line\n" * 5]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with a repeated row, and columns whose names clash with those of results."""
    rows = [(i, t, "x", True) for i, t in enumerate(sample_texts())]
    return spark.createDataFrame([*rows, rows[9]], "doc_id bigint, text string, node string, kept boolean")


@pytest.fixture(scope="module")
def vocabularies() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_quality_measurements(docs):
    found = {r["doc_id"]: r for r in quality_rules.ledger(docs).drop("row").collect()}
    for doc, text in enumerate(sample_texts()):
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        row = found[doc]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_good_documents_keep_their_columns(docs):
    kept = quality_rules.good_documents(docs)
    assert kept.columns == docs.columns
    assert 0 < kept.count() < docs.count()
    rules = quality_rules.ablations(quality_rules.ledger(docs), 2).collect()
    assert {r["rule"] for r in rules} == set(quality_rules.RULES)


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "")].append(r["doc_id"])
    expected = sorted((i, min(g), len(g), hashlib.sha256(t.encode()).hexdigest())
                      for t, g in groups.items() for i in g)
    found = exact_dedup.duplicate_groups(docs).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == expected
    assert sum(r["kept"] for r in found) == len(groups)
    kept = exact_dedup.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(groups)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
@pytest.mark.parametrize("block", [1_000_000, 150])
def test_near_duplicates(docs, monkeypatch, block, width, percent):
    monkeypatch.setattr(jaccard_join, "FAMILY_BLOCK", block)
    sets = {}
    for doc, text in enumerate(sample_texts()):
        words = WORD.findall((text or "").lower())
        sets[doc] = {tuple(words[i:i + width])
                     for i in range(max(1, len(words) - width + 1))} if words else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    found = {(r["doc_id"], r["n_shingles"], r["component_id"])
             for r in jaccard_join.near_duplicates(docs, width, percent).collect()}
    assert found == {(i, len(s), least[i]) for i, s in sets.items()}


def test_long_texts_with_a_common_phrase_do_not_meet():
    rng = np.random.default_rng(5)
    phrase = rng.integers(0, 1 << 63, 5, np.uint64)
    sets = [np.unique(np.concatenate([phrase, rng.integers(0, 1 << 63, 300, np.uint64)]))
            for _ in range(40)]
    keys, owner = jaccard_join.meeting_keys(sets, 80, np.full(jaccard_join.SLOTS, 9, np.uint8))
    own = [set(keys[owner == k].tolist()) for k in range(40)]
    assert sum(bool(a & b) for a, b in combinations(own, 2)) < 0.1 * 40 * 39 / 2


def test_short_texts_with_a_common_line_do_not_meet():
    rng = np.random.default_rng(6)
    line = rng.integers(0, 1 << 63, 12, np.uint64)
    sets = [np.unique(np.concatenate([line, rng.integers(0, 1 << 63, 12, np.uint64)])) for _ in range(60)]
    counts = np.full(jaccard_join.SLOTS, 9, np.uint8)
    counts[jaccard_join.slots_of(line)] = 60
    keys, owner = jaccard_join.meeting_keys(sets, 85, counts, 41)
    own = [set(keys[owner == k].tolist()) for k in range(60)]
    assert not any(a & b for a, b in combinations(own, 2))


@pytest.mark.parametrize("percent", [60, 80, 85])
def test_similar_sets_meet_and_are_connected(percent):
    rng = np.random.default_rng(percent)
    whole = [rng.integers(0, 1 << 63, n, np.uint64) for n in (1, 2, 5, 30, 30, 200)]
    sets = []
    for k in range(90):
        grams = whole[k % 6].copy()
        changed = rng.integers(0, len(grams), int(rng.integers(0, len(grams) // 5 + 1)))
        grams[changed] = rng.integers(0, 1 << 63, len(changed), np.uint64)
        sets.append(np.unique(grams[:len(grams) - int(rng.integers(0, len(grams) // 6 + 1))]))
    counts = np.full(jaccard_join.SLOTS, 9, np.uint8) if percent < 85 else None
    keys, owner = jaccard_join.meeting_keys(sets, percent, counts)
    expected = Unions()
    for a, b in combinations(range(90), 2):
        common = len(np.intersect1d(sets[a], sets[b]))
        if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            expected.join(a, b)
            assert np.isin(keys[owner == a], keys[owner == b]).any()
    similar = jaccard_join.SimilarSets(sets, percent)
    similar.connect()
    assert [similar.unions.find(k) for k in range(90)] == [expected.find(k) for k in range(90)]


def test_a_text_with_two_changed_words_is_left_out(spark):
    words = [f"word{i}" for i in range(100)]
    changed = ["other" if i in (30, 60) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))],
                                 "doc_id bigint, text string")
    assert [r["doc_id"] for r in jaccard_join.first_of_each_component(docs).collect()] == [1]


def test_documents_without_an_id_go_through(spark):
    # Made-up addresses.
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(None, "copy of a text"), (7, "copy of  a text"), (8, "copy of a text"), (None, "alone"),
            (None, "twice"), (None, "twice"), (None, long), (None, long + " end"), (9, long + " last"),
            (None, "write to a.b@example.org")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    distinct = exact_dedup.distinct_documents(docs)
    assert sorted(map(str, distinct.collect())) == sorted(
        str(r) for r in docs.where("text not in ('copy of a text', 'twice')").collect()
        + docs.where("text = 'twice'").limit(1).collect())
    apart = jaccard_join.first_of_each_component(distinct)
    clean = personal_data.redact(apart)
    assert clean.columns == docs.columns
    assert {tuple(r) for r in clean.collect()} == {
        (7, "copy of  a text"), (None, "alone"), (None, "twice"), (9, long + " last"),
        (None, "write to <email>")}


def test_personal_data(spark):
    # Made-up identifiers.
    texts = ["", None, "mail a.b@c.de, call +1 (017) 555-7713 x", "1.2.3.4.5 and 256.1.1.1",
             "4111 1111 1111 1111 or 4111-1111-1111-1112", "é x@y.z.w_q@d.e " * 3, "7" * 20000]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    found = {r["doc_id"]: [(personal_data.KINDS[x["kind"]], x["start"], x["end"]) for x in r["known"]]
             for r in personal_data.find_spans(docs).collect()}
    assert found[0] == found[1] == found[6] == []
    assert found[2] == [("email", 5, 13), ("phone", 20, 37)]
    assert found[3] == [("ip", 0, 7)]
    assert found[4] == [("card", 0, 19)]
    assert found[5][:2] == [("email", 2, 9), ("email", 9, 15)]
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert clean[2] == "mail <email>, call <phone> x"
    assert clean[1] is None


def test_patterns_are_judged_by_known_identifiers(spark):
    # Made-up addresses and numbers.
    rows = [("see page", f"10.0.0.{i}", True) for i in range(5)]
    rows += [("see page", f"{i}", False) for i in range(10)]  # ordinary numbers
    rows += [("log from", f"10.0.1.{i}", True) for i in range(9)] + [("log from", "host7", False)]
    rows += [("sent by", f"10.0.2.{i}", True) for i in range(6)]
    rows += [("sent by", f"host{i}", False) for i in range(3)]
    rows += [("seen at", f"10.0.3.{i}", True) for i in range(40)]
    rows += [("seen at", f"host{i}", False) for i in range(3)]
    tokens = spark.createDataFrame(rows, "pattern string, value string, seed boolean")
    found = {r["pattern"] for r in personal_data.good_patterns(tokens).collect()}
    assert found == {"log from", "sent by", "seen at"}


def test_personal_data_in_a_text_full_of_numbers(spark):
    # Made-up address and numbers.
    text = "10.0.0.1 " + " ".join(map(str, range(100_000))) + " write to a.b@example.org now"
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    known = personal_data.find_spans(docs).first()["known"]
    at = text.index("a.b@")
    assert [tuple(x) for x in known if x["kind"] < 2] == [(0, 1, 8), (at, 0, at + 15)]
    assert personal_data.redact(docs).first()["text"].endswith(" write to <email> now")


def test_licences_against_search():
    automaton = licenses.LicenceAutomaton(licenses.PHRASES, licenses.TEMPLATES)
    rng = random.Random(2)
    words = "under the mit license apache version 2 cc by nc gnu general public x".split()
    for _ in range(500):
        text = [rng.choice(words) for _ in range(60)]
        expected = [(i, label) for label, phrase in licenses.PHRASES.items()
                    for i in range(60) if text[i:i + len(phrase.split())] == phrase.split()]
        assert sorted(automaton.runs([x.encode() for x in text])[0]) == sorted(expected)
    found = licenses.scan_text(automaton, licenses.TEMPLATES["bsd-text"])
    assert found[5] == "bsd-text"
    assert licenses.scan_text(automaton, None)[:4] == (0, 0, None, None)


@pytest.mark.parametrize(("text", "labels"), [
    ("This work is licensed under a Creative Commons Attribution 4.0 licence", "cc-by"),
    ("Licensed under a Creative Commons Attribution-ShareAlike 4.0 licence", "cc-by-sa"),
    ("Licensed under a Creative Commons Attribution-NonCommercial 4.0 licence", "cc-by-nc"),
    ("Licensed under a Creative Commons Attribution-NoDerivatives 4.0 licence", "cc-by-nd"),
    ("Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence", "cc-by-nc-sa"),
    ("Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives", "cc-by-nc-nd"),
    *((licenses.TEMPLATES[x], x) for x in licenses.TEMPLATES),
])
def test_licences_with_a_common_beginning(text, labels):
    automaton = licenses.LicenceAutomaton(licenses.PHRASES, licenses.TEMPLATES)
    assert licenses.scan_text(automaton, text)[5] == labels


def test_templates_from_a_folder(spark, tmp_path):
    # Made-up licence texts.
    texts = {"house-1.0": "Do as you like\nbut keep this notice in all copies", "other": "Ask us first by letter"}
    for name, text in texts.items():
        (tmp_path / f"{name}.txt").write_text(text)
    templates = licenses.read_templates(spark, str(tmp_path))
    assert templates == texts
    docs = spark.createDataFrame([(1, "x " + texts["house-1.0"].upper()), (2, "do as you like")], "doc_id int, text string")
    assert [r["labels"] for r in licenses.scan(docs, {}, templates).orderBy("doc_id").collect()] == ["house-1.0", ""]


def test_every_template_gets_its_own_runs():
    templates = {"long": "x a b c d e f g h", "short": "b c d", "twice": "a b c q a b c d"}
    automaton = licenses.LicenceAutomaton({}, templates)
    rng = random.Random(6)
    for _ in range(300):
        text = [rng.choice("abcdefgq") if rng.random() < 0.3 else "abcdefgh"[i % 8] for i in range(40)]
        expected = set()
        for name, words in ((n, t.split()) for n, t in templates.items()):
            for i in range(40):
                for at in range(len(words)):
                    n = 0
                    while i + n < 40 and at + n < len(words) and text[i + n] == words[at + n]:
                        n += 1
                    if n >= licenses.MIN_RUN and not (i and at and text[i - 1] == words[at - 1]):
                        expected.add((i, n, name, at))
        runs = automaton.runs([x.encode() for x in text])[1]
        assert len(runs) == len(expected) and set(runs) == expected


def test_bpe_equals_the_tokenizers_library(spark, docs, vocabularies):
    from tokenizers import Tokenizer

    path = f"{vocabularies}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    texts = [x or "" for x in sample_texts()] + ["a<|endoftext|> b", "  x   y \n  z ", "x" * 999, "\n "]
    bpe = byte_bpe.PairIndexBpe(path)
    for text, ids in zip(texts, bpe.encode_block(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert bpe.decode(ids).decode() == text
    again = byte_bpe.decode(byte_bpe.encode(docs, path), path)
    assert sorted(r["text"] for r in again.collect()) == sorted(r["text"] or "" for r in docs.collect())


def test_packing(docs, vocabularies):
    from tokenizers import Tokenizer

    path, size = f"{vocabularies}/word_bpe_49k.json", 64
    library = Tokenizer.from_file(path)
    found = packing.pack_documents(docs.dropDuplicates(["doc_id"]), path, size).toPandas()
    for doc, pieces in found.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        text = sample_texts()[doc] or ""
        assert ids == [*library.encode(text, add_special_tokens=False).ids, packing.END_ID]
        assert [len(x) // 4 for x in pieces.ids] == pieces.length.tolist()
    found = packing.pack_documents(docs, path, size).toPandas()
    lengths = found.groupby("doc_id").length.sum().to_dict()
    for doc, text in enumerate(sample_texts()):
        copies = 2 if doc == 9 else 1
        assert lengths[doc] == copies * (1 + len(library.encode(text or "", add_special_tokens=False).ids))
    for _, row in found.sort_values("offset").groupby("sequence_id"):
        assert row.offset.tolist() == [0, *row.length.cumsum()[:-1]]
        assert row.length.sum() <= size
    assert found.sequence_id.nunique() <= 1.05 * found.length.sum() / size + 1


def test_web_archive(spark, tmp_path):
    bodies = ["x" * 99, "x" * 99, "é" * 60, None, "é" * 60, "", "é" * 60]
    urls = [None if i == 2 else f"http://host/{i}" for i in range(len(bodies))]
    table = [*zip(range(len(bodies)), urls, bodies, strict=True)]
    pages = spark.createDataFrame([*table, table[2], table[4], (None, "http://lost", "x")],
                                  "page_id bigint, url string, html string")
    folder = str(tmp_path / "archives")
    index = web_archive.write_archives(pages, folder)
    records = sorted(tuple(r) for r in web_archive.read_records(index, folder).collect())
    want = []
    for page, url, body in [*table, table[2], table[4]]:
        data, revisit = (body or "").encode(), page in (4, 6)
        want.append((page, url, hashlib.sha256(data).hexdigest(), None if revisit else data,
                     "revisit" if revisit else "response", 2 if revisit else None))
    assert records == sorted(want)
    back = sorted(tuple(r) for r in web_archive.read_pages(index, folder).collect())
    assert back == sorted((page, url, body or "") for page, url, body in [*table, table[2], table[4]])
    assert web_archive.read_pages(web_archive.write_archives(pages.limit(0), folder), folder).count() == 0


def test_archived_pages_state_what_was_read(spark, tmp_path):
    bodies = ["é" * 60, "short", "é" * 60, None]
    spark.createDataFrame([*enumerate(bodies)], "page_id bigint, html string").selectExpr(
        "page_id", "'u' as url", "html").write.parquet(str(tmp_path / "pages.parquet"))
    found = sorted(map(tuple, web_archive.archived_pages(spark, str(tmp_path)).collect()))
    digests = [hashlib.sha256((b or "").encode()).hexdigest() for b in bodies]
    assert found == [(0, 120, digests[0], "response", None), (1, 5, digests[1], "response", None),
                     (2, 120, digests[2], "revisit", 0), (3, 0, digests[3], "response", None)]


def test_language_on_held_out_texts(spark):
    common = {"en": "the and of that with this from which", "de": "der und die nicht mit sich auch eine",
              "fr": "le les des une dans pour qui avec", "es": "el los las una para que por como"}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(common[lang].split()) for _ in range(30)), lang)
            for i, lang in enumerate([*common] * 40)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "12 34", "en"), (902, "½ ² ① Ⅷ _", None)],
                                 "doc_id bigint, text string, lang string")
    model = language_id.train(docs.where("doc_id % 4 < 4 and doc_id < 80"))
    found = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows if i >= 80)
    assert {found[i]["lang_pred"] for i in (900, 901, 902)} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_perplexity_rejects_noise(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(WORDS) for _ in range(60)) for _ in range(80)]
    noise = ["".join(chr(rng.randrange(33, 126)) for _ in range(300)) for _ in range(5)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*texts, *noise, None, ""])],
                                 "doc_id bigint, text string, lang string")
    judged = perplexity.judge(docs, docs.where("doc_id < 50").select("doc_id"))
    assert {r["doc_id"] for r in judged.where("kept").collect()} == set(range(80))


def test_empty_tables(docs, vocabularies):
    none = docs.where(F.lit(False)).withColumn("lang", F.lit("en"))
    for result in (quality_rules.good_documents(none), exact_dedup.duplicate_groups(none),
                   jaccard_join.near_duplicates(none), personal_data.redact(none), licenses.scan(none),
                   packing.pack_documents(none, f"{vocabularies}/word_bpe_49k.json"),
                   perplexity.judge(none, none), language_id.identify(none, language_id.train(none))):
        assert result.count() == 0
