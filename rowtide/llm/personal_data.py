"""Personal data: known formats first, then identifiers found by the words before them.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their format.
These seeds show which words people write before an identifier. Every token with a digit
is an instance of the pattern of words before it; patterns and instances form a graph that
is scored in rounds, in which a pattern is as good as its instances, and an instance without
a known format as good as the other patterns that it occurs with. Most instances of a pattern
must have a known format. The other instances of the patterns that end up with a high score
are reported too, as kind `id`, though no format describes them.

All steps are built-in SQL functions.

Defined results: a null or empty text has no spans. Repeated rows each get their own result.
Only the id and text columns are read; `redact` returns all columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.common import SPACE_PATTERN, bind, read_table, stored, whole_text

KINDS = ("email", "ip", "card", "phone", "id")
# The groups at the front let a match begin only where a run of its characters does, or where
# the match before ended. Possessive quantifiers keep the time in proportion to the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TOKEN_WITH_DIGIT = (r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D0-9]*+[0-9])[^\x20\x09-\x0D]++")
UP_TO_255 = "^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"

ROUNDS = 3
MIN_SEEDS = 5        # different known identifiers that a pattern must have led to
MIN_SHARE = 0.5      # share of known identifiers among all that it led to
MIN_SCORE = 0.8
CONTEXT_CHARS = 80   # how far before a token its pattern may begin
BLOCK = 256          # results that are put together at once
_SPAN = "start int, kind int, end int, value string, lead string"


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""

    def doubled(x: Column, i: Column) -> Column:
        twice = 2 * x
        return F.when(i % 2 == 0, x).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    reverse = F.reverse(digits)
    values = F.transform(F.sequence(F.lit(1), F.length(digits)),
                         lambda i: reverse.substr(i, F.lit(1)).cast("int"))
    return F.aggregate(F.transform(values, doubled), F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is one."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda x: x.rlike(UP_TO_255))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def valid_match(kind: str):
    """`is_valid` for spans of one kind."""
    return lambda span: is_valid(kind, span["value"])


def running(items: Column, step, result: str) -> Column:
    """The results of `step(at, item)` for all items in order; `at` is 0 at first.

    `step` returns the next `at` and a result of type `result`. Results are gathered in
    blocks, since adding each to one growing array takes too long for very many items.
    """

    def of_item(state: Column, item: Column) -> Column:
        at, found = step(state["at"], item)
        return F.struct(at.alias("at"), F.concat(state["out"], F.array(found)).alias("out"))

    def of_block(state: Column, first: Column) -> Column:
        none = F.struct(state["at"].alias("at"), F.array().cast(f"array<{result}>").alias("out"))
        block = F.aggregate(F.slice(items, first, F.lit(BLOCK)), none, of_item)
        return bind(block, lambda x: F.struct(
            x["at"].alias("at"), F.concat(state["out"], F.array(x["out"])).alias("out")))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{result}>>").alias("out"))
    firsts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(BLOCK))) \
        .otherwise(F.array().cast("array<int>"))
    return F.flatten(F.aggregate(firsts, none, of_block, lambda state: state["out"]))


def matches(text: Column, pattern: str, kind: int) -> Column:
    """All matches as spans in code points; `lead` is the text since the match before."""

    def locate(both: Column) -> Column:
        def step(at: Column, pair: Column) -> tuple[Column, Column]:
            start = at + F.length(pair["lead"])
            end = start + F.length(pair["value"])
            return end, F.struct(
                start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                pair["value"].alias("value"), F.right(pair["lead"], F.lit(CONTEXT_CHARS)).alias("lead"))

        pairs = F.transform(both["found"], lambda value, i: F.struct(
            value.alias("value"), F.get(both["between"], i).alias("lead")))
        return bind(pairs, lambda x: running(x, step, f"struct<{_typed(_SPAN)}>"))

    return bind(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                         F.split(text, pattern, -1).alias("between")), locate)


def _typed(fields: str) -> str:
    return ", ".join(": ".join(x.split()) for x in fields.split(","))


def known_formats(text: Column) -> Column:
    """Spans of all valid matches, by start and then kind."""
    none = F.array().cast(f"array<struct<{_typed(_SPAN)}>>")
    found = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        sign = {"email": text.contains("@"), "phone": text.contains("+")}.get(kind, text.rlike("[0-9]"))
        found.append(F.when(sign, F.filter(matches(text, pattern, number), valid_match(kind)))
                     .otherwise(none))
    return F.sort_array(F.concat(*found))


def locate(docs: DataFrame) -> DataFrame:
    """doc_id, body (a hash of the text), the known spans, and all tokens with a digit.

    `pattern` holds the two words before a token; `#` stands for the token before it.
    """
    none = F.array().cast(f"array<struct<{_typed(_SPAN)}>>")
    text = F.col("text")
    spans = docs.select("doc_id", F.xxhash64(text).alias("body"), known_formats(text).alias("known"),
                        F.when(text.rlike("[0-9]"), matches(text, TOKEN_WITH_DIGIT, len(PATTERNS)))
                        .otherwise(none).alias("tokens"))

    def pattern(lead: Column) -> Column:
        words = F.array_remove(F.split(F.lower(F.concat(F.lit("# "), lead)), SPACE_PATTERN), "")
        return F.array_join(F.slice(words, F.greatest(F.size(words) - 1, F.lit(1)), 2), " ")

    tokens = F.transform("tokens", lambda t: F.struct(
        t["start"].alias("start"), t["kind"].alias("kind"), t["end"].alias("end"),
        t["value"].alias("value"), pattern(t["lead"]).alias("pattern"),
        F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])).alias("seed")))
    short = F.transform("known", lambda k: F.struct(*[k[x].alias(x) for x in ("start", "kind", "end")]))
    return spans.select("doc_id", "body", short.alias("known"), tokens.alias("tokens"))


def good_patterns(tokens: DataFrame) -> DataFrame:
    """The patterns that lead to identifiers, from rows (pattern, value, seed)."""
    edges = stored(tokens.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "pattern-graph")
    # Patterns without enough seeds can't qualify, nor can instances gain from them.
    seeds = F.count_if("seed")
    able = edges.groupBy("pattern").agg(seeds.alias("seeds"), F.count("*").alias("n")) \
        .where((F.col("seeds") >= MIN_SEEDS) & (F.col("seeds") >= MIN_SHARE * F.col("n"))) \
        .select("pattern")
    edges = stored(edges.join(able, "pattern"), "pattern-graph")
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("trust"))
        linked = edges.join(patterns, "pattern")
        values = linked.groupBy("value").agg(F.sum("trust").alias("total"), F.count("*").alias("n")) \
            .where("n > 1")
        others = (F.col("total") - F.col("trust")) / (F.col("n") - 1)
        scored = linked.join(values, "value", "left").select("pattern", "value", "seed", F.when(
            F.col("seed"), 1.0).otherwise(F.coalesce(others, F.lit(0.0))).alias("score"))
    return (scored.groupBy("pattern").agg(F.avg("score").alias("trust"))
            .where(F.col("trust") >= MIN_SCORE).select("pattern"))


def discover(located: DataFrame) -> DataFrame:
    """doc_id, body and `more`, the spans that good patterns lead to. `located` must be stored."""
    tokens = located.select("doc_id", "body", F.inline("tokens"))
    return (tokens.where("not seed").join(good_patterns(tokens), "pattern")
            .groupBy("doc_id", "body").agg(F.collect_set(F.struct("start", "kind", "end")).alias("more")))


def find_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, body, and the `known` and all `spans` as (start, kind, end) in order."""
    read = docs.select(docs[id_column].cast("bigint").alias("doc_id"),
                       whole_text(docs, text_column).alias("text"))
    located = stored(locate(read), "located-identifiers")
    every = F.sort_array(F.concat("known", F.coalesce("more", F.expr("slice(known, 1, 0)"))))
    more = discover(located).withColumnsRenamed({"doc_id": "_doc", "body": "_body"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("body") == F.col("_body"))
    return located.drop("tokens").join(more, same, "left").select(
        "doc_id", "body", "known", every.alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind, as in `<email>`."""
    names = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])
    # Most documents have no spans; only the others are joined.
    spans = (find_spans(docs).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_doc"), F.col("body").alias("_body"), F.col("spans").alias("_spans"))
        .dropDuplicates(["_doc", "_body"]))
    text = whole_text(docs)

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        # A span that begins inside the one before only moves the end.
        part = F.when(x["start"] >= at, F.concat(
            F.col("text").substr(at + 1, x["start"] - at), F.get(names, x["kind"])))
        return F.greatest(at, x["end"]), F.coalesce(part, F.lit(""))

    rest = F.col("text").substr(F.array_max(F.col("_spans.end")) + 1, F.length("text"))
    clean = F.concat(F.array_join(running(F.col("_spans"), step, "string"), ""), rest)
    same = docs["doc_id"].eqNullSafe(F.col("_doc")) & (F.xxhash64(text) == F.col("_body"))
    joined = docs.join(spans, same, "left")
    return joined.select(*[
        F.when(F.col("_body").isNull(), docs[c]).otherwise(clean).alias(c) if c == "text" else docs[c]
        for c in docs.columns])


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the personal data in every document of the table."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
    kinds = F.transform("known", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{kind}")
              for k, kind in enumerate(KINDS[:-1])]
    return find_spans(read_table(spark, sf_dir, "documents")).select(
        "doc_id", *counts, F.sha2(written("known"), 256).alias("base_sha256"),
        written("spans").alias("spans"))
