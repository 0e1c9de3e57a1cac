"""Quality rules as a ledger of measurements and failure bits.

Every rule is evaluated once per document. The ledger keeps what was measured and one
bit per failed rule, so a new policy (a set of rules, under a version) or an ablation
(what would leaving out a rule change?) needs only bit operations on the stored ledger.
All steps are built-in SQL functions.

Defined results: a null or empty text has no words and fails `too_short`; repeated rows
each get their own ledger row; an empty table gives an empty ledger. Only the id and text
columns are read, so other columns can have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.common import SPACE_PATTERN, bind, read_table, whole_text

# Rules in bit order. Each is a SQL condition on the measurements that a bad text meets.
RULES = {
    "too_short": "n_words < 50",
    "repeats_itself": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "20 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 5 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "shouting": "2 * n_capitals > word_chars",
    "exclaiming": "10 * n_exclamations > n_words",
}
# Policies by version: the rules a text must pass. Versions are never changed, only added.
POLICIES = {
    1: ("too_short", "repeats_itself"),
    2: tuple(RULES),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
            "n_repeat_words", "n_capitals", "n_exclamations")


def policy_mask(version: int) -> int:
    """The bits of the rules in a policy."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def count_repeat_words(words: Column, width: int = 3) -> Column:
    """Words inside a window of `width` words that the text holds twice or more.

    Texts whose window hashes all differ hold none. Otherwise the hashes are sorted with
    their positions in the low bits, so equal windows stand next to each other, and the
    words of such neighbours are compared themselves.
    """

    def of_words(w: Column) -> Column:
        n = F.size(w)
        bits = F.length(F.bin(n)).cast("int")
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1
        hashes = F.transform(F.sequence(F.lit(0), n - width),
                             lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))

        def same(a: Column, b: Column) -> Column:
            at = [x.bitwiseAND(mask).cast("int") for x in (a, b)]
            equal = (F.call_function("shiftright", a, bits)
                     == F.call_function("shiftright", b, bits))
            for k in range(width):
                equal = equal & (F.get(w, at[0] + k) == F.get(w, at[1] + k))
            return F.coalesce(equal, F.lit(False))

        def covered(s: Column) -> Column:
            found = F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1)))
            starts = F.sort_array(F.transform(found, lambda x: x.bitwiseAND(mask)))
            return bind(starts, lambda p: F.aggregate(
                F.transform(p, lambda x, i: F.least(
                    F.coalesce(F.get(p, i + 1) - x, F.lit(width)), F.lit(width)).cast("bigint")),
                F.lit(0).cast("bigint"), lambda a, b: a + b))

        def of_hashes(h: Column) -> Column:
            packed = F.transform(h, lambda x, i: F.call_function("shiftleft", x, bits)
                                 .bitwiseOR(i.cast("bigint")))
            return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint")) \
                .otherwise(bind(F.sort_array(packed), covered))

        return F.when(n < width, F.lit(0).cast("bigint")).otherwise(bind(hashes, of_hashes))

    return bind(words, of_words)


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of measurements per document, with the document itself as `row`."""
    read = docs.select(docs[id_column].alias("doc_id"), whole_text(docs, text_column).alias("text"),
                       F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    split = read.select(
        "doc_id", "text", "row",
        F.array_remove(F.split("text", SPACE_PATTERN), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    left = lambda pattern: F.length(F.regexp_replace("text", pattern, "")).cast("bigint")
    return split.select(
        "doc_id", "row",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        left(r"[^#*$%&|<>]+").alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        count_repeat_words(F.col("words")).alias("n_repeat_words"),
        left(r"[^A-Z]+").alias("n_capitals"),
        left(r"[^!]+").alias("n_exclamations"))


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measurements and `failures`, the bits of the failed rules, for every document.

    Select what is to be stored; `row` holds the whole document.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in
            enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs, id_column, text_column).withColumn("failures", failed)


def apply_policy(entries: DataFrame, version: int) -> DataFrame:
    """Add `kept`: no rule of the policy failed."""
    return entries.withColumn("kept", F.col("failures").bitwiseAND(policy_mask(version)) == 0)


def ablations(entries: DataFrame, version: int) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many it alone rejects."""
    mask = policy_mask(version)
    counts = entries.groupBy(F.col("failures").bitwiseAND(mask).alias("failed")).count()
    rules = [F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).alias("bit"))
             for bit, name in enumerate(RULES) if name in POLICIES[version]]
    return (counts.withColumn("r", F.explode(F.array(*rules)))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))
                       .otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count"))
                       .otherwise(0)).alias("n_only_this")))


def good_documents(docs: DataFrame, version: int = 2) -> DataFrame:
    """The documents that pass a policy, with all their columns."""
    return apply_policy(ledger(docs), version).where("kept").select("row.*")


def document_quality(spark: SparkSession, sf_dir: str, version: int = 2) -> DataFrame:
    """Judge every document of the table under the newest policy."""
    base = policy_mask(1)
    return apply_policy(ledger(read_table(spark, sf_dir, "documents")), version).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failures").bitwiseAND(base) != 0).alias("base_failed"), "kept",
        "n_lines", "n_capitals", "n_exclamations", "failures")
