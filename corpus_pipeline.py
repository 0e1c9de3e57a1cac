"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. All but the last return
documents with the columns they came with. Every stage's result is written before the next
one reads it, so a lost executor never sets the pipeline back by more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rowtide.llm import exact_dedup, jaccard_join, packing, personal_data, quality_rules
from rowtide.llm.common import read_table, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail a quality rule."""
    return quality_rules.good_documents(docs)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out copies of a text."""
    return exact_dedup.distinct_documents(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out all but one document of each group of similar texts."""
    return jaccard_join.first_of_each_component(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack them; TOKENIZER_DIR names the folder of vocabularies."""
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact duplicates", keep_distinct_texts),
    ("near duplicates", keep_one_of_similar_texts),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
