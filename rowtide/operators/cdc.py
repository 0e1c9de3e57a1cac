"""Operators on raw change records: dedup, unwrap, routing, scans and decoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide import schemas
from rowtide.functions.json_codec import json_long_field, with_decoded


def dedup_by_seq(records: DataFrame) -> DataFrame:
    """One row per seq.

    Repeated deliveries are identical in every column, so a distinct over the
    projected columns equals keeping any copy per seq. A distinct plans as a hash
    aggregate with a map-side partial step, which collapses a block delivered many
    times before the shuffle.
    """
    return records.distinct()


def captured(records: DataFrame, tables=schemas.CAPTURED_TABLES) -> DataFrame:
    """Records of the captured tables only (exact, case-sensitive names)."""
    return records.where(F.col("source_table").isin(list(tables)))


def cdc_unwrap(records: DataFrame) -> DataFrame:
    """New row states: deletes and records without an `after` value are dropped."""
    return (records.where((F.col("op") != "d") & F.col("after").isNotNull())
            .select("seq", "source_table", "after"))


def route_tables(records: DataFrame, include=schemas.CAPTURED_TABLES,
                 prefix: str = "shopdb") -> DataFrame:
    """Per-table logs of a multiplexed log: `topic` = prefix.source_table, others dropped."""
    return (records.where(F.col("source_table").isin(list(include)))
            .select(F.concat_ws(".", F.lit(prefix), F.col("source_table")).alias("topic"),
                    "seq", "op", "key", "after"))


def log_scan(records: DataFrame, source_table: str, from_seq: int | None = None) -> DataFrame:
    """Raw records of one table from a position on; both filters reach the Parquet scan."""
    condition = F.col("source_table") == F.lit(source_table)
    if from_seq is not None:
        condition = condition & (F.col("seq") >= F.lit(from_seq))
    return records.where(condition).select("seq", "op", "key", "after", "source_ts", "captured_at")


def decode_entity(records: DataFrame, entity: schemas.Entity) -> DataFrame:
    """Decode the insert and update records of one table with its declared wire schema.

    Returns seq, op, after, the typed columns and `decodes`; dates stay day counts.
    """
    rows = (records.where((F.col("source_table") == entity.source_table)
                          & F.col("op").isin("c", "u"))
            .select("seq", "op", "after"))
    return (with_decoded(rows, "after", entity.wire_schema, "_v", "decodes")
            .select("seq", "op", "after", "decodes",
                    *[F.col("_v").getField(c).alias(c) for c in entity.columns]))


def key_id(key_text: Column, entity: schemas.Entity) -> Column:
    """The primary key value carried in a record's JSON key."""
    return json_long_field(key_text, entity.key)
