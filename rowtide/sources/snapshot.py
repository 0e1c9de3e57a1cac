"""Snapshot tables expressed as change records, to be replayed before the change log.

Each existing row becomes one record with op `r` at the snapshot position: `key` is the
primary key as a JSON object and `after` the whole row as JSON, with NULLs written as
null, dates as epoch-day integers and single-precision weights as the decimal entered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide import schemas
from rowtide.functions.dates import date_to_days
from rowtide.functions.floats import widen_float
from rowtide.functions.json_codec import encode_json

SNAPSHOT_RECORD_COLUMNS = ["source_table", "op", "seq", "key", "after"]


def wire_columns(entity: schemas.Entity):
    """The entity's snapshot columns in their JSON wire form."""
    cols = []
    for name in entity.columns:
        if entity is schemas.ORDERS and name == "order_date":
            cols.append(date_to_days(name).alias(name))
        elif entity is schemas.PRODUCTS and name == "weight":
            cols.append(widen_float(name).alias(name))
        else:
            cols.append(F.col(name))
    return cols


def cdc_snapshot(snapshot: DataFrame, entity: schemas.Entity) -> DataFrame:
    """One `r` record per snapshot row of `entity`."""
    wire = snapshot.select(*wire_columns(entity))
    return wire.select(F.lit(entity.source_table).alias("source_table"), F.lit("r").alias("op"),
                       F.lit(schemas.SNAPSHOT_SEQ).cast("long").alias("seq"),
                       encode_json(entity.key).alias("key"),
                       encode_json(*entity.columns).alias("after"))
