"""Current-state tables, version histories and upsert mirrors of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowtide import schemas
from rowtide.operators.latest import last_record_by_key, latest_by_key
from rowtide.operators.versions import version_ranges
from rowtide.plans.capture import ShopCapture


def latest_table(capture: ShopCapture, entity: schemas.Entity) -> DataFrame:
    """Each key's last non-NULL value per column over snapshot and records in seq order.

    Deleted rows keep their last state; a NULL never overwrites a value.
    """
    return latest_by_key(capture.states(entity, unique=False), entity.key, entity.value_columns,
                         ["seq"]) \
        .select(*entity.columns)


def customer_latest(capture: ShopCapture) -> DataFrame:
    return latest_table(capture, schemas.CUSTOMERS)


def product_latest(capture: ShopCapture) -> DataFrame:
    return latest_table(capture, schemas.PRODUCTS)


def order_latest(capture: ShopCapture) -> DataFrame:
    return latest_table(capture, schemas.ORDERS)


def mirror_table(capture: ShopCapture, entity: schemas.Entity) -> DataFrame:
    """What an upserting sink holds: the whole row of each key's last record."""
    return last_record_by_key(capture.states(entity, unique=False), entity.key,
                              entity.value_columns, ["seq"]) \
        .select(*entity.columns)


def versions(capture: ShopCapture, entity: schemas.Entity) -> DataFrame:
    """One version per snapshot row or decodable record, with its validity range."""
    return version_ranges(capture.states(entity), entity.key, entity.value_columns,
                          layout=capture.layout)


def product_versions(capture: ShopCapture) -> DataFrame:
    return versions(capture, schemas.PRODUCTS)


def customer_versions(capture: ShopCapture) -> DataFrame:
    return versions(capture, schemas.CUSTOMERS)
