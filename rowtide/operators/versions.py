"""Validity ranges of a row's successive states, for point-in-time lookups.

Each record of a key opens a version valid from its position up to the key's next
record (NULL for the current one). The version's columns are the running last
non-NULL values, so a record that sets a column to NULL keeps the earlier value and a
record that changes nothing still opens a version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.scan import Agg, ScanLayout, running_scan


def version_ranges(records: DataFrame, key: str, columns: list[str], order: str = "seq",
                   layout: ScanLayout = ScanLayout()) -> DataFrame:
    """key, valid_from_seq, valid_to_seq and the filled-forward columns, one row per record."""
    rows = records.where(F.col(key).isNotNull()).select(key, order, *columns)
    renamed = rows.select(F.col(key), F.col(order), *[F.col(c).alias(f"_v_{c}") for c in columns])
    scanned = running_scan(renamed, [key], [order], [Agg(c, "last", f"_v_{c}") for c in columns],
                           next_out="valid_to_seq", layout=layout)
    return scanned.select(key, F.col(order).alias("valid_from_seq"), "valid_to_seq", *columns)
