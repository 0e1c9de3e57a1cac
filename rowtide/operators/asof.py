"""Point-in-time (as-of) lookup of a dimension's state for each fact.

A fact sees the dimension's state as of its own log position: per column, the last
non-NULL value among the key's dimension records before it, where dimension records
at the same position come first. Later dimension changes never revise a fact.

Facts and dimension records are tagged and unioned, and a running "last non-NULL"
scan over each key carries the dimension columns forward to the facts. The scan is
split by log range (see `running_scan`), so a key referenced by a large share of the
facts is spread over many tasks. Facts without a key skip the scan: they see nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.scan import Agg, ScanLayout, running_scan

_FACT = "_asof_fact"
_KNOWN = "_asof_known"


def asof_lookup(facts: DataFrame, dims: DataFrame, *, fact_key: str, dim_key: str,
                columns: dict[str, str], known: str | None = None, order: str = "seq",
                spread: str | None = None, layout: ScanLayout = ScanLayout()) -> DataFrame:
    """Facts with dimension state as of each fact.

    `columns` maps output names to dimension columns. `known` names an optional
    boolean output that is true when the key had any dimension record before the fact.
    Both inputs carry the position column `order`. `spread` names a whole-number
    column by which a hot key's facts at the snapshot position are split.
    """
    dim_cols = list(columns.values())
    outs = list(columns.keys()) + ([known] if known else [])
    fact_fields = facts.columns

    dim_rows = dims.where(F.col(dim_key).isNotNull()).select(
        F.col(dim_key).alias("_asof_key"), F.col(order).alias("_asof_pos"),
        F.lit(0).alias("_asof_tier"), F.lit(None).cast("long").alias("_asof_spread"),
        *[F.col(c).alias(f"_asof_d{i}") for i, c in enumerate(dim_cols)],
        F.lit(True).alias(_KNOWN), F.lit(None).cast(facts.select(
            F.struct(*fact_fields).alias(_FACT)).schema[_FACT].dataType).alias(_FACT))
    keyed = facts.where(F.col(fact_key).isNotNull())
    fact_rows = keyed.select(
        F.col(fact_key).alias("_asof_key"), F.col(order).alias("_asof_pos"),
        F.lit(1).alias("_asof_tier"),
        (F.col(spread) if spread else F.lit(None)).cast("long").alias("_asof_spread"),
        *[F.lit(None).cast(dims.schema[c].dataType).alias(f"_asof_d{i}")
          for i, c in enumerate(dim_cols)],
        F.lit(None).cast("boolean").alias(_KNOWN), F.struct(*fact_fields).alias(_FACT))

    aggs = [Agg(out, "last", f"_asof_d{i}") for i, out in enumerate(columns.keys())]
    if known:
        aggs.append(Agg(known, "last", _KNOWN))
    scanned = running_scan(dim_rows.unionByName(fact_rows), ["_asof_key"],
                           ["_asof_pos", "_asof_tier"], aggs, tie_rank="_asof_tier",
                           spread="_asof_spread", layout=layout)
    matched = scanned.where(F.col("_asof_tier") == 1).select(
        *[F.col(_FACT).getField(c).alias(c) for c in fact_fields], *outs)
    if known:
        matched = matched.withColumn(known, F.coalesce(F.col(known), F.lit(False)))

    unkeyed = facts.where(F.col(fact_key).isNull()).select(
        *fact_fields,
        *[F.lit(None).cast(dims.schema[c].dataType).alias(o) for o, c in columns.items()],
        *([F.lit(False).alias(known)] if known else []))
    return matched.unionByName(unkeyed)
