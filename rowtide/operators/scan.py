"""Running aggregates per key in log order, split so that a hot key never lands in one task.

`running_scan` gives every row the running value of some aggregates over the rows of
its key up to itself: sums, last non-NULL values, minima and maxima, plus the order
value of the key's next row. The plain formulation is one window partitioned by key,
which sends all rows of a key to one task: with one product in a tenth of all orders
that task would hold a tenth of the data. So the scan runs as a two-level prefix scan:

1. Each row gets a bucket, a range of log positions (`seq`). Rows of one key in one bucket
   form a group of bounded size, and groups are hash-partitioned across tasks.
2. Inside each (key, bucket) group a window computes the in-bucket running values.
3. A partial aggregate summarises each (key, bucket); a window over the summaries of a
   key, at most one row per bucket, yields the carry-in from earlier buckets.
4. An equi-join on (key, bucket), one carry row per group, combines the two.

The snapshot position holds one row per source row, all at the same log position. Its
rows are split by tie rank (dimension rows before facts) and then by a hash of the
`spread` column, such as the order number. Rows at one position are unordered among
themselves, so any split into consecutive buckets gives the same results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.schemas import SNAPSHOT_SEQ

# Rows that a bucket is meant to hold, over all keys.
BUCKET_ROWS = 4_000_000


@dataclass(frozen=True)
class ScanLayout:
    """How rows are cut into buckets: at `bounds`, sorted log positions that begin a new one, and
    into `start_parts` parts of the snapshot position. The default is one bucket, for input
    that fits a task."""

    bounds: tuple[int, ...] = ()
    start_parts: int = 1

    @staticmethod
    def plan(log: DataFrame, start_rows: int, bucket_rows: int = BUCKET_ROWS,
             order: str = "seq") -> "ScanLayout":
        """The layout for a log, from quantiles of its positions, so a busy time gets more buckets.

        Reads only the position column; one number for each bucket reaches the driver.
        """
        buckets = -(-log.count() // bucket_rows)
        bounds = []
        if buckets > 1:
            shares = [k / buckets for k in range(1, buckets)]
            bounds = log.agg(F.percentile_approx(order, shares, 20 * max(buckets, 500))).first()[0]
        return ScanLayout(tuple(sorted(set(bounds))), max(1, -(-start_rows // bucket_rows)))

    def bucket(self, position: Column) -> Column:
        """How many bounds lie at or below a position, by binary search."""
        if not self.bounds:
            return F.lit(0).cast("long")
        bounds = F.split(F.lit(",".join(map(str, self.bounds))), ",").cast("array<bigint>")
        steps = [1 << k for k in reversed(range(len(self.bounds).bit_length()))]
        return F.aggregate(
            F.array(*map(F.lit, steps)), F.lit(0),
            lambda at, step: F.when(F.get(bounds, at + step - 1) <= position, at + step).otherwise(at),
        ).cast("long")


_AGGS = ("sum", "last", "min", "max")


@dataclass(frozen=True)
class Agg:
    """One running aggregate: `func` of `column`, written to `out`.

    `inclusive=False` excludes the row itself (the value just before it).
    """

    out: str
    func: str
    column: str
    inclusive: bool = True

    def __post_init__(self):
        if self.func not in _AGGS:
            raise ValueError(f"unknown running aggregate {self.func}")


def _window_agg(agg: Agg, column: Column, window) -> Column:
    if agg.func == "sum":
        return F.sum(column).over(window)
    if agg.func == "last":
        return F.last(column, ignorenulls=True).over(window)
    if agg.func == "min":
        return F.min(column).over(window)
    return F.max(column).over(window)


def _combine(agg: Agg, inner: Column, carry: Column) -> Column:
    if agg.func == "sum":
        return F.when(inner.isNull() & carry.isNull(), None).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0)))
    if agg.func == "last":
        return F.coalesce(inner, carry)
    if agg.func == "min":
        return F.least(inner, carry)
    return F.greatest(inner, carry)


def running_scan(rows: DataFrame, keys: list[str], order: list[str], aggs: list[Agg], *,
                 next_out: str | None = None, tie_rank: str | None = None,
                 spread: str | None = None, layout: ScanLayout = ScanLayout()) -> DataFrame:
    """Add running aggregates over each key's rows in `order` (first column: `seq`).

    Rows whose `order` values tie are mutually unordered; callers make positions
    unique where the result depends on it. `tie_rank` (a small non-negative integer,
    part of `order`) and `spread` split the rows of the snapshot position. Keys must
    not be NULL.
    """
    seq = order[0]
    at_start = F.col(seq) == F.lit(SNAPSHOT_SEQ)
    zero = F.lit(0).cast("long")
    parts = {
        "_rs_range": F.when(at_start, F.lit(-1).cast("long")).otherwise(layout.bucket(F.col(seq))),
        "_rs_rank": F.when(at_start, F.col(tie_rank).cast("long")).otherwise(zero) if tie_rank else zero,
        "_rs_part": F.when(at_start, F.pmod(F.xxhash64(spread), F.lit(layout.start_parts))).otherwise(zero)
        if spread else zero,
    }
    tagged = rows.select("*", *[c.alias(name) for name, c in parts.items()])
    group = [*keys, *parts]

    # In-bucket running values.
    in_running = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    in_before = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner_cols = [_window_agg(a, F.col(a.column), in_running if a.inclusive else in_before)
                  .alias(f"_rs_in_{i}") for i, a in enumerate(aggs)]
    if next_out:
        inner_cols.append(F.lead(seq).over(Window.partitionBy(*group).orderBy(*order))
                          .alias("_rs_in_next"))
    inner = tagged.select("*", *inner_cols)

    # One summary row per (key, bucket), combined across earlier buckets of the key.
    position = F.struct(*[F.col(c) for c in order])
    summary_cols = []
    for i, a in enumerate(aggs):
        c = F.col(a.column)
        if a.func == "sum":
            summary_cols.append(F.sum(c).alias(f"_rs_b_{i}"))
        elif a.func == "last":
            summary_cols.append(F.max_by(c, F.when(c.isNotNull(), position)).alias(f"_rs_b_{i}"))
        elif a.func == "min":
            summary_cols.append(F.min(c).alias(f"_rs_b_{i}"))
        else:
            summary_cols.append(F.max(c).alias(f"_rs_b_{i}"))
    summary_cols.append(F.min(seq).alias("_rs_b_first"))
    summary = tagged.groupBy(*group).agg(*summary_cols)
    bucket_order = Window.partitionBy(*keys).orderBy(*parts)
    earlier = bucket_order.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [_window_agg(a, F.col(f"_rs_b_{i}"), earlier).alias(f"_rs_c_{i}")
                  for i, a in enumerate(aggs)]
    if next_out:
        carry_cols.append(F.lead("_rs_b_first").over(bucket_order).alias("_rs_c_next"))
    carry = summary.select(*group, *carry_cols)

    joined = inner.join(carry, on=group, how="inner")
    out_cols = [_combine(a, F.col(f"_rs_in_{i}"), F.col(f"_rs_c_{i}")).alias(a.out)
                for i, a in enumerate(aggs)]
    if next_out:
        out_cols.append(F.coalesce(F.col("_rs_in_next"), F.col("_rs_c_next")).alias(next_out))
    return joined.select(*[F.col(c) for c in rows.columns], *out_cols)
