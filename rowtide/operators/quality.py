"""Source constraints as table-wide checks: NOT NULL and length, uniqueness, generated
keys, and the greedy acceptance a database applies when rows arrive one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.aggregates import number_rows
from rowtide.operators.hot_keys import HotKeys
from rowtide.session import work_root


def check_columns(df: DataFrame, key: str, required: list[str], max_length: int) -> DataFrame:
    """One row per row and column that is NULL (`null`) or longer than `max_length`
    characters (`too_long`). Lengths count Unicode characters, not bytes."""
    problems = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(F.col(c).isNull(), F.lit("null"))
                 .when(F.char_length(c) > max_length, F.lit("too_long")).alias("problem"))
        for c in required])
    return (df.select(key, F.explode(problems).alias("p"))
            .where(F.col("p.problem").isNotNull())
            .select(key, "p.column_name", "p.problem"))


def check_unique(rows: DataFrame, columns: list[str], flag: str) -> DataFrame:
    """Values held by two or more rows, with at least one row where `flag` is true.

    Each column is checked on its own; `value` is the value as text.
    """
    frames = [rows.where(F.col(c).isNotNull()).select(
        F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), flag)
        for c in columns]
    values = frames[0]
    for frame in frames[1:]:
        values = values.unionByName(frame)
    return (values.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows"), F.max(F.col(flag).cast("int")).alias("_any"))
            .where((F.col("rows") >= 2) & (F.col("_any") == 1))
            .select("column_name", "value", "rows"))


def check_foreign_key(child: DataFrame, parent_keys: DataFrame, column: str) -> DataFrame:
    """Child rows whose non-NULL `column` has no parent (parent_keys has that column)."""
    child = child.where(F.col(column).isNotNull())
    hot = HotKeys.find(child, column)
    return (hot.deal(child, column, F.struct(*child.columns))
            .join(hot.copy(parent_keys.distinct(), column), [column, "part"], "left_anti")
            .select(*child.columns))


def assign_keys(df: DataFrame, key: str, order: str, floor: DataFrame) -> DataFrame:
    """Give rows with a NULL `key` consecutive keys above `floor`'s single value `m`.

    Rows without a key are numbered in `order` by a distributed numbering (no global
    window); the floor is one number, read once and added as a literal.
    """
    m = floor.first()["m"]
    missing = number_rows(df.where(F.col(key).isNull()), [F.col(order).asc()], "_n")
    assigned = missing.select(
        *[(F.lit(m) + F.col("_n")).cast("long").alias(key) if c == key else F.col(c)
          for c in df.columns])
    return df.where(F.col(key).isNotNull()).unionByName(assigned)


def greedy_unique_accept(lines: DataFrame, order: str, unique: list[str]) -> DataFrame:
    """Accept lines in `order`, skipping any whose value in a `unique` column equals that
    of an earlier accepted line (NULLs never clash). Returns `order`, `accepted`, and
    `clash`: the first unique column that made a line lose.

    Row-at-a-time acceptance is sequential, but it decomposes into rounds. A line still
    alive (undecided or accepted) that comes first among the alive lines of every group
    it belongs to is accepted; an undecided line behind an accepted line of one of its
    groups is rejected. The first undecided line is always decided, and usually almost
    all are in the first round. Group minima are partial aggregations, and each round
    is checkpointed to the shared folder to keep the lineage short.
    """
    work_root(lines.sparkSession)
    state = lines.select(order, *unique, F.lit("u").alias("_status"),
                         F.lit(None).cast("string").alias("_clash")).checkpoint(eager=True)
    while state.where(F.col("_status") == "u").limit(1).count() > 0:
        alive = state.where(F.col("_status") != "r")
        decided = state
        for c in unique:
            firsts = (alive.where(F.col(c).isNotNull()).groupBy(c)
                      .agg(F.min(order).alias(f"_first_{c}"),
                           F.min(F.when(F.col("_status") == "a", F.col(order))).alias(f"_won_{c}")))
            decided = decided.join(firsts, c, "left")
        undecided = F.col("_status") == "u"
        first_everywhere = F.lit(True)
        beaten = F.lit(None).cast("string")
        for c in reversed(unique):
            first_everywhere = first_everywhere & (F.col(c).isNull()
                                                   | (F.col(f"_first_{c}") == F.col(order)))
            beaten = F.when(F.col(f"_won_{c}") < F.col(order), F.lit(c)).otherwise(beaten)
        status = (F.when(~undecided, F.col("_status"))
                  .when(beaten.isNotNull(), F.lit("r"))
                  .when(first_everywhere, F.lit("a"))
                  .otherwise(F.lit("u")))
        clash = F.coalesce(F.col("_clash"), F.when(undecided, beaten))
        state = decided.select(order, *unique, status.alias("_status"),
                               clash.alias("_clash")).checkpoint(eager=True)
    return state.select(order, (F.col("_status") == "a").alias("accepted"),
                        F.col("_clash").alias("clash"))
