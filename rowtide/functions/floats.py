"""Widening single-precision values to double without inventing digits.

A float read straight into a double shows its binary expansion (2.56 becomes
2.559999942779541). The value a person entered is the shortest decimal that reads
back as the same float, which needs at most 9 significant digits. `shortest_decimal`
tries 1..9 significant digits in order and keeps the first that round-trips; the
search is a fixed chain of JVM expressions, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_FLOAT_DIGITS = 9


def shortest_decimal_text(value: Column) -> Column:
    """Shortest scientific-notation text that reads back as the same float."""
    as_double = value.cast("double")
    candidates = []
    for digits in range(1, _MAX_FLOAT_DIGITS + 1):
        text = F.format_string(f"%.{digits - 1}e", as_double)
        candidates.append(F.when(text.cast("float") == value, text))
    return F.when(value.isNull() | F.isnan(value), None).otherwise(F.coalesce(*candidates))


def widen_float(value: Column | str) -> Column:
    """Double equal to the shortest decimal of a float column; NULL stays NULL."""
    column = F.col(value) if isinstance(value, str) else value
    return shortest_decimal_text(column).cast("double")


def widen_types(df, float_columns: list[str]):
    """Widen the named float columns of a DataFrame to doubles, keeping their decimals."""
    return df.withColumns({c: widen_float(c) for c in float_columns})
