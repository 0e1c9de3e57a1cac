"""JSON decoding with a declared schema, and JSON encoding that keeps NULLs.

A value decodes when it is a JSON object whose declared fields, where present, carry
the declared type: integers for integer columns (a quoted "3 pcs" or 3.5 fails), any
number for a double column, strings for text. Missing fields read as NULL and extra
fields are ignored. Decoding runs in the JVM: `from_json` in permissive mode reads the
values and marks those that do not fit, and the parsed variant shows whether the text is
strict JSON and which type each field has there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt_record"
PARSED = "_parsed"


def _with_corrupt_field(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])


def is_strict(value: Column, variant: Column, schema: T.StructType) -> Column:
    """Whether the text is one JSON object whose declared fields have the declared types.

    `variant` is the text parsed by `try_parse_json`.
    """
    # Start and end are matched apart: one pattern for both walks through all of a long text.
    ok = variant.isNotNull() & value.rlike(r"^\s*\{") & value.rlike(r"\}\s*$")
    for field in schema.fields:
        kind = F.coalesce(F.schema_of_variant(F.try_variant_get(variant, f"$.{field.name}", "variant")),
                          F.lit("VOID"))
        text = isinstance(field.dataType, T.StringType)
        ok = ok & kind.rlike("^(STRING|VOID)$" if text else "^(BIGINT|DOUBLE|FLOAT|DECIMAL.*|VOID)$")
    return F.coalesce(ok, F.lit(False))


def decode_json(value: Column, schema: T.StructType) -> tuple[Column, Column]:
    """Return (decoded struct, decodes flag) for a JSON text column.

    The flag is false for NULL text and for text that is not an object matching the
    schema; the struct is only meaningful where the flag is true.
    """
    parsed = F.from_json(value, _with_corrupt_field(schema),
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD})
    ok = (value.isNotNull() & parsed.isNotNull() & parsed.getField(CORRUPT_FIELD).isNull()
          & is_strict(value, F.try_parse_json(value), schema))
    return parsed, ok


def with_decoded(df: DataFrame, value: str, schema: T.StructType, out: str,
                 ok: str) -> DataFrame:
    """`df` plus the decoded struct `out` and its decodes flag `ok`, parsed once per row.

    Struct and variant come out of a one-element explode: the optimizer cannot copy the
    parsers into later filters and projections through it, so checking every field's type,
    filtering on `ok` and reading several fields does not parse the same text again.
    """
    parsed = F.from_json(F.col(value), _with_corrupt_field(schema),
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD})
    both = F.struct(parsed.alias("row"), F.try_parse_json(F.col(value)).alias("variant"))
    exploded = df.select("*", F.explode(F.array(both)).alias(PARSED))
    row, variant = F.col(PARSED).getField("row"), F.col(PARSED).getField("variant")
    flag = (F.col(value).isNotNull() & row.isNotNull() & row.getField(CORRUPT_FIELD).isNull()
            & is_strict(F.col(value), variant, schema))
    return exploded.select("*", row.alias(out), flag.alias(ok)).drop(PARSED)


def encode_json(*columns: Column | str) -> Column:
    """Compact JSON object of the given columns, writing NULL values as null."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def json_long_field(value: Column, field: str) -> Column:
    """A top-level integer field of a JSON object, NULL when absent or not an integer."""
    schema = T.StructType([T.StructField(field, T.LongType())])
    return F.from_json(value, schema).getField(field)
