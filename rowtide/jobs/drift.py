"""Find fields that appear, vanish or change type in the captured JSON.

The captured rows carry no schema, so a change at the source shows only in their text.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide import schemas
from rowtide.operators.cdc import captured
from rowtide.sources.tables import read_change_log

OBJECT_TEXT = r"^\s*\{[\s\S]*\}\s*$"


def json_type(value: Column) -> Column:
    """The JSON type of a variant, with whole numbers set apart from others."""
    kind = F.schema_of_variant(value)
    # Whole numbers beyond 64 bits are held as decimals of 19 digits or more; shorter
    # decimals of scale 0 were written with a decimal point, as in 5.0.
    large = kind.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$")
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind == "VOID", "null").when(kind == "BIGINT", "integer")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(large, "integer")
            .otherwise("decimal"))


def expected_types(field: T.StructField) -> list[str]:
    """The JSON types that a declared column may have."""
    if isinstance(field.dataType, T.StringType):
        return ["string"]
    return ["integer", "decimal"] if isinstance(field.dataType, T.DoubleType) else ["integer"]


def drift_report(log: DataFrame) -> DataFrame:
    """One row per table, field and JSON type found in inserts and updates.

    Records are first counted by their shape (the types of all their fields), of which there
    are few; only one record of each shape is then taken apart.
    """
    records = (captured(log).where(F.col("op").isin("c", "u") & F.col("after").rlike(OBJECT_TEXT))
               .select("seq", "source_table", F.try_parse_json("after").alias("v"))
               .where("v is not null"))
    shapes = (records.select("seq", "source_table", F.schema_of_variant("v").alias("shape")).distinct()
              .groupBy("source_table", "shape")
              .agg(F.count("*").alias("n"), F.min("seq").alias("first"), F.max("seq").alias("last")))
    examples = (records.join(shapes.withColumnRenamed("first", "seq"), ["source_table", "seq"])
                .dropDuplicates(["source_table", "seq"])
                .selectExpr("source_table", "n", "seq as first", "last", "v"))
    fields = examples.lateralJoin(examples.sparkSession.tvf.variant_explode(F.col("v").outer()))
    found = (fields.select("source_table", F.col("key").alias("field"), json_type(F.col("value"))
                           .alias("json_type"), "n", "first", "last")
             .groupBy("source_table", "field", "json_type")
             .agg(F.sum("n").alias("records"), F.min("first").alias("first_seq"),
                  F.max("last").alias("last_seq")))
    declared = F.create_map(*chain.from_iterable(
        (F.lit(f"{e.source_table}.{f.name}"), F.array(*map(F.lit, expected_types(f))))
        for e in schemas.ENTITIES for f in e.wire_schema.fields))
    expected = F.try_element_at(declared, F.concat_ws(".", "source_table", "field"))
    return found.withColumn("drift", F.when(F.col("json_type") == "null", None)
                            .when(expected.isNull(), "new_field")
                            .when(~F.array_contains(expected, F.col("json_type")), "new_type"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and types in the change log, with those that the declared schemas do not expect."""
    return drift_report(read_change_log(spark, data_dir))
