"""Helpers that the text operators share: table readers and tables kept between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.session import run_folder

# ASCII white space, which separates words in every operator here.
SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` below `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new table in the shared work folder and read it from there.

    Later steps then survive a lost executor without repeating the work behind `df`,
    and see the same rows however often they read them.
    """
    path = f"{run_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(docs: DataFrame, column: str = "text") -> Column:
    """The text column, with null read as empty."""
    return F.coalesce(docs[column].cast("string"), F.lit(""))


def bind(value: Column, body) -> Column:
    """`body(value)` with `value` worked out once, however often `body` names it."""
    return F.transform(F.array(value), body)[0]
