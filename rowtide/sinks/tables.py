"""Report tables as plain Parquet, and logs of changed rows that stand for a table.

A job that works out a whole table saves it with `save_table`; rows of keys that the job does
not know stay. A stream appends the rows that a micro-batch changed to a log (see
`rowtide.sinks.logs`), and `newest_rows` is the table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.operators.latest import last_record_by_key
from rowtide.session import work_root


def sink_schema(schema: T.StructType, key: str) -> T.StructType:
    """The target's schema: the key required, every other column nullable."""
    return T.StructType([T.StructField(f.name, f.dataType, f.name != key) for f in schema.fields])


def sink_key_mapping(df: DataFrame, key: str, pk_name: str) -> DataFrame:
    """Rename the record key to the target's primary-key column."""
    return df.withColumnRenamed(key, pk_name)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at `path`, or None if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def save_table(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Upsert `rows`, one for each key, into the Parquet table at `path`, and return it.

    The table is created if missing. A row replaces its key's row as a whole, so saving the
    same rows again changes nothing.
    """
    spark, schema = rows.sparkSession, sink_schema(rows.schema, key)
    old = read_table(spark, path, schema)
    if old is not None:
        # A table can't be overwritten while it is read, so its new rows are kept first.
        work_root(spark)
        rows = rows.unionByName(old.join(rows.select(key), key, "left_anti")).checkpoint()
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def newest_rows(log: DataFrame, key: str, order: str = "batch") -> DataFrame:
    """The table that a log of changed rows stands for: each key's last row."""
    columns = [c for c in log.columns if c not in (key, order)]
    return last_record_by_key(log, key, columns, [order]).select(
        *[F.col(c) for c in log.columns if c != order])
