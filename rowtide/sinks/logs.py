"""Append-only output logs and Avro files.

A log is a folder of batches, `<path>/batch=<id>/`. A batch is written once under its
own id; writing the same id again (a retried micro-batch) replaces only that batch,
so earlier batches are never rewritten and no record is appended twice. Records are
clustered by their key and kept in position order within a file, so one key's
records sit together for consumers.

Avro files carry their schema in the file header. The Avro data source is addressed
by its class name, which works where the short name `avro` is not registered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def append_batch(df: DataFrame, path: str, batch_id: int, key: str | None = None,
                 order: str | None = None, fmt: str = "parquet") -> None:
    """Write `df` as batch `batch_id` of the log at `path`."""
    if key:
        out = df.repartition(key)
        if order:
            out = out.sortWithinPartitions(key, order)
    else:
        # Let adaptive execution size the files instead of one file per input split.
        out = df.hint("rebalance")
    (out.write.mode("overwrite").format(fmt)
     .save(f"{path.rstrip('/')}/batch={int(batch_id)}"))


def read_log(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """All batches of a log; `batch` is the partition column."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_avro(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").format(AVRO_FORMAT).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def avro_reencode(df: DataFrame, path: str) -> DataFrame:
    """Write rows as Avro files with their schema and return what reads back."""
    write_avro(df, path)
    return read_avro(df.sparkSession, path)
