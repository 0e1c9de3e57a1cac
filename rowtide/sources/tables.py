"""Typed readers for the shop's Parquet tables.

Each reader applies the declared schema, so a file with extra columns or a different
column order still yields the declared layout, and projections prune the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_log", schemas.CHANGE_RECORD)


def read_snapshot(spark: SparkSession, data_dir: str, entity: schemas.Entity) -> DataFrame:
    return read_table(spark, data_dir, entity.snapshot_table, entity.snapshot_schema)


def read_customer_import(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_import", schemas.CUSTOMER_IMPORT)
