"""rowtide: change-data-capture analytics on Spark.

The library turns a shop database's table snapshots and its captured row-change log
into current-state tables, point-in-time joins, running totals and upserting sinks.
Every job is a composition of DataFrame operators, so the same transforms run as
batch jobs and inside Structured Streaming micro-batches.

Layout:
    sources/    typed readers for snapshots, the change log and staged imports
    functions/  column-level conversions (JSON decode/encode, epoch days, float widening)
    operators/  generic DataFrame -> DataFrame building blocks (dedup, latest, scans, as-of)
    plans/      the shop's data products composed from the operators
    sinks/      upserting Parquet tables, append-only logs, Avro files
    streaming/  continuous forms of the data products
    jobs/       entry points taking (spark, data_dir)
"""

__version__ = "0.1.0"
