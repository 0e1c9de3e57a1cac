"""Sinks: Parquet tables, append-only logs and Avro files."""

from rowtide.sinks.logs import append_batch, avro_reencode, read_avro, read_log, write_avro
from rowtide.sinks.tables import newest_rows, save_table, sink_key_mapping, sink_schema

__all__ = ["append_batch", "avro_reencode", "read_avro", "read_log", "write_avro", "newest_rows",
           "save_table", "sink_key_mapping", "sink_schema"]
