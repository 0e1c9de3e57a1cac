"""Sources: typed table readers, snapshot-as-change-records, routing and log scans."""

from rowtide.sources.tables import (read_change_log, read_customer_import, read_snapshot,
                                    read_table, table_path)

__all__ = ["read_change_log", "read_customer_import", "read_snapshot", "read_table", "table_path"]
