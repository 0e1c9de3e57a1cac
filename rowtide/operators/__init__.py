"""Generic DataFrame -> DataFrame operators, parameterised by key, columns and ordering."""
from rowtide.operators.asof import asof_lookup
from rowtide.operators.cdc import (captured, cdc_unwrap, decode_entity, dedup_by_seq, log_scan,
                                   route_tables)
from rowtide.operators.latest import first_position_by_key, last_record_by_key, latest_by_key
from rowtide.operators.scan import Agg, ScanLayout, running_scan
from rowtide.operators.versions import version_ranges

__all__ = [ "asof_lookup", "captured", "cdc_unwrap",
           "decode_entity", "dedup_by_seq", "log_scan", "route_tables", "first_position_by_key",
           "last_record_by_key", "latest_by_key", "Agg", "ScanLayout", "running_scan",
           "version_ranges"]
