"""Column-level conversions shared by sources, operators and plans."""

from rowtide.functions.dates import date_to_days, days_to_date, epoch_day_dates
from rowtide.functions.floats import widen_float, widen_types
from rowtide.functions.json_codec import decode_json, encode_json, with_decoded

__all__ = ["date_to_days", "days_to_date", "epoch_day_dates", "widen_float", "widen_types",
           "decode_json", "encode_json", "with_decoded"]
