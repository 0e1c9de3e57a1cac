"""Dates travel as integer days since 1970-01-01; these convert both ways without a time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_to_date(days: Column | str) -> Column:
    """Calendar date of an epoch-day count."""
    return F.date_from_unix_date(F.col(days) if isinstance(days, str) else days)


def date_to_days(date: Column | str) -> Column:
    """Epoch-day count of a calendar date."""
    return F.unix_date(F.col(date) if isinstance(date, str) else date)


def epoch_day_dates(df, columns: list[str]):
    """Replace integer day-count columns by dates."""
    return df.withColumns({c: days_to_date(c) for c in columns})
