"""UTC calendar days of timestamps, whatever time zone the session has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC date on which a timestamp lies."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def utc_day_end(day: Column) -> Column:
    """The UTC midnight at the end of a date."""
    return F.timestamp_micros((F.unix_date(day).cast("long") + 1) * DAY_MICROS)
