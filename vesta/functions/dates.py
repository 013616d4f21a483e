"""Date expressions that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(col: str) -> Column:
    """The calendar date of a timestamp in UTC."""
    days = F.floor(F.unix_micros(F.col(col)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
