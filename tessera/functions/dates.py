"""Date parsing, period labels and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_PATTERN = "yyyyMMdd'T'HHmmss"


def parse_compact_day(col: Column) -> Column:
    """The calendar day of text like '20140512T000000'; NULL when it does not parse or names a time."""
    ok = col.rlike(r"^[0-9]{8}T000000\z")
    return F.when(ok, F.to_date(F.try_to_timestamp(col, F.lit(COMPACT_PATTERN))))


def month_label(day: Column) -> Column:
    """'yyyy-MM' label of a date, which sorts in calendar order."""
    return F.date_format(day, "yyyy-MM")


def duration_seconds(start: Column, end: Column) -> Column:
    """Wall-clock seconds from ``start`` to ``end`` as an exact decimal, whose sums cannot overflow."""
    return (end - start).cast("decimal(20,6)")
