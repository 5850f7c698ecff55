"""Lenient date and time parsing.

Every parser returns null for text it cannot read (ANSI mode would otherwise
fail the job on the first bad value), and accepts only complete matches of
its patterns, so impossible calendar dates such as 2023-02-30 become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(col: Column, *patterns: str) -> Column:
    """First pattern that reads the whole text, as a DATE; else null."""
    text = F.trim(col.cast("string"))
    return F.coalesce(*[F.try_to_date(text, p) for p in patterns])


def parse_timestamp_ntz(col: Column, *patterns: str) -> Column:
    """First pattern that reads the whole text, as a zone-less timestamp; else null."""
    text = col.cast("string")
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(p)) for p in patterns]).cast("timestamp_ntz")


def parse_day_number(col: Column) -> Column:
    """A ``yyyyMMdd`` number (20240131) as a DATE; null when not a real date."""
    return F.try_to_date(F.lpad(col.cast("bigint").cast("string"), 8, "0"), "yyyyMMdd")


def month_start(col: Column) -> Column:
    return F.trunc(col, "month")


def week_start(col: Column) -> Column:
    """Monday of the week of a date."""
    return F.date_trunc("week", col).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one zone-less timestamp to another, fractions included."""
    gap = end - start
    part = lambda name: F.extract(F.lit(name), gap)
    return ((part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60).cast("double") + part("SECOND").cast("double"))
