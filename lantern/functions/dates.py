"""Months as whole numbers, and dates that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(timestamp: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def month_number(date: Column) -> Column:
    """Months since year 0, so that months can be counted and compared."""
    return F.year(date) * 12 + F.month(date) - 1


def first_day(month: Column) -> Column:
    """First day of the month that :func:`month_number` numbers."""
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))
