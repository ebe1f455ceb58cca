"""Date and time arithmetic with the exact meaning the features need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def whole_days(start: Column, end: Column) -> Column:
    """Floor of the elapsed time in days (23:00 to 01:00 next day is 0, unlike ``datediff``)."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(diff / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def whole_months(birth: Column, end_date: Column) -> Column:
    """Whole calendar months from ``birth`` to ``end_date`` (30 Jan to 28 Feb is 1).

    The calendar month difference, minus one when ``birth`` plus that many months lies
    after ``end_date``.  Callers handle missing values and an end before the birth.
    """
    months = (F.year(end_date) - F.year(birth)) * 12 + (F.month(end_date) - F.month(birth))
    return (months - F.when(F.add_months(birth, months) > end_date, 1).otherwise(0)).cast("int")


def utc_midnight(date_col: Column) -> Column:
    """A DATE as a TIMESTAMP at midnight UTC (the session time zone is UTC)."""
    return F.to_timestamp(date_col)
