"""Month arithmetic on (year, month) pairs."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_date(year: Column, month: Column) -> Column:
    """First day of the month."""
    return F.make_date(year, month, F.lit(1))


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0: consecutive months differ by one."""
    return year * F.lit(12) + month - F.lit(1)


def index_year(idx: Column) -> Column:
    return F.floor(idx / F.lit(12)).cast("int")


def index_month(idx: Column) -> Column:
    return (F.pmod(idx, F.lit(12)) + F.lit(1)).cast("int")


def format_year_month(year: Column, month: Column) -> Column:
    """``YYYY-MM`` with a two-digit month."""
    return F.format_string("%04d-%02d", year, month)


def month_sin(month: Column) -> Column:
    return F.sin(F.lit(2.0 * math.pi) * month.cast("double") / F.lit(12.0))


def month_cos(month: Column) -> Column:
    return F.cos(F.lit(2.0 * math.pi) * month.cast("double") / F.lit(12.0))
