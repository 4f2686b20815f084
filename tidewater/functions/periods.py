"""Validation of requested load periods ('YYYY-MM' or 'YYYY-MM-DD')."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_YEAR = 2010


def _form(period: Column) -> Column:
    return period.rlike(r"^[0-9]{4}-[0-9]{2}(-[0-9]{2})?$")


def period_is_valid(period: str | Column, today: dt.date, reject_future: bool = False) -> Column:
    """Exact ASCII form, year 2010..today's year, month 01-12, real date.
    With ``reject_future`` a period must also start no later than today."""
    p = F.col(period) if isinstance(period, str) else period
    year = F.substring(p, 1, 4).try_cast("int")
    month = F.substring(p, 6, 2).try_cast("int")
    real = F.try_to_date(F.when(F.length(p) == 7, F.concat(p, F.lit("-01"))).otherwise(p),
                         "yyyy-MM-dd")
    ok = (_form(p) & year.between(FIRST_YEAR, today.year) & month.between(1, 12)
          & real.isNotNull())
    if reject_future:
        ok = ok & (real <= F.lit(today))
    return F.coalesce(ok, F.lit(False))


def period_kind(period: str | Column, today: dt.date, reject_future: bool = False) -> Column:
    p = F.col(period) if isinstance(period, str) else period
    return F.when(period_is_valid(p, today, reject_future),
                  F.when(F.length(p) == 10, F.lit("day")).otherwise(F.lit("month")))


def period_first_day(period: str | Column) -> Column:
    p = F.col(period) if isinstance(period, str) else period
    return F.try_to_date(F.when(F.length(p) == 7, F.concat(p, F.lit("-01"))).otherwise(p),
                         "yyyy-MM-dd")


def period_last_day(period: str | Column) -> Column:
    p = F.col(period) if isinstance(period, str) else period
    first = period_first_day(p)
    return F.when(F.length(p) == 7, F.last_day(first)).otherwise(first)
