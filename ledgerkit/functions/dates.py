"""Date helpers: short dates, dates from parts, ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerkit.functions.text import col


def date_from_parts(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """Build a DATE; impossible combinations (day 32, month 13, ...) give NULL."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(col(year), col(month), col(day), zero, zero, zero).cast("date")


def parse_short_date(c: str | Column, pivot: int = 70) -> Column:
    """``mm/dd/yy`` text to DATE, NULL when the shape or the date is wrong.

    Only the space character is trimmed (tabs stay and break the shape).
    Two-digit years below ``pivot`` are 20yy, the rest 19yy.
    """
    text = F.btrim(col(c), F.lit(" "))
    shaped = text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}\z")
    yy = F.substring(text, 7, 2).cast("int")
    year = F.when(yy < pivot, yy + 2000).otherwise(yy + 1900)
    month = F.substring(text, 1, 2).cast("int")
    day = F.substring(text, 4, 2).cast("int")
    return F.when(shaped, date_from_parts(year, month, day))


def age_years(born: str | Column, as_of: dt.date | str) -> Column:
    """Whole years as elapsed days floor-divided by 365 (leap days ignored).

    Births after ``as_of`` give NULL.
    """
    ref = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    days = F.datediff(ref, col(born))
    return F.when(days >= 0, F.floor(days / 365).cast("int"))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(col(ts).cast("date"), "month")
