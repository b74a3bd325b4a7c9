"""Calendar arithmetic on ``DateType`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from colophon.functions.keys import strip


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def quarter_start(c: Column | str) -> Column:
    return F.trunc(_col(c), "quarter")


def year_start(c: Column | str) -> Column:
    return F.trunc(_col(c), "year")


def month_index(c: Column | str) -> Column:
    """12 x year + month: whole months, ignoring the day."""
    d = _col(c)
    return F.year(d) * 12 + F.month(d)


def month_diff(a: Column | str, b: Column | str) -> Column:
    """Whole months from ``b`` to ``a``, ignoring days (null if either is null)."""
    return month_index(a) - month_index(b)


def calendar_start(c: Column | str) -> Column:
    """Start of a ledger calendar opening at date ``c``.

    A mid-month date opens at its own month start; a date on the 1st opens a
    month earlier, so that the first event always has a zero opening day.
    """
    d = _col(c)
    return F.when(F.dayofmonth(d) == 1, F.add_months(d, -1)).otherwise(F.trunc(d, "month"))


def parse_day_first(c: Column | str) -> Column:
    """Strict ``dd/MM/yyyy`` text to a date; anything else (including 31/02) is null."""
    s = strip(c)
    return F.when(s.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(s, "dd/MM/yyyy"))


def quarter_label(c: Column | str) -> Column:
    """Label such as ``2021-Q3``."""
    d = _col(c)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))
