"""Arithmetic helpers and Brazilian number notation for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from colophon.sources.tables import MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as a double, null when ``b`` is 0 or null."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def row_sum(*cols: Column | str) -> Column:
    """Sum across columns treating null as 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(_col(c), F.lit(0))
    return total


def to_money(c: Column | str) -> Column:
    return _col(c).cast(MONEY)


def br_number(c: Column | str, places: int) -> Column:
    """Render with '.' between thousands and ',' before decimals; null renders as '-'.

    ``format_number`` rounds half-even, so 2.5 renders as 2 with no places.
    """
    text = F.translate(F.format_number(_col(c), places), ",.", ".,")
    return F.coalesce(text, F.lit("-"))


def br_percent(c: Column | str, places: int = 1) -> Column:
    """A ratio as a percentage, e.g. 0.5771 -> '57,7%'; null renders as '-'."""
    text = F.concat(F.translate(F.format_number(_col(c) * 100, places), ",.", ".,"), F.lit("%"))
    return F.coalesce(text, F.lit("-"))
