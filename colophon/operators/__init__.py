"""Generic DataFrame operators the jobs are built from."""

from colophon.operators.rows import distinct_rows, distinct_by, union_all, filter_any_nonzero
from colophon.operators.fill import fill_down
from colophon.operators.calendar import month_series, gap_fill
from colophon.operators.stats import describe, histogram
from colophon.operators.joins import checked_join

__all__ = [
    "distinct_rows", "distinct_by", "union_all", "filter_any_nonzero", "fill_down",
    "month_series", "gap_fill", "describe", "histogram",
    "checked_join",
]
