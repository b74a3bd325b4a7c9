"""Column expressions shared by the jobs: keys, dates, codes, ratios, number formats."""

from colophon.functions.keys import (
    business_text, canonical_name, invoice_number, is_book, is_digital, is_freight, is_individual,
    parse_count, strip, upper_key,
)
from colophon.functions.dates import (
    calendar_start, month_diff, month_index, month_start, parse_day_first, quarter_label,
    quarter_start, year_start,
)
from colophon.functions.numbers import br_number, br_percent, ratio, row_sum, to_money

__all__ = [
    "business_text", "canonical_name", "invoice_number", "is_book", "is_digital", "is_freight", "is_individual",
    "parse_count", "strip", "upper_key", "calendar_start", "month_diff", "month_index",
    "month_start", "parse_day_first", "quarter_label", "quarter_start", "year_start",
    "br_number", "br_percent", "ratio", "row_sum", "to_money",
]
