"""Key normalisation and classification of codes, titles and tax ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Book codes sort strictly between these two strings ("978..." ISBNs);
# merchandise ("MRC...") and freight ("FRT") fall outside.
BOOK_CODE_LOW, BOOK_CODE_HIGH = "9", "A"

# Digital editions are recognised by their title, ignoring case.
DIGITAL_TITLE_PATTERN = "(?i)e-?book|e-?pub"

# Freight charges are stored as a pseudo-line with this title.
FREIGHT_TITLE = "Freight"

# A tax id of this many characters belongs to a person, not a company.
PERSON_TAX_ID_LENGTH = 11

WHITESPACE = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding whitespace of every kind (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def upper_key(c: Column | str) -> Column:
    """Case- and padding-insensitive matching key for names."""
    return F.upper(strip(c))


def business_text(c: Column | str) -> Column:
    """Trimmed text with blanks turned into null."""
    s = strip(c)
    return F.when(F.length(s) > 0, s)


def invoice_number(c: Column | str) -> Column:
    """Integer value of a zero-padded invoice number such as ``'000123'``; null if not numeric."""
    return strip(c).try_cast("bigint")


def parse_count(c: Column | str) -> Column:
    """Report quantity text to an integer; blank and null give 0, anything else that is no integer fails."""
    return F.coalesce(business_text(c).cast("bigint"), F.lit(0).cast("bigint"))


def is_book(isbn: Column | str) -> Column:
    """True for book codes (strictly between '9' and 'A')."""
    c = _col(isbn)
    return (c > F.lit(BOOK_CODE_LOW)) & (c < F.lit(BOOK_CODE_HIGH))


def is_freight(title: Column | str) -> Column:
    """True on freight pseudo-lines; never null."""
    return F.coalesce(strip(title) == F.lit(FREIGHT_TITLE), F.lit(False))


def is_digital(title: Column | str) -> Column:
    """True when a title names an e-book or e-pub edition; never null."""
    return F.coalesce(_col(title).rlike(DIGITAL_TITLE_PATTERN), F.lit(False))


def is_individual(tax_id: Column | str, exceptions: list[str] | None = None) -> Column:
    """True when the trimmed tax id has a person's length and is not listed as an exception."""
    t = strip(tax_id)
    flag = F.coalesce(F.length(t) == PERSON_TAX_ID_LENGTH, F.lit(False))
    if exceptions:
        flag = flag & ~F.coalesce(t.isin(list(exceptions)), F.lit(False))
    return flag


def canonical_name(c: Column | str, rules: list[tuple[str, str]] | tuple = ()) -> Column:
    """Repair truncated names: a value matching a rule's pattern (a regular expression
    searched anywhere in it) is replaced whole by the rule's name.

    Rules apply one after another, so a later rule sees the result of the
    earlier ones. Null stays null; with no rules the column is unchanged.
    """
    out = _col(c)
    for pattern, name in rules:
        out = F.when(out.rlike(pattern), F.lit(name)).otherwise(out)
    return out
