import datetime as dt

from pyspark.sql import functions as F

from colophon.functions import (
    br_number, br_percent, canonical_name, is_book, is_digital, month_diff, parse_day_first, strip,
)
from colophon.plans.expenses import operating_expenses
from tests.builders import table


def test_brazilian_notation(spark):
    df = spark.createDataFrame([(1234567.891, 0.5771), (-1234.5, None), (None, -0.0321)], "v double, p double")
    rows = df.select(br_number("v", 2).alias("n"), br_percent("p", 1).alias("pct")).collect()
    assert [tuple(r) for r in rows] == [("1.234.567,89", "57,7%"), ("-1.234,50", "-"), ("-", "-3,2%")]


def test_half_even_with_no_places(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (1234.0,)], "v double")
    assert [r[0] for r in df.select(br_number("v", 0)).collect()] == ["2", "4", "1.234"]


def test_day_first_dates_are_strict(spark):
    df = spark.createDataFrame([("05/03/2021",), ("31/02/2021",), (" 01/12/2020 ",), ("Page 1",), ("5/3/2021",), (None,)],
                               "c string")
    got = [r[0] for r in df.select(parse_day_first("c")).collect()]
    assert got == [dt.date(2021, 3, 5), None, dt.date(2020, 12, 1), None, None, None]


def test_codes_titles_and_months(spark):
    df = spark.createDataFrame([("9780000000001", "Tale - e-book", "  x \t"), ("MRC001", "Poster", None),
                                ("FRT", "EPUB edition", "y")], "isbn string, title string, s string")
    rows = df.select(is_book("isbn"), is_digital("title"), strip("s")).collect()
    assert [tuple(r) for r in rows] == [(True, True, "x"), (False, False, None), (False, True, "y")]
    d = spark.createDataFrame([(dt.date(2021, 3, 31), dt.date(2020, 12, 1))], "a date, b date")
    assert d.select(month_diff("a", "b")).first()[0] == 3


def test_expense_text_expands_to_months(spark):
    # made-up expense text with stray spaces and a line break
    rows = [{"cost_center": "Editorial", "start_month": dt.date(2021, 11, 1), "amounts": "(1.234, 50)\n(99,00) (7,5)"}]
    out = operating_expenses(table(spark, "expense_series", rows)).orderBy("month").collect()
    assert [(r.month, float(r.amount)) for r in out] == [
        (dt.date(2021, 11, 1), 1234.50), (dt.date(2021, 12, 1), 99.00), (dt.date(2022, 1, 1), 7.5)]


def test_canonical_name_applies_rules_in_order(spark):
    # Made-up truncated titles and repair rules.
    rules = [("^THE LONG ROAD", "THE LONG ROAD HOME"), ("ROAD HOME$", "THE LONG ROAD HOME (2nd ed.)"),
             ("A.C", "ABC")]
    df = spark.createDataFrame([("THE LONG ROAD H",), ("XAYC",), ("OTHER",), (None,)], "name string")
    got = [r[0] for r in df.select(canonical_name("name", rules)).collect()]
    # The first rule's result matches the second; "." is a pattern, not a literal dot.
    assert got == ["THE LONG ROAD HOME (2nd ed.)", "ABC", "OTHER", None]
    assert [r[0] for r in df.select(canonical_name("name")).collect()] == ["THE LONG ROAD H", "XAYC", "OTHER", None]
