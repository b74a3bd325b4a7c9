"""Monthly result and titles with merged editions, on rows made up for the tests."""

import datetime as dt

import pytest

from colophon.plans import revenue
from tests.builders import table

JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


def test_months_with_margin_or_expenses_only_still_count(spark):
    margin = spark.createDataFrame([(JAN, 100.0, 5.0, 2.0, 3.0, 90.0), (JAN, 50.0, 0.0, 0.0, 0.0, 50.0), (MAR, 0.0, 0.0, 0.0, 7.0, -7.0)],
                                   "month date, net double, royalties double, tax double, cogs double, margin double")
    expenses = spark.createDataFrame([("a", JAN, 40.0), ("b", JAN, 20.0), ("a", FEB, 30.0)], "cost_center string, month date, amount double")
    rows = revenue.monthly_operating_result(margin, expenses).orderBy("month").collect()
    assert [(r.month, float(r.net), r.margin, float(r.expenses), r.result, r.cumulative_result) for r in rows] == [
        (JAN, 150, 140, 60, 80, 80), (FEB, 0, 0, 30, -30, 50), (MAR, 0, -7, 0, -7, 43)]
    assert rows[0].result_pct == pytest.approx(80 / 150) and rows[1].result_pct is None


def test_later_editions_count_for_the_one_they_continue(spark):
    def line(n, isbn, day, units):
        return {"branch": 1, "series": "1", "invoice_no": n, "item_no": 1, "isbn": isbn, "title": f"T{isbn}", "issue_date": day, "units": units,
                "gross": 2, "net": 1}
    lines = table(spark, "invoice_lines", [line(1, "91", JAN, 5), line(2, "92", MAR, 4), line(3, "93", MAR, 1), line(4, "91", MAR, 2)])
    products = table(spark, "products", [{"isbn": "91", "title": "First"}, {"isbn": "92", "title": "Second"}])
    aliases = table(spark, "edition_aliases", [{"isbn": "92 ", "first_isbn": "91"}, {"isbn": "93", "first_isbn": "92"}])
    got = sorted((r.isbn, r.month, r.units, r.title, r.launch_month) for r in revenue.title_lifecycle(lines, products, aliases).collect())
    # 93 continues 92, which itself is listed but not followed further.
    assert got == [("91", JAN, 5, "First", JAN), ("91", MAR, 6, "First", JAN), ("92", MAR, 1, "Second", MAR)]


def test_blocked_invoices_leave_the_annual_review(spark):
    row = {"branch": 1, "series": "1", "item_no": 1, "isbn": "91", "title": "A", "units": 1, "gross": 10}
    lines = table(spark, "invoice_lines", [{**row, "invoice_no": 1, "issue_date": dt.date(2021, 5, 1), "net": 10},
                                           {**row, "invoice_no": 2, "issue_date": dt.date(2023, 5, 1), "net": 7},
                                           {**row, "invoice_no": 3, "issue_date": dt.date(2023, 5, 1), "net": 2, "isbn": None, "title": "Freight "},
                                           {**row, "invoice_no": 4, "issue_date": dt.date(2020, 5, 1), "net": 99}])
    rows = revenue.annual_review(lines, table(spark, "products", []), [(1, 4)]).orderBy("year").collect()
    assert [(r.year, float(r.net_total), float(r.freight), r.launched_print, r.cumulative_titles) for r in rows] == [
        (2021, 10, 0, 1, 1), (2022, 0, 0, 0, 1), (2023, 7, 2, 0, 1)]
