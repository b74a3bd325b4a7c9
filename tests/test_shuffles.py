"""Wide tables are dealt out to tasks no more often than a job needs."""

import datetime as dt

import pytest

from colophon.operators.rows import distinct_lines, mark_distinct_lines
from colophon.plans.invoices import import_invoice_lines
from colophon.plans.consignment import consignment_balances
from colophon.plans.movements import signed_lines
from colophon.plans.stock import daily_balances
from colophon.sources.stock_report import closing_lines, latest_base_exports, parse_stock_report, splice_movements
from colophon.sources.tables import Tables
from tests.builders import table


@pytest.fixture
def no_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    yield
    spark.conf.set(name, before)


def _shuffles(df, by: str = "") -> int:
    return df._jdf.queryExecution().executedPlan().toString().count(f"Exchange hashpartitioning({by}")


def test_lines_are_shuffled_once_to_be_distinct_and_to_meet_their_headers(spark, sf0001, no_broadcast):
    t = Tables(spark, sf0001)
    assert _shuffles(import_invoice_lines(t.invoice_lines, t.invoice_headers)) == 2
    signed = signed_lines(t.erp_lines, t.invoice_headers, t.customers, t.operation_rules)
    assert _shuffles(signed, "doc_no") == 2 and _shuffles(signed, "source_file") == 0


def test_report_lines_are_shuffled_once_to_be_consolidated(spark, sf0001, no_broadcast):
    grid = Tables(spark, sf0001).stock_report
    latest = latest_base_exports(parse_stock_report(grid)).localCheckpoint()
    lines = splice_movements(parse_stock_report(grid, latest=latest))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    # Below the fill only header lines are dealt out by product; above it that would be all lines.
    assert plan.index("Window") < plan.index("Exchange hashpartitioning(product")
    closing = closing_lines(parse_stock_report(grid, keep_block=True))
    assert _shuffles(daily_balances(splice_movements(closing, closing=True)), "product") == 1


def test_consigned_stock_is_shuffled_once_for_its_sums_and_running_balance(spark, sf0001, no_broadcast):
    t = Tables(spark, sf0001)
    moves = parse_stock_report(t.stock_report)
    valuation = spark.createDataFrame([], "isbn string, month_end date, unit_cost double")
    assert _shuffles(consignment_balances(moves, t.invoice_headers, t.customers, t.products, valuation), "customer_group") == 1


def test_marked_lines_are_not_compared_again(spark):
    line = {"issue_date": dt.date(2023, 1, 2), "branch": 1, "series": "1", "invoice_no": 7, "item_no": 1, "isbn": "978", "units": 3}
    lines = table(spark, "invoice_lines", [line, line, {**line, "item_no": 2}])
    assert distinct_lines(lines, ["units"]).count() == distinct_lines(lines).count() == 2
    once = mark_distinct_lines(distinct_lines(lines)).drop("tax_id")
    for cols in (["units"], None):
        assert _shuffles(distinct_lines(once, cols)) == _shuffles(once)
        assert distinct_lines(once, cols).count() == 2
