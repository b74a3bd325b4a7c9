"""Consolidated report lines come out the same however they are reached."""

import datetime as dt

from colophon.operators.rows import distinct_lines, filter_any_nonzero, mark_distinct_lines
from colophon.plans import stock
from colophon.plans.consignment import CONSIGNMENT_COLUMNS
from colophon.sources.stock_report import (
    closing_lines, latest_base_exports, lines_with, parse_stock_report, splice_movements,
)
from tests.builders import grid_row, table

OLD, NEW = "stock/site00/stock-history-01.xlsx", "stock/site00/stock-history-02.xlsx"
MONTHLY = "stock/site00/stock-history-2023-01.xlsx"


def _grid(spark):
    # Made-up reports: A is in both base exports, B has only a header in the newer one, and lines above any header have no product.
    rows = [
        grid_row(OLD, 1, "01/12/2022", own_balance="1", third_in="9"), grid_row(OLD, 2, "Produto: A"),
        grid_row(OLD, 3, "02/12/2022", own_balance="2", third_in="2"), grid_row(OLD, 4, "Produto: B"),
        grid_row(OLD, 5, "02/12/2022", own_balance="3", third_in="3"), grid_row(OLD, 6, "02/12/2022", own_balance="4"),
        grid_row(OLD, 7, "05/01/2023", own_balance="5", third_in="5"), grid_row(OLD, 8, "Total", third_in="none"),
        grid_row(NEW, 1, "Produto: B"), grid_row(NEW, 2, "Produto: A "), grid_row(NEW, 3, None, own_balance="7"),
        grid_row(NEW, 4, "03/12/2022", own_balance="8", event_out=" 1 "), grid_row(NEW, 5, "04/12/2022", third_in="0", event_in=" "),
        grid_row(MONTHLY, 1, "Produto: A"), grid_row(MONTHLY, 2, "06/01/2023", own_balance="6", third_out="4"),
        grid_row(MONTHLY, 3, "06/01/2023", own_balance="9"), grid_row(MONTHLY, 4, "Produto:"), grid_row(MONTHLY, 5, "07/01/2023")]
    return table(spark, "stock_report", rows)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_lines_that_carry_their_latest_base_export_give_the_same_consolidation(spark):
    grid = _grid(spark)
    for block in (2, 1 << 16):
        lines = parse_stock_report(grid, block)
        want = splice_movements(lines)
        latest = latest_base_exports(lines)
        assert _rows(latest) == [("A", NEW), ("B", OLD)]
        carried = splice_movements(parse_stock_report(grid, block, latest=latest))
        assert carried.columns == want.columns and _rows(carried) == _rows(want)
        assert {(r.source_file, r.row_no) for r in want.collect()} == {
            (OLD, 5), (OLD, 6), (NEW, 4), (NEW, 5), (MONTHLY, 2), (MONTHLY, 3), (MONTHLY, 5)}
        consigned = splice_movements(parse_stock_report(lines_with(grid, CONSIGNMENT_COLUMNS), block, latest=latest))
        assert _rows(filter_any_nonzero(consigned, CONSIGNMENT_COLUMNS)) == _rows(filter_any_nonzero(want, CONSIGNMENT_COLUMNS))
        assert consigned.count() == 3


def test_closing_lines_give_the_same_daily_balances(spark):
    grid = _grid(spark)
    for block in (2, 1 << 16):
        closing = closing_lines(parse_stock_report(grid, block, keep_block=True))
        got = stock.daily_balances(splice_movements(closing, closing=True))
        assert _rows(got) == _rows(stock.daily_balances(splice_movements(parse_stock_report(grid, block))))


def test_lines_that_add_nothing_are_pooled_and_the_sums_stay(spark):
    line = {"issue_date": dt.date(2023, 1, 2), "branch": 1, "series": "1", "invoice_no": 7, "isbn": "9781", "units": 3}
    lines = table(spark, "invoice_lines", [
        {**line, "item_no": 1}, {**line, "item_no": 1}, {**line, "item_no": 2}, {**line, "item_no": None},
        {**line, "item_no": 3, "units": 0}, {**line, "item_no": 4, "units": 0},
        {**line, "item_no": 5, "isbn": "9782", "units": 0}, {**line, "item_no": 6, "isbn": "9783", "units": None}])
    cols = ["isbn", "issue_date", "units"]
    assert distinct_lines(lines, cols).count() == 7
    assert distinct_lines(lines, cols, summed="units").count() == 6
    assert [(r.isbn, r.units) for r in stock.book_sales_by_day(lines).orderBy("isbn").collect()] == [("9781", 9), ("9782", 0), ("9783", None)]
    assert distinct_lines(mark_distinct_lines(lines), cols, summed="units").count() == 8
