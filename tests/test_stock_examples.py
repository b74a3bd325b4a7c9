import datetime as dt

import pytest

from colophon.plans import stock
from colophon.sources.stock_report import parse_stock_report, splice_movements
from tests.builders import grid_row, table

MONTHLY = "stock/site00/stock-history-2023-01.xlsx"
ISBN = "9780000000001"


def _ledger(spark, grid, runs, lines=()):
    products = table(spark, "products", [{"isbn": ISBN, "title": "Book A", "erp_name": "BOOK A "}])
    history = stock.daily_balances(splice_movements(parse_stock_report(table(spark, "stock_report", grid))))
    return stock.build_ledger(history, products, table(spark, "print_runs", runs), table(spark, "invoice_lines", list(lines)))


def test_report_names_are_repaired_before_use(spark):
    # Made-up report: the product header is cut short, as long names are in the report.
    grid = [grid_row(MONTHLY, 1, "Produto: BOOK A WITH A VERY LO"),
            grid_row(MONTHLY, 2, "03/01/2023", own_in="5", own_balance="5")]
    rules = [("^BOOK A WITH A VERY", "BOOK A WITH A VERY LONG NAME")]
    rows = parse_stock_report(table(spark, "stock_report", grid), name_rules=rules).collect()
    assert [r.product for r in rows] == ["BOOK A WITH A VERY LONG NAME"]


def test_report_product_prefix_only_is_removed(spark):
    grid = [grid_row(MONTHLY, 1, "Produto: Conto  "), grid_row(MONTHLY, 2, "03/01/2023", own_in="5", own_balance="5"),
            grid_row(MONTHLY, 3, "Total"), grid_row(MONTHLY, 4, "31/02/2023", own_balance="9")]
    rows = parse_stock_report(table(spark, "stock_report", grid)).collect()
    assert [(r.product, r.movement_date, r.own_in, r.own_out, r.own_balance) for r in rows] == [
        ("Conto", dt.date(2023, 1, 3), 5, 0, 5)]


def test_month_end_value_and_mean_stock_value(spark):
    # 100 units at 5.00 from 10 January, 90 from 20 January
    grid = [grid_row(MONTHLY, 1, "Produto: BOOK A"), grid_row(MONTHLY, 2, "10/01/2023", own_balance="100"),
            grid_row(MONTHLY, 3, "20/01/2023", own_balance="90")]
    runs = [{"isbn": ISBN, "title": "Book A", "cost": 500, "quantity": 100, "run_date": dt.date(2023, 1, 10)}]
    val = stock.monthly_stock_valuation(_ledger(spark, grid, runs)).where("month_end = date'2023-01-31'").first()
    assert val.stock_value == pytest.approx(450.0)
    assert val.mean_stock_value == pytest.approx(335.4839, abs=1e-4)
    assert val.unit_cost == pytest.approx(5.0)


def test_moving_average_blends_a_run_with_stock_on_hand(spark):
    # 90 units at 5.00, then a run of 100 for 700.00
    grid = [grid_row(MONTHLY, 1, "Produto: BOOK A"), grid_row(MONTHLY, 2, "02/01/2023", own_balance="90"),
            grid_row(MONTHLY, 3, "10/01/2023", own_balance="190")]
    runs = [{"isbn": ISBN, "title": "Book A", "cost": 450, "quantity": 90, "run_date": dt.date(2023, 1, 2)},
            {"isbn": ISBN, "title": "Book A", "cost": 700, "quantity": 100, "run_date": dt.date(2023, 1, 10)}]
    ledger = _ledger(spark, grid, runs)
    ma = {r.ledger_date: r.unit_cost for r in stock.moving_average_unit_cost(ledger).collect()}
    assert ma[dt.date(2023, 1, 1)] == 0.0
    assert ma[dt.date(2023, 1, 5)] == pytest.approx(5.0)
    assert ma[dt.date(2023, 1, 10)] == pytest.approx(6.0526, abs=1e-4)
    assert ma[dt.date(2023, 1, 31)] == pytest.approx(6.0526, abs=1e-4)
    last_run = {r.ledger_date: r.unit_cost for r in ledger.collect()}
    assert last_run[dt.date(2023, 1, 10)] == pytest.approx(7.0)


def test_shrinkage_is_negative_when_stock_goes_missing(spark):
    grid = [grid_row(MONTHLY, 1, "Produto: BOOK A"), grid_row(MONTHLY, 2, "02/01/2023", own_balance="100"),
            grid_row(MONTHLY, 3, "05/01/2023", own_balance="97")]
    runs = [{"isbn": ISBN, "title": "Book A", "cost": 100, "quantity": 100, "run_date": dt.date(2023, 1, 2)}]
    rows = {r.ledger_date: r.shrinkage for r in _ledger(spark, grid, runs).collect()}
    assert rows[dt.date(2023, 1, 2)] == 0
    assert rows[dt.date(2023, 1, 5)] == -3
    assert sum(v for v in rows.values() if v is not None) == -3


def _two_years(spark):
    # Made-up movements: a run, sales on and off movement days, a loss and a sale before the calendar.
    grid = [grid_row(MONTHLY, 1, "Produto: BOOK A"), grid_row(MONTHLY, 2, "10/01/2023", own_balance="100"),
            grid_row(MONTHLY, 3, "20/02/2023", own_balance="80", third_balance="7"), grid_row(MONTHLY, 4, "03/03/2024", own_balance="60")]
    runs = [{"isbn": ISBN, "title": "Book A", "cost": 500, "quantity": 100, "run_date": dt.date(2023, 1, 10)},
            {"isbn": ISBN, "title": "Book A", "cost": 90, "quantity": 10, "run_date": dt.date(2024, 2, 12)}]
    sales = [("2022-12-30", 3), ("2023-02-20", 13), ("2023-02-25", 2), ("2024-03-31", 4)]
    lines = [{"isbn": ISBN, "title": "Book A", "issue_date": dt.date.fromisoformat(d), "branch": 1, "series": "1",
              "invoice_no": i, "item_no": 1, "units": u, "gross": 1, "net": 1} for i, (d, u) in enumerate(sales)]
    return _ledger(spark, grid, runs, lines)


def test_every_day_is_listed_once_and_carries_balances(spark):
    rows = {r.ledger_date: r for r in stock.daily_stock_ledger(_two_years(spark)).collect()}
    assert len(rows) == 1 + (dt.date(2024, 4, 1) - dt.date(2023, 1, 1)).days
    assert rows[dt.date(2022, 12, 30)].own_balance is None and rows[dt.date(2022, 12, 30)].units == 3
    assert (rows[dt.date(2023, 2, 24)].own_balance, rows[dt.date(2023, 2, 24)].units) == (80, 0)
    assert (rows[dt.date(2023, 2, 25)].units, rows[dt.date(2023, 2, 26)].units) == (2, 0)
    assert sum(r.produced for r in rows.values()) == 110 and rows[dt.date(2024, 2, 13)].unit_cost == pytest.approx(9.0)


def test_turnover_and_flows_from_a_day_within_a_month_match_the_daily_rows(spark):
    ledger, since = _two_years(spark), dt.date(2023, 2, 21)
    daily = [r for r in stock.daily_stock_ledger(ledger).collect() if r.ledger_date >= since]
    per = {}
    for r in daily:
        per.setdefault(r.ledger_date.replace(day=1), []).append(r)
    got = {r.month: r for r in stock.stock_turnover(ledger, since).where("isbn is not null").collect()}
    assert set(got) == set(per)
    for month, rows in per.items():
        stocked = [r.own_balance + r.third_balance + r.event_balance for r in rows]
        assert got[month].mean_stock == pytest.approx(sum(stocked) / len(stocked))
        assert got[month].units == sum(r.units for r in rows)
    flows = {r.month: r.cogs for r in stock.monthly_cost_flows(ledger, since).collect()}
    assert flows == {m: pytest.approx(sum(r.cogs for r in rows)) for m, rows in per.items()}


def test_yearly_stock_panel(spark):
    panel = stock.product_stock_panel(_two_years(spark), grain="year").orderBy("period").collect()
    assert [(r.period.year, r.opening, r.produced, r.units, r.shrinkage, r.closing) for r in panel] == [
        (2023, 0, 100, 15, 2, 87), (2024, 87, 10, 4, -33, 60)]
    days = 41 * 100 + (365 - 50) * 87
    assert panel[0].mean_value == pytest.approx(5.0 * days / 365)
