"""Check reports and monthly views against plain-Python recomputations on small built tables."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from colophon.plans import invoices, movements, reconciliation, stock
from tests.builders import table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_duplicate_print_runs_counts_trimmed_isbn_and_date(spark):
    # Made-up print runs: a padded copy of one ISBN, a null ISBN twice and a null date.
    d1, d2 = dt.date(2023, 3, 1), dt.date(2023, 9, 1)
    runs = [("978A", d1), (" 978A ", d1), ("978A", d2), (None, d1), (None, d1), ("978B", None),
            ("978B", None), ("978C", d2)]
    df = table(spark, "print_runs", [{"isbn": i, "run_date": d, "quantity": 1, "cost": 1} for i, d in runs])
    counts = Counter(((i.strip() if i is not None else None), d) for i, d in runs)
    want = sorted([(k[0], k[1], n) for k, n in counts.items() if n > 1], key=lambda r: (r[0] is None, str(r)))
    assert _rows(movements.duplicate_print_runs(df)) == want


def test_monthly_closing_balances_take_each_months_last_day(spark):
    # Made-up daily balances of two products over three months, one month with a single day.
    days = [("P1", dt.date(2023, 1, 5), 10, 0, 0), ("P1", dt.date(2023, 1, 31), 8, -1, 0),
            ("P1", dt.date(2023, 2, 14), 7, -1, 2), ("P2", dt.date(2023, 1, 9), 3, 0, 0),
            ("P2", dt.date(2023, 3, 1), 1, 0, -1), ("P2", dt.date(2023, 3, 30), 0, 0, -1)]
    history = spark.createDataFrame(
        days, "product string, balance_date date, own_balance bigint, third_balance bigint, event_balance bigint")
    last = {}
    for p, d, own, third, event in sorted(days):
        month_end = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        last[(p, month_end)] = (own, third, event)
    want = sorted((p, m, *v) for (p, m), v in last.items())
    assert _rows(stock.monthly_closing_balances(history)) == want


def test_billing_control_totals_negate_returns_and_roll_up(spark):
    # Made-up ERP lines: one delivered twice (same file and row), a padded return, two months.
    base = {"company": "1", "customer_name": "C", "isbn": "978", "erp_name": "B", "quantity": 1,
            "unit_price": 1, "fiscal_code": "5102", "invoice_no": "1", "doc_no": 1}
    lines = [dict(base, source_file="f1", row_no=1, operation="SALE", issue_date=dt.date(2023, 1, 3),
                  amount=100, freight=5),
             dict(base, source_file="f1", row_no=1, operation="SALE", issue_date=dt.date(2023, 1, 3),
                  amount=100, freight=5),
             dict(base, source_file="f1", row_no=2, operation=" SALES RETURN ", issue_date=dt.date(2023, 1, 20),
                  amount=30, freight=0),
             dict(base, source_file="f2", row_no=1, operation="SALE", issue_date=dt.date(2023, 2, 2),
                  amount=50, freight=2)]
    rules = table(spark, "operation_rules", [{"operation": "SALE", "sales_factor": 1},
                                             {"operation": "SALES RETURN", "sales_factor": -1}])
    got = reconciliation.billing_control_totals(table(spark, "erp_lines", lines), rules)
    seen, sums = set(), defaultdict(lambda: [Decimal(0), Decimal(0)])
    for r in lines:
        if (r["source_file"], r["row_no"]) in seen:
            continue
        seen.add((r["source_file"], r["row_no"]))
        op = r["operation"].strip()
        sign = -1 if op == "SALES RETURN" else 1
        month = r["issue_date"].replace(day=1)
        for key in ((op, month), (op, None), (None, None)):
            sums[key][0] += sign * Decimal(r["amount"])
            sums[key][1] += sign * Decimal(r["freight"])
    want = sorted([(k[0], k[1], a, f) for k, (a, f) in sums.items()], key=lambda r: tuple((x is None, str(x)) for x in r))
    assert _rows(got) == want


def test_consigned_balance_differences_follow_the_running_sum(spark):
    # Made-up report balances and consignment movements. "book a " and "BOOK A" are one
    # product by name key; "TWIN" names two products, so its balances match no ISBN.
    products = table(spark, "products", [{"isbn": "978A", "erp_name": "BOOK A"},
                                         {"isbn": "978T1", "erp_name": "TWIN"},
                                         {"isbn": "978T2", "erp_name": "twin "}])
    d = [dt.date(2023, 1, day) for day in range(1, 8)]
    reported = [("BOOK A", d[1], -5), ("book a ", d[1], -6), ("book a ", d[3], -5), ("BOOK A", d[5], -8),
                ("BOOK A", d[6], -9), ("TWIN", d[1], 4)]
    moves = [("978A", d[0], -3), ("978A", d[1], -2), ("978A", d[2], 0), ("978A", d[4], -3),
             ("978A", d[4], -1), ("978A", d[6], 2), ("978T1", d[0], 4)]
    history = spark.createDataFrame([(p, day, 0, t, 0) for p, day, t in reported],
                                    "product string, balance_date date, own_balance bigint, "
                                    "third_balance bigint, event_balance bigint")
    mv = spark.createDataFrame(moves, "isbn string, issue_date date, consigned bigint")
    got = movements.consigned_balance_differences(history, mv, products)
    want = []
    for day in sorted({r[1] for r in reported if r[0].strip().upper() == "BOOK A"}):
        balance = max(t for p, dd, t in reported if p.strip().upper() == "BOOK A" and dd == day)
        running = sum(c for i, dd, c in moves if i == "978A" and dd <= day)
        if balance != running:
            want.append(("978A", day, balance, running))
    assert len(want) == 2 and _rows(got) == want


def test_receipt_differences_match_a_per_day_comparison(spark):
    # Made-up receipts and print runs: equal, unequal, a receipt split over two lines,
    # an old and a recent run without receipt, a receipt without run, and a padded ISBN.
    since = dt.date(2019, 1, 1)
    d_old, d1, d2, d3 = dt.date(2018, 5, 1), dt.date(2020, 1, 2), dt.date(2020, 3, 4), dt.date(2021, 7, 8)
    moves = [("978A", d1, "PRINTER RECEIPT", 1000), ("978A", d2, "PRINTER RECEIPT", 600),
             ("978A", d2, "PRINTER RECEIPT", 400), ("978B", d1, "PRINTER RECEIPT", 500),
             ("978C", d3, "PRINTER RECEIPT", 200), ("978A", d3, "SALE", -5)]
    runs = [(" 978A", d1, 1000), ("978A", d2, 900), ("978B", d1, 450), ("978D", d_old, 300), ("978D", d3, 100)]
    mv = spark.createDataFrame(moves, "isbn string, issue_date date, operation string, physical bigint")
    pr = table(spark, "print_runs", [{"isbn": i, "run_date": d, "quantity": q, "cost": 1} for i, d, q in runs])
    received, printed = defaultdict(int), defaultdict(int)
    for i, d, op, q in moves:
        if op == "PRINTER RECEIPT":
            received[(i, d)] += q
    for i, d, q in runs:
        printed[(i.strip(), d)] += q
    want = []
    for key in set(received) | set(printed):
        r, p = received.get(key), printed.get(key)
        if p is None:
            want.append((*key, r, None, "receipt without run"))
        elif r is None:
            if key[1] >= since:
                want.append((*key, None, p, "run without receipt"))
        elif r != p:
            want.append((*key, r, p, "quantity differs"))
    got = movements.receipt_differences(mv, pr, since).select("isbn", "day", "received", "printed", "status")
    assert len(want) == 4 and _rows(got) == sorted(want, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_books_without_print_run_are_registered_physical_movers(spark):
    # Made-up movements and register: an e-book, an unregistered ISBN, a zero-only mover.
    moves = [("978A", 5), ("978B", -2), ("978E", 3), ("978X", 1), ("978Z", 0)]
    products = table(spark, "products", [{"isbn": "978A ", "title": "A"}, {"isbn": "978B", "title": "B"},
                                         {"isbn": "978E", "title": "E (ebook)"}, {"isbn": "978Z", "title": "Z"}])
    pr = table(spark, "print_runs", [{"isbn": " 978A", "run_date": dt.date(2020, 1, 1), "quantity": 1, "cost": 1}])
    mv = spark.createDataFrame(moves, "isbn string, physical bigint")
    got = movements.books_without_print_run(mv, products, pr)
    assert _rows(got) == [("978B",)]


def test_last_divergence_per_isbn_and_measure(spark):
    # Made-up monthly differences, with nulls, zeros and a month past the limit.
    m = [dt.date(2023, k, 1) for k in range(1, 7)]
    diffs = [("978A", m[0], 1, 0, None), ("978A", m[2], 0, -2, 0), ("978A", m[5], 3, 0, 0),
             ("978B", m[1], 0, 0, 4), ("978B", m[3], None, 0, -1), ("978C", m[4], 0, 0, 0)]
    df = spark.createDataFrame(diffs, "isbn string, month date, sales_diff bigint, own_diff bigint, third_diff bigint")
    for before in (None, m[5]):
        last = {}
        for isbn, month, *vals in diffs:
            for measure, v in zip(("sales", "own", "third"), vals):
                if v not in (None, 0) and (before is None or month < before):
                    last[(isbn, measure)] = max(last.get((isbn, measure), month), month)
        want = sorted((i, meas, mo) for (i, meas), mo in last.items())
        assert _rows(reconciliation.last_divergence(df, before)) == want


def test_billing_monthly_comparison_counts_freight_once_per_document(spark):
    # Made-up ERP lines (freight repeated on each line of a document, a delivered copy, a
    # return, an operation outside sales) and invoice lines (a freight line, a copy, an old year).
    j, f = dt.date(2023, 1, 10), dt.date(2023, 2, 3)
    base = {"company": "1", "customer_name": "C", "isbn": "978", "erp_name": "B", "quantity": 1,
            "unit_price": 1, "fiscal_code": "5102"}
    erp = [dict(base, source_file="e", row_no=1, invoice_no="0007", doc_no=1, operation="SALE", issue_date=j,
                amount=100, freight=6),
           dict(base, source_file="e", row_no=2, invoice_no="0007", doc_no=1, operation="SALE", issue_date=j,
                amount=50, freight=6),
           dict(base, source_file="e", row_no=2, invoice_no="0007", doc_no=1, operation="SALE", issue_date=j,
                amount=50, freight=6),
           dict(base, source_file="e", row_no=3, invoice_no="8", doc_no=2, operation="SALES RETURN", issue_date=f,
                amount=20, freight=1),
           dict(base, source_file="e", row_no=4, invoice_no="9", doc_no=3, operation="TRANSFER", issue_date=f,
                amount=999, freight=9)]
    rules = table(spark, "operation_rules", [{"operation": "SALE", "sales_factor": 1},
                                             {"operation": "SALES RETURN", "sales_factor": -1},
                                             {"operation": "TRANSFER", "sales_factor": 0}])
    line = {"branch": 1, "series": "1", "customer_name": "C", "fiscal_code": "5102", "gross": 0, "units": 1,
            "own_delta": 0, "third_delta": 0, "isbn": "978"}
    inv = [dict(line, invoice_no=7, item_no=1, issue_date=j, title="B", net=150),
           dict(line, invoice_no=7, item_no=2, issue_date=j, title="Freight", net=6),
           dict(line, invoice_no=7, item_no=2, issue_date=j, title="Freight", net=6),
           dict(line, invoice_no=8, item_no=1, issue_date=f, title="B", net=-20),
           dict(line, invoice_no=5, item_no=1, issue_date=dt.date(2010, 1, 5), title="B", net=70)]
    got = reconciliation.billing_monthly_comparison(table(spark, "erp_lines", erp), table(spark, "invoice_lines", inv),
                                                    rules, years=(2019, 2024))
    cols = defaultdict(lambda: [Decimal(0)] * 4)
    seen, doc_freight = set(), {}
    for r in erp:
        if (r["source_file"], r["row_no"]) in seen or r["operation"] == "TRANSFER":
            continue
        seen.add((r["source_file"], r["row_no"]))
        sign = -1 if r["operation"] == "SALES RETURN" else 1
        cols[r["issue_date"].replace(day=1)][0] += sign * r["amount"]
        key = (r["issue_date"], int(r["invoice_no"]), r["doc_no"])
        doc_freight[key] = max(doc_freight.get(key, sign * r["freight"]), sign * r["freight"])
    for (day, _, _), fr in doc_freight.items():
        cols[day.replace(day=1)][1] += fr
    seen = set()
    for r in inv:
        key = (r["branch"], r["series"], r["invoice_no"], r["item_no"])
        if key in seen or not 2019 <= r["issue_date"].year <= 2024:
            continue
        seen.add(key)
        cols[r["issue_date"].replace(day=1)][3 if r["title"] == "Freight" else 2] += r["net"]
    want = sorted((m, *v) for m, v in cols.items())
    assert _rows(got) == want


def test_launch_histograms_bin_print_titles_launch_units(spark):
    from colophon.plans import launches
    # Made-up catalogue: two print books, an e-book, a programme title, an unregistered book,
    # with a late line so that every horizon is mature.
    products = table(spark, "products", [
        {"isbn": "978A", "title": "A"}, {"isbn": "978B", "title": "B"},
        {"isbn": "978E", "title": "E ebook"}, {"isbn": "978P", "title": "P", "collection": "Programme"}])
    line = {"branch": 1, "series": "1", "customer_name": "C", "fiscal_code": "5102", "gross": 0, "net": 0,
            "own_delta": 0, "third_delta": 0, "title": "T"}
    sales = [("978A", dt.date(2020, 1, 5), 120), ("978A", dt.date(2020, 3, 5), 380), ("978A", dt.date(2020, 9, 1), 600),
             ("978B", dt.date(2020, 2, 2), 50), ("978B", dt.date(2020, 2, 20), 950), ("978E", dt.date(2020, 1, 1), 10),
             ("978P", dt.date(2020, 1, 1), 20), ("978U", dt.date(2020, 1, 1), 30), ("978A", dt.date(2023, 6, 1), 1)]
    lines = table(spark, "invoice_lines", [dict(line, isbn=i, issue_date=d, units=u, invoice_no=n, item_no=1)
                                           for n, (i, d, u) in enumerate(sales)])
    got = launches.launch_histograms(lines, products, horizons=(1, 4, 12), lo=0.0, hi=1000.0, bins=20)
    per_title = {r["isbn"]: r for r in launches.launch_sales(lines).collect()}
    want = []
    for n in (1, 4, 12):
        values = [per_title[i][f"units_{n}"] for i in ("978A", "978B", "978U") if per_title[i][f"units_{n}"] is not None]
        for b in range(1, 21):
            lower, upper = (b - 1) * 50.0, b * 50.0
            count = sum(1 for v in values if lower <= v < upper or (b == 20 and v == upper))
            want.append((n, b, lower, upper, count))
    assert sum(w[4] for w in want) > 0
    assert sorted(map(tuple, got.select("horizon", "bin", "lower", "upper", "titles").collect())) == sorted(want)


def _sold_lines(spark, sales):
    line = {"branch": 1, "series": "1", "customer_name": "C", "fiscal_code": "5102", "gross": 0, "net": 1,
            "own_delta": 0, "third_delta": 0, "issue_date": dt.date(2023, 1, 1), "units": 1}
    return table(spark, "invoice_lines", [dict(line, isbn=i, title=t, invoice_no=n, item_no=1)
                                          for n, (i, t) in enumerate(sales)])


def test_reference_gaps_in_the_product_register(spark):
    # Made-up register: a product listed twice without a rate, one with a rate, one without a
    # launch date; sales include freight, a null ISBN, an unregistered book and merchandise.
    products = table(spark, "products", [
        {"isbn": "978A", "title": "A", "launch_date": dt.date(2020, 1, 1), "royalty_rate": 0.1},
        {"isbn": "978B ", "title": "B", "launch_date": dt.date(2020, 1, 1)},
        {"isbn": "978B", "title": "B", "launch_date": dt.date(2020, 1, 1)},
        {"isbn": "978C", "title": "C"}])
    sales = [("978A", "A"), (" 978B", "B"), ("978B", "B"), ("978C", "C"), ("978U", "U"), (None, "N"),
             ("FRT", "Freight"), ("MRC1", "Mug")]
    lines = _sold_lines(spark, sales)
    reg = [("978A", 0.1, dt.date(2020, 1, 1)), ("978B", None, dt.date(2020, 1, 1)), ("978C", None, None)]
    sold = {i.strip() for i, t in sales if i is not None}
    books = {i for i in sold if "9" < i < "A"}
    no_rate = sorted((i,) for i in books if any(r[0] == i and r[1] is None for r in reg))
    assert _rows(stock.missing_royalty_rates(products, lines)) == no_rate == [("978B",), ("978C",)]
    from colophon.plans.revenue import isbns_without_launch_date
    sold_titles = {i.strip() for i, t in sales if i is not None and t != "Freight"}
    no_launch = sorted((i,) for i in sold_titles if not any(r[0] == i and r[2] is not None for r in reg))
    assert _rows(isbns_without_launch_date(lines, products)) == no_launch


def test_report_names_against_the_register_and_the_erp(spark):
    # Made-up names: case and padding differ, one ERP name belongs to two products.
    products = table(spark, "products", [{"isbn": "978A", "erp_name": "Book A"}, {"isbn": "978T1", "erp_name": "TWIN"},
                                         {"isbn": "978T2", "erp_name": "twin"}])
    names = ["BOOK A ", "book a", "TWIN", "NEW BOOK"]
    history = spark.createDataFrame([(n, dt.date(2023, 1, 1), 0, 0, 0) for n in names],
                                    "product string, balance_date date, own_balance bigint, "
                                    "third_balance bigint, event_balance bigint")
    keys = Counter(n.strip().upper() for n in ("Book A", "TWIN", "twin"))
    want = sorted((n,) for n in names if keys.get(n.strip().upper()) != 1)
    assert _rows(stock.unmatched_report_names(history, products)) == want
    base = {"company": "1", "customer_name": "C", "isbn": "978", "quantity": 1, "unit_price": 1, "amount": 1,
            "freight": 0, "fiscal_code": "5102", "invoice_no": "1", "doc_no": 1, "operation": "SALE",
            "issue_date": dt.date(2023, 1, 1), "source_file": "e"}
    erp = table(spark, "erp_lines", [dict(base, erp_name=n, row_no=k) for k, n in enumerate([" book a", "Other"])])
    moved = {" book a".strip().upper(), "OTHER"}
    want = sorted((n,) for n in set(names) if n.strip().upper() not in moved)
    assert _rows(movements.products_without_movements(history, erp)) == want


def test_billing_item_differences_keep_gaps_at_or_above_the_tolerance(spark):
    # Made-up ERP and invoice items: equal, a cent apart (above the half-cent tolerance), a
    # return, items on one side only, a zero-revenue invoice line and a freight line.
    d = dt.date(2023, 4, 1)
    base = {"company": "1", "customer_name": "C", "erp_name": "B", "quantity": 1, "unit_price": 1, "freight": 0,
            "fiscal_code": "5102", "issue_date": d, "source_file": "e", "doc_no": 1}
    erp = [("0001", "978A", "SALE", "10.00"), ("0002", "978A", "SALE", "10.00"), ("3", "978A", "SALE", "10.00"),
           ("4", "978B", "SALES RETURN", "5.00"), ("5", "978C", "SALE", "7.00")]
    erp_rows = [dict(base, invoice_no=n, isbn=i, operation=op, amount=Decimal(a), row_no=k)
                for k, (n, i, op, a) in enumerate(erp)]
    rules = table(spark, "operation_rules", [{"operation": "SALE", "sales_factor": 1},
                                             {"operation": "SALES RETURN", "sales_factor": -1}])
    line = {"branch": 1, "series": "1", "customer_name": "C", "fiscal_code": "5102", "gross": 0, "units": 1,
            "own_delta": 0, "third_delta": 0, "issue_date": d}
    inv = [(1, "978A", "B", "10.00"), (2, "978A", "B", "10.00"), (3, "978A", "B", "10.01"),
           (4, "978B", "B", "-5.00"), (6, "978D", "B", "3.00"), (6, "978E", "B", "0"), (6, None, "Freight", "2.00"),
           (5, None, "Only C", "7.00"), (7, None, "Shared", "4.00")]
    products = table(spark, "products", [{"isbn": "978C", "title": "Only C "}, {"isbn": "978F", "title": "Shared"},
                                         {"isbn": "978G", "title": "Shared"}])
    inv_rows = [dict(line, invoice_no=n, item_no=k, isbn=i, title=t, net=Decimal(v)) for k, (n, i, t, v) in enumerate(inv)]
    got = reconciliation.billing_item_differences(table(spark, "erp_lines", erp_rows),
                                                  table(spark, "invoice_lines", inv_rows), rules, products,
                                                  years=(2019, 2024), tolerance=0.005)
    sides = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for n, i, op, a in erp:
        sides[(d, int(n), i)][0] += (-1 if op == "SALES RETURN" else 1) * Decimal(a)
    for n, i, t, v in inv:
        if t != "Freight" and Decimal(v) != 0:
            sides[(d, n, "978C" if t == "Only C" else i)][1] += Decimal(v)
    want = sorted((*k, e.quantize(Decimal("0.01")), v.quantize(Decimal("0.01")))
                  for k, (e, v) in sides.items() if abs(e - v) >= Decimal("0.005"))
    assert len(want) == 3
    assert _rows(got) == want


def test_unmatched_erp_lines_give_one_row_per_reason(spark):
    # Made-up ERP lines: matched, headerless, ruleless, both, and a delivered copy.
    base = {"company": "1", "customer_name": "C", "isbn": "978", "erp_name": "B", "quantity": 1, "unit_price": 1,
            "amount": 1, "freight": 0, "fiscal_code": "5102", "invoice_no": "1", "issue_date": dt.date(2023, 1, 1),
            "source_file": "e"}
    erp = [(1, 10, "SALE"), (2, 99, "SALE"), (3, 10, " GIFT "), (4, 98, "GIFT"), (4, 98, "GIFT")]
    erp_rows = [dict(base, row_no=r, doc_no=doc, operation=op) for r, doc, op in erp]
    headers = table(spark, "invoice_headers", [{"doc_no": 10}])
    rules = table(spark, "operation_rules", [{"operation": "SALE ", "sales_factor": 1}])
    got = movements.unmatched_erp_lines(table(spark, "erp_lines", erp_rows), headers, rules)
    want = []
    for r, doc, op in sorted(set(erp)):
        if doc != 10:
            want.append((r, "header"))
        if op.strip() != "SALE":
            want.append((r, "operation"))
    assert sorted(map(tuple, got.select("row_no", "reason").collect())) == sorted(want)


def test_unresolved_consignment_names_on_consigning_lines_only(spark):
    from colophon.plans import consignment
    # Made-up report lines: consignment moves under known and unknown customers and products,
    # a null customer, and a non-consignment line whose unknown names must not count.
    cols = ["product", "customer_name", "third_in", "third_out", "event_in", "event_out"]
    spliced_rows = [("BOOK A", " Shop One", 5, 0, 0, 0), ("book a", "Shop Two", 0, 2, 0, 0),
                    ("MYSTERY", "Shop One", 0, 0, 1, 0), ("BOOK A", None, 0, 0, 0, 3),
                    ("GHOST", "Nobody", 0, 0, 0, 0)]
    spliced = spark.createDataFrame(spliced_rows, "product string, customer_name string, third_in bigint, "
                                    "third_out bigint, event_in bigint, event_out bigint")
    headers = table(spark, "invoice_headers", [{"doc_no": 1, "customer_name": "Shop One "}])
    products = table(spark, "products", [{"isbn": "978A", "erp_name": "BOOK A"}])
    moving = [dict(zip(cols, r)) for r in spliced_rows if any(r[2:])]
    known = {"Shop One"}
    want = {("customer", n) for n in {(r["customer_name"].strip() if r["customer_name"] else None) for r in moving}
            if n not in known}
    want |= {("product", r["product"]) for r in moving if r["product"].strip().upper() != "BOOK A"}
    got = consignment.unresolved_consignment_names(spliced, headers, products)
    assert _rows(got) == sorted(want, key=lambda r: tuple((x is None, str(x)) for x in r))
    assert ("customer", None) in want and ("product", "GHOST") not in want


def test_title_scorecard_lifetime_balance_and_loss(spark):
    from colophon.plans import launches
    # Made-up books: A sells over three months and has balances before, on and after its last
    # sales month end; B has no print run and no balances; M is merchandise.
    products = table(spark, "products", [{"isbn": "978A", "erp_name": "BOOK A"}, {"isbn": "978B", "erp_name": "BOOK B"}])
    sales = [("978A", dt.date(2022, 11, 20), 30), ("978A", dt.date(2023, 1, 3), 12), ("978A", dt.date(2023, 1, 28), -2),
             ("978B", dt.date(2023, 1, 9), 4), ("MRC1", dt.date(2023, 2, 1), 9)]
    line = {"branch": 1, "series": "1", "customer_name": "C", "fiscal_code": "5102", "gross": 0, "net": 0,
            "own_delta": 0, "third_delta": 0, "title": "T"}
    lines = table(spark, "invoice_lines", [dict(line, isbn=i, issue_date=d, units=u, invoice_no=n, item_no=1)
                                           for n, (i, d, u) in enumerate(sales)])
    runs = table(spark, "print_runs", [{"isbn": "978A", "run_date": dt.date(2022, 10, 1), "quantity": 100, "cost": 500},
                                       {"isbn": "978A", "run_date": dt.date(2023, 5, 1), "quantity": 50, "cost": 300}])
    balances = [("BOOK A", dt.date(2022, 12, 1), 60, 5, 0), ("book a ", dt.date(2023, 1, 31), 50, 4, 1),
                ("BOOK A", dt.date(2023, 2, 15), 40, 4, 1)]
    history = spark.createDataFrame(balances, "product string, balance_date date, own_balance bigint, "
                                    "third_balance bigint, event_balance bigint")
    got = {r["isbn"]: r for r in launches.title_scorecard(lines, products, runs, history).collect()}
    assert set(got) == {"978A", "978B"}
    a = got["978A"]
    assert (a["lifetime_units"], a["months_on_sale"]) == (40, 3)
    assert (a["own_balance"], a["third_balance"], a["event_balance"]) == (50, 4, 1)
    assert a["loss"] == 150 - 40 - (50 + 4 + 1)
    b = got["978B"]
    assert (b["lifetime_units"], b["months_on_sale"], b["own_balance"], b["loss"]) == (4, 1, None, None)


def test_lines_without_header_match_no_usable_header(spark):
    # Made-up invoices: a padded tax id that still matches, a line copied twice, a header of
    # a correction letter and one numbered 0 (neither identifies an invoice), a header of the
    # other branch, and a line with no tax id.
    d = dt.date(2023, 4, 3)
    headers = [(1, "LUMEN EDITORIAL LTDA", "000101", d, "T1", "1", "SALE"),
               (2, "LUMEN EDITORIAL LTDA", "000102", d, "T2", "CC", "SALE"),
               (3, "LUMEN EDITORIAL LTDA", "0", d, "T3", "1", "SALE"),
               (4, "OTHER LTDA", "000104", d, "T4", "1", "SALE"),
               (5, "LUMEN EDITORIAL LTDA", "000105", d, "T5", "1", "GIFT")]
    lines = [(d, 1, "1", 101, 1, " T1 "), (d, 1, "1", 101, 2, "T1"), (d, 1, "1", 102, 1, "T2"),
             (d, 1, "1", 102, 1, "T2"), (d, 1, "1", 0, 1, "T3"), (d, 2, "1", 104, 1, "T4"),
             (d, 1, "1", 104, 1, "T4"), (d, 1, "1", 105, 1, None), (d, 1, "1", 105, 2, "T5")]
    header_df = table(spark, "invoice_headers", [
        {"doc_no": n, "company": c, "invoice_no": i, "issue_date": day, "tax_id": t, "series": s, "operation": o}
        for n, c, i, day, t, s, o in headers])
    line_df = table(spark, "invoice_lines", [
        {"issue_date": day, "branch": b, "series": s, "invoice_no": i, "item_no": k, "tax_id": t, "isbn": "978"}
        for day, b, s, i, k, t in lines])
    usable = set()
    for _, c, i, day, t, s, _ in headers:
        if s.strip() != "CC" and int(i) != 0:
            usable.add((day, 1 if c.strip() == "LUMEN EDITORIAL LTDA" else 2, int(i), t.strip()))
    want = sorted({(b, s, i, k) for day, b, s, i, k, t in lines
                   if t is None or (day, b, i, t.strip()) not in usable})
    imported = invoices.import_invoice_lines(line_df, header_df)
    got = invoices.lines_without_header(imported).select("branch", "series", "invoice_no", "item_no")
    assert _rows(got) == want


def test_ledger_isbns_without_title_are_calendar_books_off_the_register(spark):
    # Made-up ledger keys: a padded register ISBN that still counts as titled, a non-book
    # code, an ISBN seen only outside the calendar, and one ISBN on several days.
    ledger = spark.createDataFrame(
        [("978A", True), ("978A", True), ("978B", True), ("978C", False), ("978D", True),
         ("ABC", True), ("0123", True)], "isbn string, in_calendar boolean")
    products = table(spark, "products", [{"isbn": " 978B "}, {"isbn": "978X"}])
    titled = {"978B", "978X"}
    want = sorted({(i,) for i, cal in ledger.collect()
                   if cal and "9" < i < "A" and i not in titled})
    assert _rows(stock.ledger_isbns_without_title(ledger, products)) == want


def _interpolated(values, p):
    s = sorted(values)
    pos = p * (len(s) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(s) - 1)
    return s[lo] + (s[hi] - s[lo]) * (pos - lo)


def test_launch_outliers_exceed_the_median_fence_of_their_horizon(spark):
    from colophon.plans import launches
    # Made-up catalogue: eight print books with one far-selling launch, an e-book and a
    # programme title that sell more still but are not print titles, a book with two lines on
    # its launch month, and a late line so that every horizon is mature.
    products = table(spark, "products", [{"isbn": f"978{c}", "title": c} for c in "ABCDEFGH"]
                     + [{"isbn": "978E1", "title": "E1 ebook"},
                        {"isbn": "978P1", "title": "P1", "collection": "Programme"}])
    line = {"branch": 1, "series": "1", "customer_name": "C", "fiscal_code": "5102", "gross": 0, "net": 0,
            "own_delta": 0, "third_delta": 0, "title": "T"}
    sales = [("978A", dt.date(2021, 1, 4), 10), ("978B", dt.date(2021, 1, 4), 12), ("978C", dt.date(2021, 1, 4), 11),
             ("978D", dt.date(2021, 1, 4), 13), ("978E", dt.date(2021, 1, 4), 9), ("978F", dt.date(2021, 1, 4), 10),
             ("978G", dt.date(2021, 1, 4), 7), ("978G", dt.date(2021, 1, 20), 5), ("978H", dt.date(2021, 1, 4), 500),
             ("978H", dt.date(2021, 6, 4), 900), ("978A", dt.date(2021, 3, 1), 40), ("978E1", dt.date(2021, 1, 4), 5000),
             ("978P1", dt.date(2021, 1, 4), 4000), ("978A", dt.date(2024, 6, 1), 1)]
    lines = table(spark, "invoice_lines", [dict(line, isbn=i, issue_date=d, units=u, invoice_no=n, item_no=1)
                                           for n, (i, d, u) in enumerate(sales)])
    per_title = {r["isbn"]: r for r in launches.launch_sales(lines).collect()}
    print_isbns = [f"978{c}" for c in "ABCDEFGH"]
    want = []
    for n in (1, 4, 12):
        values = {i: per_title[i][f"units_{n}"] for i in print_isbns if per_title[i][f"units_{n}"] is not None}
        q1, med, q3 = (_interpolated(values.values(), p) for p in (0.25, 0.5, 0.75))
        fence = med + 1.5 * (q3 - q1)
        want += sorted([(n, i, v) for i, v in values.items() if v > fence], key=lambda r: (-r[2], r[1]))
    assert any(i == "978H" for _, i, _ in want)
    got = launches.launch_outliers(lines, products, horizons=(1, 4, 12), k=1.5)
    assert [(r["horizon"], r["isbn"], r["value"]) for r in got.collect()] == want
