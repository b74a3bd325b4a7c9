"""Rows numbered within documents, the lists behind the stock reconciliation, and box summaries."""

import datetime as dt

from pyspark.sql import functions as F

from colophon.operators.ordering import row_numbers
from colophon.operators.stats import box_summary
from colophon.plans.reconciliation import reconciliation_movements, stock_reconciliation
from tests.builders import table

DAY, BOOK = dt.date(2024, 5, 6), "9780000000001"


def test_rows_of_one_large_group_are_numbered_across_tasks(spark):
    # Group 1 holds most rows and spans several sorted partitions; one group has a null key.
    df = spark.range(4000, numPartitions=5).select(
        F.when(F.col("id") % 10 == 0, F.lit(None)).when(F.col("id") % 10 == 1, 2).otherwise(1).alias("k"),
        F.hash("id").alias("o"), "id")
    got = row_numbers(df, ["k"], ["o", "id"], "n").collect()
    groups = {}
    for r in got:
        groups.setdefault(r.k, []).append((r.o, r.id, r.n))
    assert {k: len(v) for k, v in groups.items()} == {None: 400, 2: 400, 1: 3200}
    for rows in groups.values():
        assert [n for _, _, n in sorted(rows)] == list(range(1, len(rows) + 1))


def _erp(row_no, doc_no, operation, quantity, **kw):
    return {"source_file": "a", "row_no": row_no, "doc_no": doc_no, "operation": operation, "quantity": quantity, "isbn": BOOK,
            "issue_date": DAY, "company": "LUMEN EDITORIAL LTDA", "invoice_no": f"{doc_no:09d}", **kw}


def test_lists_explain_why_stock_differs(spark):
    # Made-up documents: 1 is manual, 2 a depot transfer without header, 3 neutral, 4 manual and an adjustment.
    rules = table(spark, "operation_rules", [
        {"operation": "SALE", "sales_factor": 1, "own_factor": -1, "third_factor": 0},
        {"operation": "TRANSFER TO DEPOT", "sales_factor": 0, "own_factor": -1, "third_factor": 0}])
    heads = table(spark, "invoice_headers", [
        {"doc_no": n, "series": "1", "status": status, "doc_type": kind, "e_invoice_key": key, "issue_date": DAY, "invoice_no": str(n)}
        for n, status, kind, key in ((1, 27, 2, "  "), (3, 100, 3, "x"), (4, 27, 2, ""))])
    erp = table(spark, "erp_lines", [_erp(2, 1, "SALE", 5), _erp(1, 1, "SALE ", 3), _erp(1, 1, "SALE ", 3), _erp(3, 2, "TRANSFER TO DEPOT", 7),
                                     _erp(4, 4, "TRANSFER TO DEPOT", 2), _erp(5, 1, "UNKNOWN", 1)])
    lines = table(spark, "invoice_lines", [
        {"branch": 1, "series": "1", "invoice_no": 3, "item_no": 1, "issue_date": DAY, "isbn": BOOK, "units": 4, "own_delta": -4,
         "third_delta": 0, "fiscal_code": "5102"}])
    rows = reconciliation_movements(lines, erp, heads, rules).collect()
    got = sorted((r.kind, r.invoice_no, r.item_no, r.series, r.own_delta) for r in rows if r.own_delta is not None)
    assert got == [("adjustment", 2, 1, None, -7), ("adjustment", 4, 1, "1", -2), ("manual", 1, 1, "1", -3), ("manual", 1, 2, "1", -5),
                   ("manual", 4, 1, "1", -2), ("neutralised", 3, 1, "1", -4)]
    assert [(r.kind, r.item_no) for r in rows if r.own_delta is None] == [("manual", 3)]
    # The transfer has no header, so the reconciliation misses it on the invoice side; its row tells which line that is.
    # Line 4 counts once per kind there, against one line in the ERP.
    (diff,) = stock_reconciliation(lines, erp, heads, rules).collect()
    assert (diff.own_diff, diff.sales_diff) == (7 - 2, 4)


def test_box_summary_of_the_textbook_example(spark):
    df = spark.createDataFrame([("a", v) for v in (4.0, 1.0, 20.0, 2.0, None)] + [("b", 3.0)] * 3, "metric string, value double")
    rows = {r.metric: tuple(r)[1:] for r in box_summary(df, "metric", "value", ["a", "b", "c"]).collect()}
    assert rows == {"a": (4, 1.0, 1.75, 3.0, 8.0, 8.0, 0, 1), "b": (3, 3.0, 3.0, 3.0, 3.0, 3.0, 0, 0),
                    "c": (0, None, None, None, None, None, 0, 0)}
