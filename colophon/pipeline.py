"""Rebuild and store every dataset of one data folder, and write the exception reports.

All tables of a run go to one store and become visible together, so readers
never see this month's margin beside last month's ledger, and a run that stops
halfway changes nothing. Each intermediate that several datasets need (the
invoice table, the report's movement lines, the stock ledger) is stored once
and read from there.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.operators.rows import mark_distinct_lines
from colophon.plans import (
    consignment, customers, expenses, invoices, launches, movements, reconciliation, revenue, stock,
)
from colophon.session import materialize, work_dir
from colophon.sources import stock_report as report
from colophon.sources.files import write_report
from colophon.sources.store import Refresh, TableStore
from colophon.sources.tables import Tables

# The dashboards' datasets, each with its date column and the column whose sum serves as control total.
DATASETS = {
    "stock_balance_history": ("balance_date", "own_balance"),
    "daily_stock_ledger": ("ledger_date", "units"),
    "monthly_stock_valuation": ("month_end", "stock_value"),
    "title_margin": ("month", "net"),
    "consignment_balances": ("month", "balance"),
    "monthly_revenue": ("month", "net_total"),
    "launch_backlist_revenue": ("month", "launch_6"),
    "launch_counts": ("month", "print"),
    "operating_expenses": ("month", "amount"),
    "stock_movements": ("issue_date", "physical"),
}
FIGURES = "dataset string, row_count bigint, first_date date, last_date date, total double"


def build_datasets(t: Tables, run: Refresh) -> DataFrame:
    """Write every dataset and the lists of missing references; returns one row of figures per dataset.

    The figures (rows, first and last date, control total) are taken while a
    dataset is written and are stored with it as ``dataset_figures``.
    """
    figures = []

    def keep(name: str, df: DataFrame) -> DataFrame:
        run.replace(name, df)
        return run.read(name)

    def dataset(name: str, df: DataFrame) -> DataFrame:
        day, control = DATASETS[name]
        seen = run.replace(name, df, first_date=F.min(day), last_date=F.max(day), total=F.sum(control).cast("double"))
        figures.append((name, seen["row_count"], seen["first_date"], seen["last_date"], seen["total"] or 0.0))
        return run.read(name)

    lines = mark_distinct_lines(keep("invoices", invoices.import_invoice_lines(t.invoice_lines, t.invoice_headers)).drop("operation"))
    latest = report.latest_base_exports(report.parse_stock_report(t.stock_report))
    moves = keep("report_movements", report.splice_movements(report.parse_stock_report(t.stock_report, latest=latest)))
    balances = materialize(stock.daily_balances(moves))
    history = dataset("stock_balance_history", balances.drop("last_pos"))
    ledger = keep("stock_intervals", stock.build_ledger(balances, t.products, t.print_runs, lines))
    dataset("daily_stock_ledger", stock.daily_stock_ledger(ledger))
    valuation = dataset("monthly_stock_valuation", stock.monthly_stock_valuation(ledger))
    dataset("title_margin", stock.title_margin(ledger, t.products, lines))
    dataset("consignment_balances", consignment.consignment_balances(
        moves, t.invoice_headers, t.customers, t.products, valuation))
    dataset("monthly_revenue", revenue.monthly_revenue(lines, t.products))
    dataset("launch_backlist_revenue", revenue.launch_backlist_revenue(lines, t.products))
    dataset("launch_counts", revenue.launch_counts(t.products))
    dataset("operating_expenses", expenses.operating_expenses(t.expense_series))
    dataset("stock_movements", movements.stock_movements(t.erp_lines, t.invoice_headers, t.customers, t.operation_rules))

    keep("missing_products", stock.unmatched_report_names(history, t.products))
    keep("missing_tax_ids", consignment.unresolved_consignment_names(moves, t.invoice_headers, t.products))
    keep("missing_launch_dates", revenue.isbns_without_launch_date(lines, t.products))
    keep("missing_royalty_rates", stock.missing_royalty_rates(t.products, lines))
    return keep("dataset_figures", t.spark.createDataFrame(figures, FIGURES))


def refresh_datasets(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the datasets from the raw tables in ``base_dir`` and publish them as one version.

    Running it again replaces what the run before stored. ``out_dir`` defaults
    to a store for this data folder below the session's work folder.
    """
    store = TableStore(spark, out_dir or f"{work_dir(spark)}/datasets-{zlib.crc32(base_dir.rstrip('/').encode()):08x}")
    run = store.refresh()
    build_datasets(Tables(spark, base_dir), run)
    run.publish()
    return store.read("dataset_figures")


def exception_reports(t: Tables, run: Refresh) -> dict[str, Callable[[], DataFrame]]:
    """Lists of questionable records, by report name, built on the datasets of a refresh."""
    lines, invoice_table = run.read("invoices").drop("operation"), run.read("invoices")
    history, moved = run.read("stock_balance_history"), run.read("stock_movements")
    diffs = run.read("stock_differences")
    erp, heads, rules, products = t.erp_lines, t.invoice_headers, t.operation_rules, t.products
    return {
        "lines_without_header": lambda: invoices.lines_without_header(invoice_table),
        "unmatched_report_names": lambda: run.read("missing_products"),
        "default_royalty_rates": lambda: run.read("missing_royalty_rates"),
        "unresolved_consignment_names": lambda: run.read("missing_tax_ids"),
        "isbns_without_launch_date": lambda: run.read("missing_launch_dates"),
        "ledger_isbns_without_title": lambda: stock.ledger_isbns_without_title(run.read("stock_intervals"), products),
        "margin_report": lambda: stock.formatted_margin_report(run.read("title_margin")),
        "erp_lines_without_header_or_rule": lambda: movements.unmatched_erp_lines(erp, heads, rules),
        "products_without_movements": lambda: movements.products_without_movements(history, erp),
        "consigned_balance_differences": lambda: movements.consigned_balance_differences(history, moved, products),
        "books_without_print_run": lambda: movements.books_without_print_run(moved, products, t.print_runs),
        "receipt_differences": lambda: movements.receipt_differences(moved, t.print_runs),
        **{f"{kind}_movements": lambda kind=kind: run.read("reconciliation_movements").where(F.col("kind") == kind)
           for kind in ("manual", "production", "adjustment", "neutralised")},
        "last_stock_divergence": lambda: reconciliation.last_divergence(diffs),
        "duplicate_invoice_numbers": lambda: reconciliation.duplicate_invoice_numbers(erp),
        "billing_control_totals": lambda: reconciliation.billing_control_totals(erp, rules),
        "billing_monthly": lambda: reconciliation.billing_monthly_comparison(erp, lines, rules),
        "billing_differences": lambda: reconciliation.billing_reconciliation(erp, lines, rules),
        "billing_item_differences": lambda: reconciliation.billing_item_differences(erp, lines, rules, products),
        "missing_references": lambda: reconciliation.missing_references(lines, erp, products, t.customers, rules, heads),
        "recent_buyer_contacts": lambda: customers.recent_buyer_contacts(t.customers, lines),
        "launch_histograms": lambda: launches.launch_histograms(lines, products),
        "launch_outliers": lambda: launches.launch_outliers(lines, products),
    }


def publish(spark: SparkSession, base_dir: str, out_dir: str) -> list[str]:
    """Refresh the datasets under ``out_dir`` and write every exception report as headed CSV.

    Fails before anything is written if a print run is registered twice.
    Returns the names of the stored tables and the paths of the reports.
    """
    t = Tables(spark, base_dir)
    movements.assert_unique_print_runs(t.print_runs)
    store = TableStore(spark, out_dir)
    run = store.refresh()
    build_datasets(t, run)
    run.replace("stock_differences", reconciliation.stock_reconciliation(
        run.read("invoices").drop("operation"), t.erp_lines, t.invoice_headers, t.operation_rules))
    run.replace("reconciliation_movements", reconciliation.reconciliation_movements(
        t.invoice_lines, t.erp_lines, t.invoice_headers, t.operation_rules))
    written = sorted({entry.table for entry in run.entries})
    for name, build in exception_reports(t, run).items():
        write_report(build(), f"{store.root}/reports/{name}")
        written.append(f"{store.root}/reports/{name}")
    run.publish()
    return written
