"""Runners: load the raw tables of one folder and run a job on them.

Each runner takes ``(spark, base_dir)``, where ``base_dir`` holds one
``<table>.parquet`` per raw table, and returns the job's DataFrame without
running it, so callers decide whether to show, collect or write it. Default
parameters (dates, years, accounts, k) are the jobs' own defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colophon.plans import (
    consignment, customers, expenses, invoices, launches, movements, reconciliation, revenue, stock,
)
from colophon.sources import stock_report as report
from colophon.sources.tables import Tables


def _spliced(t: Tables) -> DataFrame:
    return report.splice_movements(report.parse_stock_report(t.stock_report))


def _ledger(t: Tables) -> DataFrame:
    closing = report.closing_lines(report.parse_stock_report(t.stock_report, keep_block=True))
    history = stock.daily_balances(report.splice_movements(closing, closing=True))
    return stock.build_ledger(history, t.products, t.print_runs, t.invoice_lines)


# --------------------------------------------------------------------------- stock

def parse_stock_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.parse_stock_report(Tables(spark, base_dir).stock_report)


def stock_balance_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.stock_balance_history(_spliced(Tables(spark, base_dir)))


def daily_stock_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.daily_stock_ledger(_ledger(Tables(spark, base_dir)))


def monthly_stock_valuation(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.monthly_stock_valuation(_ledger(Tables(spark, base_dir)))


def title_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return stock.title_margin(_ledger(t), t.products, t.invoice_lines)


def formatted_margin_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.formatted_margin_report(title_margin(spark, base_dir))


def moving_average_unit_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.moving_average_unit_cost(_ledger(Tables(spark, base_dir)))


def stock_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.stock_turnover(_ledger(Tables(spark, base_dir)))


def monthly_cost_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.monthly_cost_flows(_ledger(Tables(spark, base_dir)))


def product_stock_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.product_stock_panel(_ledger(Tables(spark, base_dir)))


def product_income_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return stock.product_income_panel(t.invoice_lines, stock.product_stock_panel(_ledger(t)))


def opening_continuity(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    moves = report.parse_stock_report(t.stock_report)
    history = stock.stock_balance_history(report.splice_movements(moves))
    return stock.opening_continuity(moves, history, t.products)


def consignment_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    valuation = stock.monthly_stock_valuation(_ledger(t))
    latest = report.latest_base_exports(report.parse_stock_report(t.stock_report))
    consigned = report.lines_with(t.stock_report, consignment.CONSIGNMENT_COLUMNS)
    moves = report.splice_movements(report.parse_stock_report(consigned, latest=latest))
    return consignment.consignment_balances(moves, t.invoice_headers, t.customers, t.products, valuation)


def consignment_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    signed = movements.signed_lines(t.erp_lines, t.invoice_headers, t.customers, t.operation_rules)
    return consignment.consignment_statements(signed, _ledger(t))


# --------------------------------------------------------------------------- movements and checks

def stock_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return movements.stock_movements(t.erp_lines, t.invoice_headers, t.customers, t.operation_rules)


def stock_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reconciliation.stock_reconciliation(t.invoice_lines, t.erp_lines, t.invoice_headers,
                                               t.operation_rules)


def reconciliation_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reconciliation.reconciliation_movements(t.invoice_lines, t.erp_lines, t.invoice_headers, t.operation_rules)


def billing_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reconciliation.billing_reconciliation(t.erp_lines, t.invoice_lines, t.operation_rules)


def billing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reconciliation.billing_summary(t.billing_items, t.invoice_lines)


def duplicate_invoice_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconciliation.duplicate_invoice_numbers(Tables(spark, base_dir).erp_lines)


def missing_references(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reconciliation.missing_references(t.invoice_lines, t.erp_lines, t.products, t.customers,
                                             t.operation_rules, t.invoice_headers)


def import_invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return invoices.import_invoice_lines(t.invoice_lines, t.invoice_headers)


def operating_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    return expenses.operating_expenses(Tables(spark, base_dir).expense_series)


# --------------------------------------------------------------------------- revenue

def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.monthly_revenue(t.invoice_lines, t.products)


def launch_backlist_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.launch_backlist_revenue(t.invoice_lines, t.products)


def lifecycle_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.lifecycle_mix(t.invoice_lines, t.products)


def best_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.best_sellers(t.invoice_lines, t.products)


def sales_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.sales_histogram(t.invoice_lines, t.products)


def top_titles_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.top_titles_by_class(t.invoice_lines, t.products)


def launch_date_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.launch_date_mismatches(t.invoice_lines, t.products)


def listed_buyer_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.listed_buyer_sales(Tables(spark, base_dir).invoice_lines)


def presales(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.presales(Tables(spark, base_dir).erp_lines)


def approx_distinct_titles_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.approx_distinct_titles_by_month(Tables(spark, base_dir).invoice_lines)


def year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.year_over_year(Tables(spark, base_dir).invoice_lines)


def title_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.title_lifecycle(t.invoice_lines, t.products)


def edition_merged_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.title_lifecycle(t.invoice_lines, t.products, t.edition_aliases)


def annual_review(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.annual_review(t.invoice_lines, t.products)


def quarterly_account_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.quarterly_account_growth(Tables(spark, base_dir).invoice_lines)


def monthly_operating_result(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.monthly_operating_result(title_margin(spark, base_dir), operating_expenses(spark, base_dir))


def lifecycle_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.lifecycle_variance(t.invoice_lines, t.products)


def account_title_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.account_title_matrix(t.invoice_lines, t.products)


def title_month_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.title_month_matrix(t.invoice_lines, t.products)


def revenue_by_format(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.revenue_by_format(t.invoice_lines, t.products)


def titles_launched(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.titles_launched(t.invoice_lines, t.products)


def launch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.launch_counts(Tables(spark, base_dir).products)


# --------------------------------------------------------------------------- launches

def launch_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return launches.launch_sales(Tables(spark, base_dir).invoice_lines)


def launch_consigned_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return launches.launch_consigned_mean(Tables(spark, base_dir).invoice_lines)


def launch_consignment(spark: SparkSession, base_dir: str) -> DataFrame:
    return launches.launch_consignment(Tables(spark, base_dir).invoice_lines)


def print_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return launches.print_run_summary(Tables(spark, base_dir).print_runs)


def consignment_sell_through(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return launches.consignment_sell_through(t.invoice_lines, t.products)


def launch_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return launches.launch_distribution(t.invoice_lines, t.products)


def sales_front_loading(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return launches.sales_front_loading(t.invoice_lines, t.products)


def launch_box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return launches.launch_box_summary(t.invoice_lines, t.products)


def approx_launch_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return launches.approx_launch_quantiles(t.invoice_lines, t.products)


# --------------------------------------------------------------------------- customers

def revenue_by_operation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.revenue_by_operation(t.invoice_lines, t.operation_rules)


def customer_operation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.customer_operation_matrix(t.invoice_lines, t.operation_rules)


def customer_quarter_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.customer_quarter_matrix(t.invoice_lines, t.operation_rules)


def segment_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.segment_customers(t.invoice_lines, t.customers)


def segment_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.segment_matrix(t.invoice_lines, t.customers, t.operation_rules)


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.top_customers(t.invoice_lines, t.products)


def top_customer_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.top_customer_trend(t.invoice_lines, t.products)


def recent_buyer_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.recent_buyer_contacts(t.customers, t.invoice_lines)


def duplicate_tax_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.duplicate_tax_ids(Tables(spark, base_dir).customers)


# --------------------------------------------------------------------------- further checks and views

def title_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    history = stock.stock_balance_history(_spliced(t))
    return launches.title_scorecard(t.invoice_lines, t.products, t.print_runs, history)


def monthly_closing_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.monthly_closing_balances(stock_balance_history(spark, base_dir))


def unmatched_report_names(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return stock.unmatched_report_names(stock_balance_history(spark, base_dir), t.products)


def missing_royalty_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return stock.missing_royalty_rates(t.products, t.invoice_lines)


def ledger_isbns_without_title(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return stock.ledger_isbns_without_title(_ledger(t), t.products)


def isbns_without_launch_date(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.isbns_without_launch_date(t.invoice_lines, t.products)


def lines_without_header(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoices.lines_without_header(import_invoice_lines(spark, base_dir))


def unmatched_erp_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return movements.unmatched_erp_lines(t.erp_lines, t.invoice_headers, t.operation_rules)


def products_without_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return movements.products_without_movements(stock_balance_history(spark, base_dir), t.erp_lines)


def consigned_balance_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return movements.consigned_balance_differences(stock_balance_history(spark, base_dir),
                                                   stock_movements(spark, base_dir), t.products)


def books_without_print_run(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return movements.books_without_print_run(stock_movements(spark, base_dir), t.products, t.print_runs)


def duplicate_print_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return movements.duplicate_print_runs(Tables(spark, base_dir).print_runs)


def receipt_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return movements.receipt_differences(stock_movements(spark, base_dir), t.print_runs)


def last_stock_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconciliation.last_divergence(stock_reconciliation(spark, base_dir))


def billing_control_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reconciliation.billing_control_totals(t.erp_lines, t.operation_rules)


def billing_monthly_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reconciliation.billing_monthly_comparison(t.erp_lines, t.invoice_lines, t.operation_rules)


def billing_item_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reconciliation.billing_item_differences(t.erp_lines, t.invoice_lines, t.operation_rules, t.products)


def launch_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return launches.launch_histograms(t.invoice_lines, t.products)


def launch_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return launches.launch_outliers(t.invoice_lines, t.products)


def unresolved_consignment_names(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return consignment.unresolved_consignment_names(_spliced(t), t.invoice_headers, t.products)


def opening_cost_basis(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return movements.opening_cost_basis(stock_movements(spark, base_dir), stock.daily_balances(_spliced(t)),
                                        t.products, t.print_runs, t.invoice_lines)


def balances_from_opening(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return movements.balances_from_opening(stock_movements(spark, base_dir), stock.daily_balances(_spliced(t)),
                                           t.products, t.print_runs)
