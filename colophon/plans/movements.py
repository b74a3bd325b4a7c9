"""Signed stock movements from ERP lines, and the stock integrity checks built on them.

Each ERP line joins its header (by document number) and its operation rule;
physical stock moves by the header's document type and consigned or event
stock by the rule's nature. All joins are to tables with one row per key,
so lines are never doubled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.functions import is_book, is_digital, strip, upper_key
from colophon.operators.joins import checked_join
from colophon.plans.stock import book_sales_by_day, isbn_daily_balances, product_name_map

# Unregistered customers and missing settlement dates count from this day.
EARLY_DATE = date(2000, 1, 1)
# Operation of the printer's delivery of a print run.
PRINTER_RECEIPT = "PRINTER RECEIPT"


class DuplicatePrintRunError(ValueError):
    """Two print runs share an ISBN and date; costing cannot tell them apart."""


# ERP lines equal in these columns are copies of one delivered line.
ERP_LINE_KEY = ["source_file", "row_no"]


def distinct_erp_lines(erp_lines: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Each (source_file, row_no) once; a line delivered twice is a copy.

    With ``cols``, only the key and those columns, de-duplicated as whole
    projected rows (a hash aggregate rather than a sort; see
    :func:`colophon.operators.rows.distinct_lines`).
    """
    if cols is None:
        return erp_lines.dropDuplicates(ERP_LINE_KEY)
    return erp_lines.select(*ERP_LINE_KEY, *[c for c in cols if c not in ERP_LINE_KEY]).distinct()


# ERP columns that the signed movements read.
MOVEMENT_INPUT = ["doc_no", "operation", "isbn", "issue_date", "quantity"]


def customer_cutoffs(customers: DataFrame) -> DataFrame:
    """Per trimmed tax id: the earliest non-null cutoff among its registrations (null if none)."""
    return customers.groupBy(strip("tax_id").alias("_tax")).agg(
        F.min("cutoff_date").alias("_cutoff"), F.lit(True).alias("_registered"))


def _nature_sign(nature: str, prefix: str):
    n = F.col(nature)
    return (F.when(n == f"{prefix}_sent", F.lit(1))
            .when(n.isin(f"{prefix}_returned", f"{prefix}_sold"), F.lit(-1)).otherwise(F.lit(0)))


def signed_lines(erp_lines: DataFrame, headers: DataFrame, customers: DataFrame,
                 rules: DataFrame) -> DataFrame:
    """ERP lines with physical, consigned and event quantities (lines lacking a header or
    rule are dropped; see :func:`unmatched_erp_lines`)."""
    # Copies share their document, so lines dealt out by document are de-duplicated and joined in one place.
    lines = distinct_erp_lines(erp_lines.repartition("doc_no"), MOVEMENT_INPUT).withColumn("operation", strip("operation"))
    head = headers.select("doc_no", "doc_type", F.col("issue_date").alias("_h_issue"), "end_date",
                          strip("tax_id").alias("_tax"))
    # Documents are fewer than lines, so each takes its customer's cutoff before it meets them.
    head = head.join(customer_cutoffs(customers), "_tax", "left")
    natures = rules.select(strip("operation").alias("operation"), "nature").distinct()
    j = checked_join(lines.join(head, "doc_no"), natures, ["operation"], "inner", broadcast=True)
    cutoff = F.when(F.col("_registered"), F.col("_cutoff")).otherwise(F.lit(EARLY_DATE))
    counts = F.coalesce((F.col("_h_issue") >= cutoff)
                        | (F.coalesce("end_date", F.lit(EARLY_DATE)) >= cutoff), F.lit(False))
    physical = F.when(F.col("doc_type") == 1, F.lit(1)).when(F.col("doc_type") == 2, F.lit(-1)).otherwise(F.lit(0))
    q = F.col("quantity")
    return (j.withColumn("physical", q * physical)
            .withColumn("consigned", F.when(counts, q * _nature_sign("nature", "consignment")).otherwise(F.lit(0)))
            .withColumn("events", q * _nature_sign("nature", "events")))


def stock_movements(erp_lines: DataFrame, headers: DataFrame, customers: DataFrame,
                    rules: DataFrame) -> DataFrame:
    """Physical, consigned and event movements per ISBN, issue date and operation."""
    signed = signed_lines(erp_lines, headers, customers, rules)
    return (signed.groupBy(strip("isbn").alias("isbn"), "issue_date", "operation")
            .agg(F.sum("physical").cast("bigint").alias("physical"),
                 F.sum("consigned").cast("bigint").alias("consigned"),
                 F.sum("events").cast("bigint").alias("events")))


def unmatched_erp_lines(erp_lines: DataFrame, headers: DataFrame, rules: DataFrame) -> DataFrame:
    """ERP lines dropped from the movements: no header by doc_no, or no rule for the operation."""
    lines = distinct_erp_lines(erp_lines).withColumn("operation", strip("operation"))
    no_header = lines.join(headers.select("doc_no"), "doc_no", "left_anti").withColumn("reason", F.lit("header"))
    ops = rules.select(strip("operation").alias("operation"))
    no_rule = lines.join(F.broadcast(ops), "operation", "left_anti").withColumn("reason", F.lit("operation"))
    return no_header.unionByName(no_rule)


def products_without_movements(history: DataFrame, erp_lines: DataFrame) -> DataFrame:
    """Balance-history product names that never appear as an ERP product name."""
    names = history.select("product").distinct().withColumn("_k", upper_key("product"))
    moved = erp_lines.select(upper_key("erp_name").alias("_k")).distinct()
    return names.join(moved, "_k", "left_anti").select("product")


def consigned_balance_differences(history: DataFrame, movements: DataFrame,
                                  products: DataFrame) -> DataFrame:
    """Days where the reported third-party balance differs from the running consigned movements.

    The running sum is taken as of each reported day (latest movement day at
    or before it) within the same ISBN.
    """
    names = product_name_map(products).select("name_key", "isbn")
    reported = (history.withColumn("name_key", upper_key("product")).join(names, "name_key")
                .groupBy("isbn", F.col("balance_date").alias("day"))
                .agg(F.max("third_balance").alias("reported")))
    daily = movements.groupBy("isbn", F.col("issue_date").alias("day")).agg(F.sum("consigned").alias("_c"))
    both = reported.join(daily, ["isbn", "day"], "full")
    upto = Window.partitionBy("isbn").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = both.withColumn("running", F.sum(F.coalesce("_c", F.lit(0))).over(upto))
    return (run.where(F.col("reported").isNotNull() & (F.col("reported") != F.col("running")))
            .select("isbn", "day", "reported", F.col("running").cast("bigint").alias("running")))


def books_without_print_run(movements: DataFrame, products: DataFrame, print_runs: DataFrame) -> DataFrame:
    """Registered print books that moved but have no print run."""
    moved = movements.where((F.col("physical") != 0) & is_book("isbn")).select("isbn").distinct()
    digital = products.where(is_digital("title")).select(strip("isbn").alias("isbn"))
    runs = print_runs.select(strip("isbn").alias("isbn"))
    known = products.select(strip("isbn").alias("isbn"))
    return (moved.join(known, "isbn", "left_semi").join(digital, "isbn", "left_anti")
            .join(runs, "isbn", "left_anti"))


def duplicate_print_runs(print_runs: DataFrame) -> DataFrame:
    """(isbn, run_date) pairs occurring more than once."""
    return (print_runs.groupBy(strip("isbn").alias("isbn"), "run_date").agg(F.count(F.lit(1)).alias("runs"))
            .where("runs > 1"))


def assert_unique_print_runs(print_runs: DataFrame) -> None:
    """Fail when any (isbn, run_date) pair occurs twice."""
    dup = duplicate_print_runs(print_runs).limit(1).collect()
    if dup:
        raise DuplicatePrintRunError(f"print run {dup[0]['isbn']} on {dup[0]['run_date']} occurs {dup[0]['runs']} times")


def receipt_differences(movements: DataFrame, print_runs: DataFrame,
                        since: date = date(2019, 1, 1)) -> DataFrame:
    """Printer receipts against print runs per (isbn, date): missing on either side or unequal."""
    receipts = (movements.where(F.col("operation") == PRINTER_RECEIPT)
                .groupBy("isbn", F.col("issue_date").alias("day")).agg(F.sum("physical").alias("received")))
    runs = (print_runs.groupBy(strip("isbn").alias("isbn"), F.col("run_date").alias("day"))
            .agg(F.sum("quantity").alias("printed")))
    both = receipts.join(runs, ["isbn", "day"], "full")
    status = (F.when(F.col("printed").isNull(), F.lit("receipt without run"))
              .when(F.col("received").isNull(), F.lit("run without receipt"))
              .when(F.col("printed") != F.col("received"), F.lit("quantity differs")))
    out = both.withColumn("status", status).where(F.col("status").isNotNull())
    return out.where((F.col("status") != "run without receipt") | (F.col("day") >= F.lit(since)))


# --------------------------------------------------------------------------- opening cost basis

# Operation of a physical stock count; a product's first one opens its costed stock.
STOCK_COUNT = "STOCK COUNT ADJUSTMENT"
# Stock counts from this day on are too late to open a product's cost basis.
OPENING_LIMIT = date(2021, 1, 1)


def first_stock_counts(movements: DataFrame, before: date = OPENING_LIMIT) -> DataFrame:
    """Per ISBN, the day of its first stock count, kept when it falls before ``before``."""
    return (movements.where(F.col("operation") == STOCK_COUNT)
            .groupBy("isbn").agg(F.min("issue_date").alias("count_day"))
            .where(F.col("count_day") < F.lit(before)))


def _opening_days(counts: DataFrame, print_runs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split print runs at each ISBN's first stock count.

    Returns (earlier, later, opening): runs strictly before the count summed per
    ISBN, every other run as is, and the opening day per ISBN that has earlier runs.
    """
    runs = print_runs.select(strip("isbn").alias("isbn"), "run_date", "quantity", "cost")
    dated = runs.join(counts, "isbn", "left")
    before = F.coalesce(F.col("run_date") < F.col("count_day"), F.lit(False))
    earlier = (dated.where(before).groupBy("isbn", F.col("count_day").alias("day"))
               .agg(F.sum("quantity").alias("runs_before_quantity"), F.sum("cost").alias("runs_before_cost")))
    later = dated.where(~before).select("isbn", F.col("run_date").alias("day"),
                                         F.col("quantity").alias("run_quantity"), F.col("cost").alias("run_cost"))
    return earlier, later, earlier.select("isbn", "day")


def _opening_balance(balances: DataFrame, opening: DataFrame) -> DataFrame:
    """Per ISBN, the latest reported balance on or before its opening day (or its latest
    balance when it has no opening day)."""
    upto = balances.join(opening, "isbn", "left").where(
        F.col("day").isNull() | (F.col("balance_date") <= F.col("day")))
    last = F.max_by(F.struct("balance_date", "own_balance", "third_balance", "event_balance"), "balance_date")
    return upto.groupBy("isbn", "day").agg(last.alias("_b")).select("isbn", "day", "_b.*")


def opening_cost_basis(movements: DataFrame, history: DataFrame, products: DataFrame,
                       print_runs: DataFrame, invoice_lines: DataFrame,
                       before: date = OPENING_LIMIT) -> DataFrame:
    """Cost basis of each book's opening stock, with the print runs that follow it.

    A product whose first stock count falls before ``before`` and that has print
    runs strictly earlier opens on that count day: the earlier runs (summed), the
    reported balance as of that day and the units sold up to it make up its
    opening stock. Other products open at their latest reported balance (``day``
    is null). Every remaining print run is full-joined on (isbn, day), so a run on
    the opening day lands on the opening row and the others form rows of their own.

    ``history`` is the report's daily balances with their file position
    (:func:`colophon.plans.stock.daily_balances`). All inputs are reduced to
    per-ISBN or per-(ISBN, day) aggregates before they meet, so a hot ISBN
    costs one partial aggregate, never one long task.
    """
    counts = first_stock_counts(movements, before)
    earlier, later, opening = _opening_days(counts, print_runs)
    balance = _opening_balance(isbn_daily_balances(history, products), opening)
    sold = (book_sales_by_day(invoice_lines).join(counts, "isbn")
            .where(F.col("ledger_date") <= F.col("count_day"))
            .groupBy("isbn").agg(F.sum("units").alias("units_sold")))
    rows = (balance.join(earlier, ["isbn", "day"], "left").join(counts, "isbn", "left")
            .join(sold, "isbn", "left"))
    # A null opening day never equals a run date, so those rows stay apart as they should.
    return (rows.join(later, ["isbn", "day"], "full")
            .select("isbn", "day", "count_day", "runs_before_quantity", "runs_before_cost",
                    "balance_date", "own_balance", "third_balance", "event_balance", "units_sold",
                    "run_quantity", "run_cost"))


def balances_from_opening(movements: DataFrame, history: DataFrame, products: DataFrame,
                          print_runs: DataFrame, before: date = OPENING_LIMIT) -> DataFrame:
    """Reported balances of each ISBN from its opening balance on: the opening row of
    :func:`opening_cost_basis` followed by every later reported day.

    Products without an opening day contribute only their latest balance.
    """
    counts = first_stock_counts(movements, before)
    _, _, opening = _opening_days(counts, print_runs)
    balances = isbn_daily_balances(history, products)
    first = _opening_balance(balances, opening).withColumn("opening", F.lit(True))
    after = (balances.join(opening, "isbn").where(F.col("balance_date") > F.col("day"))
             .withColumn("opening", F.lit(False)))
    cols = ["isbn", "balance_date", "own_balance", "third_balance", "event_balance", "opening"]
    return first.select(*cols).unionByName(after.select(*cols))
