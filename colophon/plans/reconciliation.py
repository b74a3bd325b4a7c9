"""Cross-system checks: invoices against ERP effects and billing, and reference integrity.

Each check returns the offending rows; the caller decides whether to warn or
fail. Both sides of a reconciliation are aggregated to the comparison key
before they meet, and differences are formed as one signed union and one
grouping instead of a full outer join of raw lines.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions import business_text, invoice_number, is_book, is_freight, month_start, strip
from colophon.operators.joins import checked_join
from colophon.operators.ordering import row_numbers
from colophon.operators.rows import distinct_lines, filter_any_nonzero
from colophon.plans.invoices import header_branch
from colophon.plans.movements import MOVEMENT_INPUT, PRINTER_RECEIPT, distinct_erp_lines
from colophon.sources.tables import MONEY

# Fiscal codes of miscellaneous stock issues and receipts, which move no stock
# on the invoice side.
NEUTRAL_FISCAL_CODES = ("1949", "2949", "5949", "6949", "7949")
# Operations of stock counts, depot transfers and repairs, which have no invoice line.
ADJUSTMENT_OPERATIONS = ("PRINTER RECEIPT", "STOCK COUNT ADJUSTMENT", "TRANSFER TO DEPOT",
                         "TRANSFER FROM DEPOT", "REPAIR SHIPMENT", "REPAIR RETURN")
REJECTED_STATUS = 16
MANUAL_STATUS = 27
NEUTRAL_DOC_TYPE = 3
RETURN_OPERATION = "SALES RETURN"


def _factors(rules: DataFrame) -> DataFrame:
    return rules.select(strip("operation").alias("operation"), "sales_factor", "own_factor", "third_factor").distinct()


def _erp_effects(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Sales, own and third-party effects = quantity x the operation's factors."""
    j = checked_join(lines.withColumn("operation", strip("operation")), _factors(rules), ["operation"], "inner", broadcast=True)
    stock = F.coalesce(F.col("doc_type") != NEUTRAL_DOC_TYPE, F.lit(True))
    q = F.col("quantity")
    return j.select(
        strip("isbn").alias("isbn"), month_start("issue_date").alias("month"),
        (q * F.col("sales_factor")).alias("sales"),
        F.when(stock, q * F.col("own_factor")).otherwise(F.lit(0)).alias("own"),
        F.when(stock, q * F.col("third_factor")).otherwise(F.lit(0)).alias("third"))


def stock_reconciliation(lines: DataFrame, erp_lines: DataFrame, headers: DataFrame,
                         rules: DataFrame) -> DataFrame:
    """Invoice-side minus ERP-side sales, own and third-party stock per ISBN and month."""
    erp = distinct_erp_lines(erp_lines, MOVEMENT_INPUT)
    head = headers.select("doc_no", strip("series").alias("_series"), "status", "doc_type",
                          strip("e_invoice_key").alias("_key"))
    with_head = erp.join(head, "doc_no", "left")
    valid = with_head.where(F.col("_series").isNull()
                            | ((F.col("_series") != "CC") & (F.col("status") != REJECTED_STATUS)))
    erp_side = _erp_effects(valid, rules)

    used = ["issue_date", "isbn", "fiscal_code", "units", "own_delta", "third_delta"]
    inv = distinct_lines(lines, used).join(_neutral_invoices(headers), ["issue_date", "invoice_no"], "left")
    zero = F.col("_neutral").isNotNull() | strip("fiscal_code").isin(list(NEUTRAL_FISCAL_CODES))
    inv_side = inv.select(
        strip("isbn").alias("isbn"), month_start("issue_date").alias("month"), F.col("units").alias("sales"),
        F.when(zero, F.lit(0)).otherwise(F.col("own_delta")).alias("own"),
        F.when(zero, F.lit(0)).otherwise(F.col("third_delta")).alias("third"))

    headed = with_head.where(F.col("doc_type").isNotNull() & (F.col("doc_type") != NEUTRAL_DOC_TYPE))
    manual = headed.where((F.col("status") == MANUAL_STATUS) & F.coalesce(F.col("_key") == "", F.lit(True)))
    adjust = headed.where(strip("operation").isin(list(ADJUSTMENT_OPERATIONS)))
    extra = _erp_effects(manual.unionByName(adjust), rules)

    neg = [F.col("isbn"), F.col("month")] + [(-F.col(c)).alias(c) for c in ("sales", "own", "third")]
    signed = inv_side.unionByName(extra).unionByName(erp_side.select(*neg))
    diffs = (signed.groupBy("isbn", "month")
             .agg(F.sum("sales").cast("bigint").alias("sales_diff"), F.sum("own").cast("bigint").alias("own_diff"),
                  F.sum("third").cast("bigint").alias("third_diff")))
    return filter_any_nonzero(diffs, ["sales_diff", "own_diff", "third_diff"])


def reconciliation_movements(lines: DataFrame, erp_lines: DataFrame, headers: DataFrame,
                             rules: DataFrame) -> DataFrame:
    """The movements that only one system knows, one row per movement and kind.

    ``manual``, ``production`` and ``adjustment`` are ERP lines without an
    electronic invoice, printer receipts, and stock counts, depot transfers
    and repairs; a line of two kinds gives two rows, numbered within their
    document. ``neutralised`` are invoice lines that the stock reconciliation
    counts as moving no stock although they state a stock effect.
    """
    used = ["doc_no", "issue_date", "company", "invoice_no", "operation", "isbn", "quantity"]
    head = headers.select("doc_no", strip("series").alias("series"), "status", "doc_type",
                          strip("e_invoice_key").alias("_key"), F.lit(True).alias("_headed"))
    erp = (distinct_erp_lines(erp_lines, used).withColumn("operation", strip("operation"))
           .join(head, "doc_no", "left"))
    valid = F.col("_headed").isNull() | (~F.col("series").eqNullSafe("CC") & ~F.col("status").eqNullSafe(REJECTED_STATUS)
                                         & ~F.col("doc_type").eqNullSafe(NEUTRAL_DOC_TYPE))
    operation = F.col("operation")
    manual = (F.col("status") == MANUAL_STATUS) & (F.coalesce("_key", F.lit("")) == "")
    adjusts = operation.isin([o for o in ADJUSTMENT_OPERATIONS if o != PRINTER_RECEIPT])
    kinds = F.array_compact(F.array(F.when(manual, F.lit("manual")), F.when(operation == PRINTER_RECEIPT, F.lit("production")),
                                    F.when(adjusts, F.lit("adjustment"))))
    listed = (checked_join(erp.where(valid).select("*", F.explode(kinds).alias("kind")), _factors(rules), ["operation"], broadcast=True)
              .select("kind", "issue_date", header_branch().alias("branch"), "series",
                      invoice_number("invoice_no").alias("invoice_no"), "source_file", "row_no", strip("isbn").alias("isbn"),
                      *[(F.col("quantity") * F.col(f)).cast("bigint").alias(c) for c, f in
                        (("units", "sales_factor"), ("own_delta", "own_factor"), ("third_delta", "third_factor"))]))
    document = ["kind", "issue_date", "branch", "series", "invoice_no"]
    columns = [*document, "item_no", "isbn", "units", "own_delta", "third_delta"]
    numbered = row_numbers(listed, document, ["source_file", "row_no"], "item_no").select(*columns)

    stated = (distinct_lines(lines, ["issue_date", "isbn", "fiscal_code", "units", "own_delta", "third_delta"])
              .where((F.col("own_delta") != 0) | (F.col("third_delta") != 0)))
    coded = F.coalesce(strip("fiscal_code").isin(list(NEUTRAL_FISCAL_CODES)), F.lit(False))
    neutralised = (stated.join(_neutral_invoices(headers), ["issue_date", "invoice_no"], "left")
                   .where(coded | F.col("_neutral").isNotNull()).withColumn("kind", F.lit("neutralised")).select(*columns))
    return numbered.unionByName(neutralised)


def _neutral_invoices(headers: DataFrame) -> DataFrame:
    """Issue date and non-zero number of every document typed as moving no stock."""
    return (headers.where(F.col("doc_type") == NEUTRAL_DOC_TYPE)
            .select("issue_date", invoice_number("invoice_no").alias("invoice_no"))
            .where(F.col("invoice_no") != 0).distinct().withColumn("_neutral", F.lit(True)))


def last_divergence(differences: DataFrame, before=None) -> DataFrame:
    """Per ISBN and measure, the latest month with a non-zero difference (before a limit)."""
    long = differences.select("isbn", "month", F.explode(F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_diff").alias("diff")) for m in ("sales", "own", "third")]
    )).alias("_d")).select("isbn", "month", "_d.measure", "_d.diff").where(F.col("diff") != 0)
    if before is not None:
        long = long.where(F.col("month") < F.lit(before))
    return long.groupBy("isbn", "measure").agg(F.max("month").alias("last_month"))


def duplicate_invoice_numbers(erp_lines: DataFrame) -> DataFrame:
    """ERP lines of documents sharing a non-zero invoice number with another document of
    the same company."""
    lines = distinct_erp_lines(erp_lines, ["company", "invoice_no", "doc_no", "isbn"]).withColumn(
        "company", strip("company")).withColumn(
        "_inv", invoice_number("invoice_no"))
    numbered = lines.where(F.col("_inv").isNotNull() & (F.col("_inv") != 0))
    shared = (numbered.groupBy("company", "_inv").agg(F.count_distinct("doc_no").alias("_docs"))
              .where("_docs > 1").drop("_docs"))
    return numbered.join(shared, ["company", "_inv"]).select(
        "company", F.col("_inv").alias("invoice_no"), "doc_no", "source_file", "row_no", "isbn")


def _erp_billing(erp_lines: DataFrame, rules: DataFrame) -> DataFrame:
    sales_ops = (rules.where(F.col("sales_factor") != 0).select(strip("operation").alias("operation"))
                 .distinct())
    used = ["operation", "issue_date", "invoice_no", "doc_no", "amount", "freight"]
    erp = distinct_erp_lines(erp_lines, used).withColumn("operation", strip("operation")).join(
        F.broadcast(sales_ops), "operation", "left_semi")
    sign = F.when(F.col("operation") == RETURN_OPERATION, F.lit(-1)).otherwise(F.lit(1))
    return erp.select("issue_date", invoice_number("invoice_no").alias("invoice_no"), "doc_no",
                      (F.col("amount") * sign).alias("amount"), (F.col("freight") * sign).alias("freight"))


def _issued_in(years: tuple[int, int]) -> Column:
    """From the first to the last of these years, as a date range that scans can use."""
    return F.col("issue_date").between(F.lit(date(years[0], 1, 1)), F.lit(date(years[1], 12, 31)))


def billing_reconciliation(erp_lines: DataFrame, lines: DataFrame, rules: DataFrame,
                           years: tuple[int, int] = (2019, 2024), tolerance: float = 0.005) -> DataFrame:
    """Item totals and freight per (issue date, invoice number) where the systems differ."""
    erp = _erp_billing(erp_lines, rules)
    key = ["issue_date", "invoice_no"]
    items = erp.groupBy(*key).agg(F.sum("amount").alias("erp_items"))
    freight = (erp.groupBy(*key, "doc_no").agg(F.max("freight").alias("_f"))
               .groupBy(*key).agg(F.sum("_f").alias("erp_freight")))
    erp_side = items.join(freight, key, "full")
    inv = distinct_lines(lines, ["issue_date", "title", "net"]).where(_issued_in(years))
    fr = is_freight("title")
    inv_side = inv.groupBy(*key).agg(
        F.sum(F.when(~fr & (F.col("net") != 0), F.col("net"))).alias("invoice_items"),
        F.sum(F.when(fr, F.col("net"))).alias("invoice_freight"))
    both = erp_side.join(inv_side, key, "full")
    cols = [F.coalesce(c, F.lit(0)).cast(MONEY).alias(c)
            for c in ("erp_items", "invoice_items", "erp_freight", "invoice_freight")]
    out = both.select(*key, *cols)
    tol = F.lit(tolerance)
    return out.where((F.abs(F.col("erp_items") - F.col("invoice_items")) >= tol)
                     | (F.abs(F.col("erp_freight") - F.col("invoice_freight")) >= tol))


def billing_control_totals(erp_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Amount and freight per operation and month, after negating returns (month null = all)."""
    used = ["operation", "issue_date", "amount", "freight"]
    erp = distinct_erp_lines(erp_lines, used).withColumn("operation", strip("operation"))
    sign = F.when(F.col("operation") == RETURN_OPERATION, F.lit(-1)).otherwise(F.lit(1))
    signed = erp.select("operation", month_start("issue_date").alias("month"),
                        (F.col("amount") * sign).alias("amount"), (F.col("freight") * sign).alias("freight"))
    return signed.rollup("operation", "month").agg(F.sum("amount").cast(MONEY).alias("amount"),
                                                   F.sum("freight").cast(MONEY).alias("freight"))


def billing_monthly_comparison(erp_lines: DataFrame, lines: DataFrame, rules: DataFrame,
                               years: tuple[int, int] = (2019, 2024)) -> DataFrame:
    """Items, freight and total per month from both systems side by side."""
    diffs_input = _erp_billing(erp_lines, rules)
    month = month_start("issue_date").alias("month")
    erp_items = diffs_input.groupBy(month).agg(F.sum("amount").alias("erp_items"))
    erp_freight = (diffs_input.groupBy("issue_date", "invoice_no", "doc_no").agg(F.max("freight").alias("_f"))
                   .groupBy(month_start("issue_date").alias("month")).agg(F.sum("_f").alias("erp_freight")))
    inv = distinct_lines(lines, ["issue_date", "title", "net"]).where(_issued_in(years))
    fr = is_freight("title")
    inv_side = inv.groupBy(month).agg(F.sum(F.when(~fr, F.col("net"))).alias("invoice_items"),
                                      F.sum(F.when(fr, F.col("net"))).alias("invoice_freight"))
    out = erp_items.join(erp_freight, "month", "full").join(inv_side, "month", "full")
    cols = [F.coalesce(c, F.lit(0)).cast(MONEY).alias(c)
            for c in ("erp_items", "erp_freight", "invoice_items", "invoice_freight")]
    return out.select("month", *cols)


def billing_item_differences(erp_lines: DataFrame, lines: DataFrame, rules: DataFrame, products: DataFrame,
                             years: tuple[int, int] = (2019, 2024), tolerance: float = 0.005) -> DataFrame:
    """Item totals per (issue date, invoice number, ISBN) where the systems differ.

    An invoice line without ISBN counts for the product with its title, if there is exactly one.
    """
    sales_ops = rules.where(F.col("sales_factor") != 0).select(strip("operation").alias("operation")).distinct()
    used = ["operation", "issue_date", "invoice_no", "isbn", "amount"]
    erp = distinct_erp_lines(erp_lines, used).withColumn("operation", strip("operation")).join(
        F.broadcast(sales_ops), "operation", "left_semi")
    sign = F.when(F.col("operation") == RETURN_OPERATION, F.lit(-1)).otherwise(F.lit(1))
    key = ["issue_date", "invoice_no", "isbn"]
    erp_side = (erp.select("issue_date", invoice_number("invoice_no").alias("invoice_no"),
                           strip("isbn").alias("isbn"), (F.col("amount") * sign).alias("a"))
                .groupBy(*key).agg(F.sum("a").alias("erp_items")))
    used = ["issue_date", "title", "net", "isbn"]
    inv = (distinct_lines(lines, used).where(_issued_in(years)
                                            & ~is_freight("title") & (F.col("net") != 0))
           .withColumns({"isbn": business_text("isbn"), "title": strip("title")}))
    named = (products.groupBy(strip("title").alias("title")).agg(F.min(strip("isbn")).alias("_first"), F.max(strip("isbn")).alias("_last"))
             .where("_first = _last").select("title", F.col("_first").alias("_named")))
    # Titles are looked up for sums, not for single lines.
    inv = (inv.groupBy(*key, F.when(F.col("isbn").isNull(), F.col("title")).alias("title")).agg(F.sum("net").alias("net"))
           .join(named, "title", "left").withColumn("isbn", F.coalesce("isbn", "_named")))
    inv_side = inv.groupBy(*key).agg(F.sum("net").alias("invoice_items"))
    both = erp_side.join(inv_side, key, "full").select(
        *key, *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("erp_items", "invoice_items")])
    return both.where(F.abs(F.col("erp_items") - F.col("invoice_items")) >= F.lit(tolerance))


def billing_summary(items: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly billing-export totals of items with an ISBN beside invoice-table totals."""
    month_text = F.regexp_extract("source_file", r"(\d{4}-\d{2})[^/]*$", 1)
    export = (items.where(business_text("isbn").isNotNull())
              .groupBy(F.try_to_date(F.concat(month_text, F.lit("-01")), "yyyy-MM-dd").alias("month"))
              .agg(F.sum("quantity").alias("export_quantity"), F.sum("amount").alias("export_amount")))
    fr = is_freight("title")
    used = ["issue_date", "title", "units", "net"]
    inv = (distinct_lines(lines, used).groupBy(month_start("issue_date").alias("month"))
           .agg(F.sum(F.when(~fr, F.col("units"))).alias("invoice_units"),
                F.sum(F.when(~fr, F.col("net"))).alias("invoice_net"),
                F.sum(F.when(fr, F.col("net"))).alias("invoice_freight")))
    both = export.join(inv, "month", "full")
    return both.select(
        "month", F.coalesce("export_quantity", F.lit(0)).cast("bigint").alias("export_quantity"),
        F.coalesce("export_amount", F.lit(0)).cast(MONEY).alias("export_amount"),
        F.coalesce("invoice_units", F.lit(0)).cast("bigint").alias("invoice_units"),
        F.coalesce("invoice_net", F.lit(0)).cast(MONEY).alias("invoice_net"),
        F.coalesce("invoice_freight", F.lit(0)).cast(MONEY).alias("invoice_freight"))


def missing_references(lines: DataFrame, erp_lines: DataFrame, products: DataFrame,
                       customers: DataFrame, rules: DataFrame, headers: DataFrame,
                       allow: list[tuple[str, str]] | None = None) -> DataFrame:
    """Distinct (kind, key) pairs lacking a reference record, less an allow list.

    Kinds: product, launch_date, royalty, customer, operation, header.
    """
    reg = products.select(strip("isbn").alias("key"), "launch_date", "royalty_rate")
    sold = (lines.where(~is_freight("title")).select(strip("isbn").alias("key"))
            .where(F.col("key").isNotNull()).distinct())
    product = sold.join(reg, "key", "left_anti").select(F.lit("product").alias("kind"), "key")
    launch = (sold.join(reg.where(F.col("launch_date").isNull()), "key", "left_semi")
              .select(F.lit("launch_date").alias("kind"), "key"))
    books = lines.select(strip("isbn").alias("key")).where(is_book("key")).distinct()
    royalty = (books.join(reg.where(F.col("royalty_rate").isNull()), "key", "left_semi")
               .select(F.lit("royalty").alias("kind"), "key"))
    taxes = lines.select(strip("tax_id").alias("key")).where(F.col("key").isNotNull()).distinct()
    customer = (taxes.join(customers.select(strip("tax_id").alias("key")), "key", "left_anti")
                .select(F.lit("customer").alias("kind"), "key"))
    ops = erp_lines.select(strip("operation").alias("key")).distinct()
    operation = (ops.join(F.broadcast(rules.select(strip("operation").alias("key"))), "key", "left_anti")
                 .select(F.lit("operation").alias("kind"), "key"))
    docs = erp_lines.select("doc_no").distinct()
    header = (docs.join(headers.select("doc_no"), "doc_no", "left_anti")
              .select(F.lit("header").alias("kind"), F.col("doc_no").cast("string").alias("key")))
    out = product.unionByName(launch).unionByName(royalty).unionByName(customer).unionByName(
        operation).unionByName(header).distinct()
    if allow:
        allowed = lines.sparkSession.createDataFrame(allow, "kind string, key string")
        out = out.join(allowed, ["kind", "key"], "left_anti")
    return out
