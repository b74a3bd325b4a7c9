"""The invoice table: typed, trimmed, de-duplicated lines with their header's operation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colophon.functions import invoice_number, strip
from colophon.operators.rows import distinct_lines

# Header company of branch 1; any other company is branch 2.
BRANCH_ONE_COMPANY = "LUMEN EDITORIAL LTDA"
# Series of correction letters, which repeat another document's number.
CORRECTION_SERIES = "CC"

INVOICE_KEY = ["issue_date", "branch", "invoice_no", "_tax"]


def header_branch(company: str = "company", branch_one: str = BRANCH_ONE_COMPANY):
    return F.when(strip(company) == branch_one, F.lit(1)).otherwise(F.lit(2))


def header_operations(headers: DataFrame) -> DataFrame:
    """One operation per invoice key (date, branch, number, tax id): smallest doc_no wins.

    Correction letters and invoice number 0 never identify an invoice.
    """
    usable = headers.select(
        "issue_date", header_branch().alias("branch"), invoice_number("invoice_no").alias("invoice_no"),
        strip("tax_id").alias("_tax"), "doc_no", strip("operation").alias("operation"),
        strip("series").alias("_series"))
    usable = usable.where((F.col("_series") != CORRECTION_SERIES) & (F.col("invoice_no") != 0))
    return usable.groupBy(*INVOICE_KEY).agg(F.min_by("operation", "doc_no").alias("operation"))


def import_invoice_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct lines, string values trimmed, plus the matching header's operation.

    The header side is first reduced to one row per invoice key, so the
    left join can neither lose nor double a line. Lines are dealt out by
    invoice before copies are removed: both steps then work on the same
    partitions, and the wide lines are shuffled once.
    """
    keyed = lines.withColumn("_tax", strip("tax_id")).repartition(*INVOICE_KEY)
    distinct = distinct_lines(keyed, keyed.columns)
    trimmed = distinct.select("_tax", *[strip(f.name).alias(f.name) if isinstance(f.dataType, T.StringType)
                                        else F.col(f.name) for f in lines.schema.fields])
    return trimmed.join(header_operations(headers), INVOICE_KEY, "left").select(
        *[f.name for f in lines.schema.fields], "operation")


def lines_without_header(invoice_table: DataFrame) -> DataFrame:
    """Invoice lines that matched no header (operation null)."""
    return invoice_table.where(F.col("operation").isNull())
