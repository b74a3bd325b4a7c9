"""Fixed schemas of the raw back-office tables and a typed loader.

Each table is read with its declared ``StructType`` so that a drifting export
fails on entry instead of deep inside a job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    "invoice_lines": _schema(
        ("issue_date", D), ("branch", I), ("series", S), ("invoice_no", L), ("item_no", I),
        ("isbn", S), ("title", S), ("customer_name", S), ("customer_group", S), ("tax_id", S),
        ("gross", MONEY), ("net", MONEY), ("units", L), ("own_delta", L), ("third_delta", L),
        ("fiscal_code", S)),
    "invoice_headers": _schema(
        ("doc_no", L), ("company", S), ("invoice_no", S), ("issue_date", D), ("end_date", D),
        ("tax_id", S), ("customer_name", S), ("doc_type", I), ("series", S), ("external_no", S),
        ("party_type", I), ("status", I), ("e_invoice_key", S), ("operation", S)),
    "erp_lines": _schema(
        ("invoice_no", S), ("issue_date", D), ("doc_no", L), ("company", S), ("customer_name", S),
        ("operation", S), ("isbn", S), ("erp_name", S), ("quantity", L), ("unit_price", MONEY),
        ("amount", MONEY), ("freight", MONEY), ("fiscal_code", S), ("order_ref", S), ("state", S),
        ("city", S), ("seller", S), ("source_file", S), ("row_no", L)),
    "stock_report": _schema(
        ("source_file", S), ("row_no", L), ("col_a", S), ("invoice_no", S), ("customer_name", S),
        ("operation", S), ("own_in", S), ("own_out", S), ("own_neutral", S), ("own_balance", S),
        ("third_in", S), ("third_out", S), ("third_balance", S), ("event_in", S),
        ("event_out", S), ("event_balance", S)),
    "products": _schema(
        ("isbn", S), ("title", S), ("erp_name", S), ("collection", S), ("launch_date", D),
        ("royalty_rate", RATE)),
    "print_runs": _schema(
        ("isbn", S), ("title", S), ("cost", MONEY), ("quantity", L), ("run_date", D)),
    "edition_aliases": _schema(("isbn", S), ("first_isbn", S)),
    "customers": _schema(
        ("tax_id", S), ("customer_name", S), ("customer_group", S), ("cutoff_date", D),
        ("email", S), ("channel", S), ("state", S), ("city", S)),
    "operation_rules": _schema(
        ("operation", S), ("fiscal_code", S), ("sales_factor", I), ("own_factor", I),
        ("third_factor", I), ("nature", S), ("op_class", S)),
    "expense_series": _schema(("cost_center", S), ("start_month", D), ("amounts", S)),
    "billing_items": _schema(
        ("source_file", S), ("customer_name", S), ("title", S), ("isbn", S), ("quantity", L),
        ("amount", MONEY)),
}


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet``; fail if a declared column is missing or has another type."""
    return declared(spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet"), name)


def declared(table: DataFrame, name: str) -> DataFrame:
    """The declared columns of a table; the Parquet reader itself would fill a missing one with nulls."""
    found = {f.name: f.dataType for f in table.schema.fields}
    wrong = [f.name for f in SCHEMAS[name].fields if found.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{name}: columns missing or of another type than declared: {', '.join(wrong)}")
    return table.select([f.name for f in SCHEMAS[name].fields])


class Tables:
    """Lazily loaded raw tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def load(self, name: str) -> DataFrame:
        return read_source(self.spark, self.base_dir, name)

    @cached_property
    def invoice_lines(self) -> DataFrame:
        return self.load("invoice_lines")

    @cached_property
    def invoice_headers(self) -> DataFrame:
        return self.load("invoice_headers")

    @cached_property
    def erp_lines(self) -> DataFrame:
        return self.load("erp_lines")

    @cached_property
    def stock_report(self) -> DataFrame:
        return self.load("stock_report")

    @cached_property
    def products(self) -> DataFrame:
        return self.load("products")

    @cached_property
    def print_runs(self) -> DataFrame:
        return self.load("print_runs")

    @cached_property
    def edition_aliases(self) -> DataFrame:
        return self.load("edition_aliases")

    @cached_property
    def customers(self) -> DataFrame:
        return self.load("customers")

    @cached_property
    def operation_rules(self) -> DataFrame:
        return self.load("operation_rules")

    @cached_property
    def expense_series(self) -> DataFrame:
        return self.load("expense_series")

    @cached_property
    def billing_items(self) -> DataFrame:
        return self.load("billing_items")
