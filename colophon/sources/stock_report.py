"""Warehouse "product history by stock type" report grids.

The report is a grid of strings. A line whose first cell starts with
``Produto:`` names the product of the movement lines below it; movement
lines start with a ``dd/MM/yyyy`` date; banners, page numbers, totals and
blank lines are noise. Balances are running totals per product in file order.

Files come as old base exports (``stock-history-NN``) and monthly files
(``stock-history-YYYY-MM``), grouped in site folders.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.functions import business_text, canonical_name, parse_count, parse_day_first, strip
from colophon.operators.fill import DEFAULT_BLOCK_SIZE, FILL_BLOCK, fill_down
from colophon.operators.rows import union_all

# Prefix of the header line that names the product of the lines below.
PRODUCT_MARKER = "Produto:"

QUANTITY_COLUMNS = [
    "own_in", "own_out", "own_neutral", "own_balance",
    "third_in", "third_out", "third_balance",
    "event_in", "event_out", "event_balance",
]

MOVEMENT_COLUMNS = ["source_file", "row_no", "product", "movement_date", "invoice_no",
                    "customer_name", "operation", *QUANTITY_COLUMNS]

# Latest base export that has lines of a line's product.
LATEST_BASE = "_latest_base"

# Monthly files carry the month in their name; base exports a two-digit number.
MONTHLY_FILE = r"stock-history-\d{4}-\d{2}(\.[^/]*)?$"
BASE_FILE = r"stock-history-\d{2}(\.[^/]*)?$"

# Base exports are trusted up to this day; monthly files take over from it.
DEFAULT_CUTOVER = date(2023, 1, 1)


def parse_stock_report(grid: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE,
                       name_rules: list[tuple[str, str]] | tuple = (), latest: DataFrame | None = None,
                       keep_block: bool = False) -> DataFrame:
    """Flatten report grids into typed movement lines, one per dated line.

    ``product`` is the text after the prefix on the nearest preceding header
    line of the same file (by ``row_no``), trimmed; only the prefix is
    removed. The report cuts long product names short; ``name_rules``
    (pattern, full name) pairs restore them before any name lookup
    (:func:`colophon.functions.canonical_name`). Quantities become
    integers, blank or null as 0.

    With ``latest`` (:func:`latest_base_exports`) each line also carries its
    product's :data:`LATEST_BASE`. Header lines look it up, as they are few, and
    hand it down with the name. ``keep_block`` is that of
    :func:`colophon.operators.fill.fill_down`.
    """
    col_a = F.col("col_a")
    name = F.when(col_a.startswith(PRODUCT_MARKER), strip(F.substr(col_a, F.lit(len(PRODUCT_MARKER) + 1))))
    dated = F.col("movement_date").isNotNull()
    # Typed values are shorter than the grid's texts, so lines are typed before the fill deals them out.
    lines = grid.withColumn("movement_date", parse_day_first(col_a)).select(
        "source_file", "row_no", "movement_date", canonical_name(name, name_rules).alias("product"),
        *[strip(c).alias(c) for c in ("invoice_no", "customer_name", "operation")],
        *[F.when(dated, parse_count(c)).alias(c) for c in QUANTITY_COLUMNS])
    handed_down = ["product"]
    if latest is not None:
        handed_down.append(LATEST_BASE)
        headers = lines.where(F.col("product").isNotNull()).select("source_file", "row_no", "product")
        lines = union_all([lines.where(F.col("product").isNull()), headers.join(latest, "product", "left")])
    header = F.when(F.col("product").isNotNull(), F.struct(*handed_down))
    filled = fill_down(lines.withColumn("_header", header).drop(*handed_down),
                       "source_file", "row_no", "_header", "_filled", block_size, keep_block)
    return filled.where(dated).select("*", "_filled.*").select(
        *MOVEMENT_COLUMNS, *handed_down[1:], *([FILL_BLOCK] if keep_block else []))


def lines_with(grid: DataFrame, cols: list[str]) -> DataFrame:
    """The product header lines of report grids, and the lines with anything but blank or 0 in one of the columns."""
    header = F.coalesce(F.col("col_a").startswith(PRODUCT_MARKER), F.lit(False))
    filled = [F.coalesce(business_text(c).try_cast("bigint") != 0, business_text(c).isNotNull()) for c in cols]
    return grid.where(reduce(or_, filled, header))


def is_monthly_file(source_file: str = "source_file"):
    return F.col(source_file).rlike(MONTHLY_FILE)


def is_base_file(source_file: str = "source_file"):
    return F.col(source_file).rlike(BASE_FILE)


def closing_lines(moves: DataFrame) -> DataFrame:
    """The last line of each product and day in every block of a report, with its balances.

    ``moves`` are the lines of :func:`parse_stock_report` with their block. Closing
    balances need no other lines, and picking these takes no shuffle.
    """
    line = ["row_no", "own_balance", "third_balance", "event_balance"]
    return (moves.groupBy("source_file", FILL_BLOCK, "product", "movement_date")
            .agg(F.max_by(F.struct(*line), F.struct("row_no")).alias("_last"))
            .select("source_file", "product", "movement_date", "_last.*"))


def latest_base_exports(moves: DataFrame) -> DataFrame:
    """Per product, the latest base export that has lines of it."""
    return (moves.where(is_base_file() & F.col("product").isNotNull())
            .groupBy("product").agg(F.max("source_file").alias(LATEST_BASE)))


def splice_movements(moves: DataFrame, cutover: date = DEFAULT_CUTOVER, closing: bool = False) -> DataFrame:
    """Consolidated movement lines: per product, its latest base export before the cutover,
    then every line of the monthly files.

    The latest base export is chosen per product *before* the date filter,
    so a product present in a newer base export never mixes in an older one.
    Lines without a product name are dropped.

    Lines parsed with their :data:`LATEST_BASE` are only filtered. ``closing`` says
    that ``moves`` are :func:`closing_lines`: a product has few of these, so a
    window finds its latest base export without parsing the report again.
    """
    named = moves.where(F.col("product").isNotNull())
    if closing:
        latest = F.max(F.when(is_base_file(), F.col("source_file"))).over(Window.partitionBy("product"))
        named = named.withColumn(LATEST_BASE, latest)
    elif LATEST_BASE not in moves.columns:
        named = named.join(latest_base_exports(moves), "product", "left")
    # One pass over the lines for both kinds of file: parsing a report is the costly part.
    from_base = (F.col("source_file") == F.col(LATEST_BASE)) & (F.col("movement_date") < F.lit(cutover))
    return (named.where(is_monthly_file() | F.coalesce(from_base, F.lit(False)))
            .select([c for c in moves.columns if c != LATEST_BASE]))
