"""Stock, costing and margin: from report grids to a stock ledger and monthly margins.

Scale notes. Facts (report lines, print runs, invoice lines) are first
aggregated per ISBN and day, which is skew-safe because partial aggregation
happens before the shuffle. The ledger then has one row per ISBN and change,
valid until the next one, so a per-ISBN window holds at most one row per day
however many invoice lines a best-seller has, and a slow title holds little
more than one row per month. Monthly results weight these rows by their days;
only the daily ledger itself expands them. The ledger's union of facts is
hash-partitioned by ISBN once; the daily grouping and all ledger windows
reuse that partitioning.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.functions import (
    br_number, br_percent, calendar_start, is_book, is_freight, month_start, ratio, strip,
    upper_key,
)
from colophon.operators.calendar import month_series
from colophon.operators.rows import distinct_lines, union_all
from colophon.session import materialize
from colophon.sources.stock_report import DEFAULT_CUTOVER
from colophon.sources.tables import MONEY

# Share of net revenue paid as sales tax.
DEFAULT_TAX_RATE = 0.0228
# Royalty share of gross revenue for products without a registered rate.
DEFAULT_ROYALTY_RATE = 0.08
# Flat royalty share used by the per-product income panel.
PANEL_ROYALTY_RATE = 0.10


# --------------------------------------------------------------------------- balances

def daily_balances(spliced: DataFrame) -> DataFrame:
    """Closing balances per product and day: those of the day's last line in file order.

    Keeps ``last_pos`` (source_file, row_no of that line) for later tie-breaks.
    """
    pos = F.struct("source_file", "row_no")
    last = F.max_by(F.struct("own_balance", "third_balance", "event_balance", pos.alias("pos")), pos)
    return (spliced.groupBy("product", F.col("movement_date").alias("balance_date"))
            .agg(last.alias("_last"))
            .select("product", "balance_date", "_last.own_balance", "_last.third_balance",
                    "_last.event_balance", F.col("_last.pos").alias("last_pos")))


def stock_balance_history(spliced: DataFrame) -> DataFrame:
    """One row per product and day having a movement, with the day's closing balances."""
    return daily_balances(spliced).drop("last_pos")


def monthly_closing_balances(history: DataFrame) -> DataFrame:
    """Closing balances per product and month end (the month's last movement day)."""
    last = F.max_by(F.struct("own_balance", "third_balance", "event_balance"), "balance_date")
    return (history.groupBy("product", F.last_day("balance_date").alias("month_end"))
            .agg(last.alias("_b")).select("product", "month_end", "_b.*"))


def product_name_map(products: DataFrame) -> DataFrame:
    """ERP name key -> ISBN and title, for names that identify exactly one product."""
    return (products.groupBy(upper_key("erp_name").alias("name_key"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min(strip("isbn")).alias("isbn"),
                 F.min("title").alias("title"))
            .where("_n = 1").drop("_n"))


def unmatched_report_names(history: DataFrame, products: DataFrame) -> DataFrame:
    """Report product names that match no single product by ERP name."""
    names = history.select("product").distinct().withColumn("name_key", upper_key("product"))
    return names.join(product_name_map(products), "name_key", "left_anti").select("product")


def isbn_daily_balances(history: DataFrame, products: DataFrame) -> DataFrame:
    """Closing balances per ISBN and day.

    ``history`` is :func:`daily_balances` output. Report names map to an ISBN
    through :func:`product_name_map`; when several names of one ISBN report
    the same day, the one whose last line comes latest in file order wins.
    """
    names = product_name_map(products).select("name_key", "isbn")
    return (history.withColumn("name_key", upper_key("product")).join(names, "name_key")
            .groupBy("isbn", "balance_date")
            .agg(F.max_by(F.struct("own_balance", "third_balance", "event_balance"), "last_pos").alias("_b"))
            .select("isbn", "balance_date", "_b.*"))


# --------------------------------------------------------------------------- daily ledger

def book_sales_by_day(lines: DataFrame) -> DataFrame:
    """Units of distinct invoice lines per book ISBN and day."""
    isbn = strip("isbn")
    return (distinct_lines(lines, ["isbn", "issue_date", "units"], summed="units").where(is_book(isbn))
            .groupBy(isbn.alias("isbn"), F.col("issue_date").alias("ledger_date"))
            .agg(F.sum("units").alias("units")))


def build_ledger(history: DataFrame, products: DataFrame, print_runs: DataFrame,
                 lines: DataFrame) -> DataFrame:
    """The stock ledger as intervals: one row per ISBN and change, valid for ``days`` days.

    A new interval starts at every day with a balance, print run or sale and
    at every month start, so no interval crosses a month. Nothing but the
    first day of an interval carries movements; balances and unit cost hold
    throughout. :func:`every_day` expands it to the daily ledger.

    ``history`` is :func:`daily_balances` output. Columns: isbn, ledger_date
    (the interval's first day), days, in_calendar, the three balances,
    total_balance, produced, production_cost, run_day, unit_cost, units, cogs,
    stock_value (per day), prev_total (of the day before) and shrinkage
    (closing - previous closing - produced + units; 0 on the calendar's first
    day, negative means missing).
    """
    bal = materialize(isbn_daily_balances(history, products).withColumnRenamed("balance_date", "ledger_date"))

    first_balance = bal.agg(F.min("ledger_date")).scalar()
    runs = (print_runs
            .select(strip("isbn").alias("isbn"),
                    F.greatest(F.col("run_date"), first_balance).alias("ledger_date"),
                    "quantity", "cost")
            .groupBy("isbn", "ledger_date")
            .agg(F.sum("quantity").alias("produced"), F.sum("cost").alias("production_cost")))

    last_event = (bal.select("ledger_date").unionByName(runs.select("ledger_date"))
                  .agg(F.max("ledger_date")).scalar())
    cal_start = calendar_start(first_balance)
    cal_end = F.last_day(last_event)
    skeleton = (bal.select("isbn").unionByName(runs.select("isbn")).distinct()
                .select("isbn", month_series(cal_start, cal_end, "ledger_date"), F.lit(True).alias("stocked")))

    facts = union_all([skeleton, bal, runs, book_sales_by_day(lines)]).repartition("isbn")
    changes = facts.groupBy("isbn", "ledger_date").agg(
        F.max("stocked").alias("_stocked"),
        F.max("own_balance").alias("_own"), F.max("third_balance").alias("_third"),
        F.max("event_balance").alias("_event"), F.sum("produced").alias("_produced"),
        F.sum("production_cost").alias("_cost"), F.sum("units").alias("_units"))

    by_day = Window.partitionBy("isbn").orderBy("ledger_date")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_cal = F.col("in_calendar")
    event_day = F.when(F.col("_own").isNotNull() | F.col("_produced").isNotNull(), F.col("ledger_date"))
    rate = F.try_divide(F.col("_cost").cast("double"), F.col("_produced").cast("double"))

    def carried(c: str) -> Column:
        return F.when(in_cal, F.coalesce(F.last(c, ignorenulls=True).over(upto), F.lit(0)).cast("bigint"))

    # The month starts mark the calendar: from the first of them to the end of the last one's month.
    step = (changes
            .withColumn("_start", F.min(F.when(F.col("_stocked"), F.col("ledger_date"))).over(whole))
            .withColumn("_end", F.last_day(F.max(F.when(F.col("_stocked"), F.col("ledger_date"))).over(whole)))
            .withColumn("_next", F.lead("ledger_date").over(by_day))
            .withColumn("_first_event", F.min(event_day).over(whole))
            .withColumn("_rate", rate)
            .withColumn("in_calendar", F.coalesce(F.col("ledger_date").between(F.col("_start"), F.col("_end")), F.lit(False)))
            .withColumn("own_balance", carried("_own"))
            .withColumn("third_balance", carried("_third"))
            .withColumn("event_balance", carried("_event"))
            .withColumn("_latest_rate", F.last("_rate", ignorenulls=True).over(upto))
            .withColumn("_first_rate", F.first("_rate", ignorenulls=True).over(whole)))
    day_after = F.date_add("_end", 1)
    days = F.when(in_cal, F.datediff(F.least(F.coalesce("_next", day_after), day_after), "ledger_date")).otherwise(F.lit(1))
    unit_cost = (F.when(~in_cal, F.lit(None).cast("double"))
                 .when(F.col("ledger_date") < F.col("_first_event"), F.lit(0.0))
                 .otherwise(F.coalesce("_latest_rate", "_first_rate", F.lit(0.0))))
    total = F.col("own_balance") + F.col("third_balance") + F.col("event_balance")
    ledger = (step
              .withColumn("days", days)
              .withColumn("unit_cost", unit_cost)
              .withColumn("total_balance", total)
              .withColumn("produced", F.coalesce("_produced", F.lit(0)).cast("bigint"))
              .withColumn("production_cost", F.coalesce("_cost", F.lit(0)).cast(MONEY))
              .withColumn("run_day", F.col("_produced").isNotNull())
              .withColumn("units", F.coalesce("_units", F.lit(0)).cast("bigint"))
              .withColumn("prev_total", F.when(in_cal, F.lag("total_balance").over(by_day))))
    shrinkage = (F.when(~in_cal, F.lit(None).cast("bigint"))
                 .when(F.col("ledger_date") == F.col("_start"), F.lit(0).cast("bigint"))
                 .otherwise(F.col("total_balance") - F.col("prev_total") - F.col("produced") + F.col("units")))
    return (ledger
            .withColumn("cogs", F.col("units") * F.col("unit_cost"))
            .withColumn("stock_value", F.col("total_balance") * F.col("unit_cost"))
            .withColumn("shrinkage", shrinkage)
            .select("isbn", "ledger_date", "days", "in_calendar", "own_balance", "third_balance",
                    "event_balance", "total_balance", "produced", "production_cost", "run_day",
                    "unit_cost", "units", "cogs", "stock_value", "prev_total", "shrinkage"))


# What moves on the first day of an interval only.
MOVEMENTS = ["produced", "production_cost", "units", "cogs", "shrinkage"]


def every_day(intervals: DataFrame) -> DataFrame:
    """One row per day of each interval; movements stay on its first day, all else holds throughout.

    A plain expansion: it neither shuffles nor sorts. Of the columns it needs only
    ``ledger_date`` and ``days``; movement columns that are missing stay missing.
    """
    first = F.col("_day") == 0
    days = intervals.select("*", F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("_day"))
    flows = {c: F.when(first | F.col(c).isNull(), F.col(c)).otherwise(F.lit(0).cast(intervals.schema[c].dataType)).alias(c)
             for c in MOVEMENTS if c in intervals.columns}
    flows["ledger_date"] = F.date_add("ledger_date", F.col("_day")).alias("ledger_date")
    return days.select(*[flows.get(c, F.col(c)) for c in intervals.columns if c != "days"])


def intervals_since(ledger: DataFrame, since: date) -> DataFrame:
    """The calendar's intervals from a day on; one that runs into the range keeps its days there, not its movements."""
    start = F.greatest("ledger_date", F.lit(since))
    end = F.date_add("ledger_date", F.col("days"))
    inside = F.col("ledger_date") >= F.lit(since)
    flows = {c: F.when(inside, F.col(c)).otherwise(F.lit(0).cast(ledger.schema[c].dataType)) for c in MOVEMENTS}
    return ledger.where(F.col("in_calendar") & (end > F.lit(since))).withColumns({**flows, "days": F.datediff(end, start)})


def daily_mean(c: str) -> Column:
    """Mean of a column over days, each interval weighted by its length."""
    return F.sum(F.col(c).cast("double") * F.col("days")) / F.sum("days")


LEDGER_COLUMNS = ["isbn", "ledger_date", "own_balance", "third_balance", "event_balance",
                  "produced", "production_cost", "unit_cost", "units", "cogs", "stock_value"]


def daily_stock_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger of :func:`build_ledger` with one row per ISBN and day."""
    return every_day(ledger.select("days", *LEDGER_COLUMNS))


# --------------------------------------------------------------------------- monthly views

def monthly_stock_valuation(ledger: DataFrame) -> DataFrame:
    """Per ISBN and month end: COGS, last and mean daily stock value, last unit cost."""
    cal = ledger.where("in_calendar")
    return (cal.groupBy("isbn", F.last_day("ledger_date").alias("month_end"))
            .agg(F.sum("cogs").alias("cogs"),
                 F.max_by(F.struct("stock_value", "unit_cost"), "ledger_date").alias("_l"),
                 daily_mean("stock_value").alias("mean_stock_value"))
            .select("isbn", "month_end", "cogs", F.col("_l.stock_value").alias("stock_value"),
                    "mean_stock_value", F.col("_l.unit_cost").alias("unit_cost")))


def book_sales_by_month(lines: DataFrame) -> DataFrame:
    """Gross, net and units of distinct non-freight invoice lines per ISBN and month."""
    return (distinct_lines(lines, ["title", "isbn", "issue_date", "gross", "net", "units"]).where(~is_freight("title"))
            .groupBy(strip("isbn").alias("isbn"), month_start("issue_date").alias("month"))
            .agg(F.sum("gross").alias("gross"), F.sum("net").alias("net"),
                 F.sum("units").alias("units")))


def title_margin(ledger: DataFrame, products: DataFrame, lines: DataFrame,
                 tax_rate: float = DEFAULT_TAX_RATE,
                 default_royalty: float = DEFAULT_ROYALTY_RATE) -> DataFrame:
    """Monthly margin per book ISBN with a registered title, over its ledger calendar.

    margin = net - royalties - tax - COGS, with royalties on gross and tax on
    net; shrinkage is reported but not deducted.
    """
    cal = ledger.where("in_calendar")
    last = F.max_by(F.struct("own_balance", "third_balance", "event_balance", "total_balance",
                             "unit_cost", "stock_value"), "ledger_date")
    stock = (cal.groupBy("isbn", month_start("ledger_date").alias("month"))
             .agg(last.alias("_l"), F.sum("produced").alias("produced"),
                  F.sum("production_cost").cast(MONEY).alias("production_cost"),
                  F.sum("cogs").alias("cogs"), F.sum("shrinkage").alias("shrinkage"),
                  F.sum(F.col("shrinkage") * F.col("unit_cost")).alias("shrinkage_value")))
    by_month = Window.partitionBy("isbn").orderBy("month")
    stock = (stock
             .withColumn("closing_qty", F.col("_l.total_balance"))
             .withColumn("own_value", F.col("_l.own_balance") * F.col("_l.unit_cost"))
             .withColumn("third_value",
                         (F.col("_l.third_balance") + F.col("_l.event_balance")) * F.col("_l.unit_cost"))
             .withColumn("stock_value", F.col("_l.stock_value"))
             .withColumn("opening_qty", F.lag("closing_qty").over(by_month))
             .withColumn("opening_value", F.lag("stock_value").over(by_month)))

    titled = products.select(strip("isbn").alias("isbn"), "title", "royalty_rate")
    books = stock.where(is_book("isbn")).join(titled, "isbn")
    sales = book_sales_by_month(lines)
    m = books.join(sales, ["isbn", "month"], "left")
    gross = F.coalesce("gross", F.lit(0)).cast(MONEY)
    net = F.coalesce("net", F.lit(0)).cast(MONEY)
    m = (m.withColumn("gross", gross).withColumn("net", net)
         .withColumn("units", F.coalesce("units", F.lit(0)).cast("bigint")))
    royalty = F.coalesce(F.col("royalty_rate").cast("double"), F.lit(default_royalty))
    m = (m.withColumn("discount", F.when(F.col("gross") == 0, F.lit(0.0))
                      .otherwise(1.0 - ratio("net", "gross")))
         .withColumn("royalties", royalty * F.col("gross").cast("double"))
         .withColumn("tax", F.lit(tax_rate) * F.col("net").cast("double")))
    m = m.withColumn("margin", F.col("net").cast("double") - F.col("royalties") - F.col("tax")
                     - F.col("cogs"))
    return m.select(
        "isbn", "title", "month", "gross", "discount", "net", "units", "royalties", "tax", "cogs",
        "margin", ratio("margin", "net").alias("margin_pct"), "shrinkage", "shrinkage_value",
        "opening_qty", "produced", "production_cost", "closing_qty", "own_value", "third_value",
        "stock_value", "opening_value")


def missing_royalty_rates(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Book ISBNs sold whose product has no royalty rate (they take the default)."""
    sold = distinct_lines(lines, ["isbn"]).select(strip("isbn").alias("isbn")).where(is_book("isbn")).distinct()
    return sold.join(products.where(F.col("royalty_rate").isNull())
                     .select(strip("isbn").alias("isbn")), "isbn", "left_semi")


def ledger_isbns_without_title(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Book ISBNs of the ledger calendar with no products title (left out of the margin)."""
    isbns = ledger.where("in_calendar").select("isbn").distinct().where(is_book("isbn"))
    return isbns.join(products.select(strip("isbn").alias("isbn")), "isbn", "left_anti")


def formatted_margin_report(margin: DataFrame) -> DataFrame:
    """The margin table rendered in Brazilian notation for spreadsheet users."""
    return margin.select(
        "isbn", "month", br_number("net", 2).alias("net_text"),
        br_number("units", 0).alias("units_text"), br_number("margin", 2).alias("margin_text"),
        br_percent("margin_pct", 1).alias("margin_pct_text"))


def moving_average_unit_cost(ledger: DataFrame) -> DataFrame:
    """Unit cost per ISBN and calendar day where each print run blends with stock on hand.

    At a run day: u = (u_prev x B + cost) / (B + quantity), B being the
    previous day's total balance (negative as 0). The recurrence runs as an
    ``aggregate`` fold over each ISBN's run days, a short array bounded by
    the number of print runs of one title; other days carry the value.
    """
    cal = ledger.where("in_calendar")
    by_day = Window.partitionBy("isbn").orderBy("ledger_date")
    runs = (cal.where("run_day")
            .select("isbn", F.struct(
                F.col("ledger_date").alias("d"),
                F.greatest(F.coalesce("prev_total", F.lit(0)), F.lit(0)).cast("double").alias("b"),
                F.col("production_cost").cast("double").alias("c"),
                F.col("produced").cast("double").alias("q")).alias("r"))
            .groupBy("isbn").agg(F.array_sort(F.collect_list("r")).alias("runs")))
    fold = F.expr("""
        aggregate(runs, cast(array() as array<struct<d:date,u:double>>),
          (acc, r) -> concat(acc, array(named_struct('d', r.d, 'u',
             try_divide(coalesce(try_element_at(acc, -1).u, try_divide(r.c, r.q)) * r.b + r.c,
                        r.b + r.q)))))""")
    blended = (runs.select("isbn", F.explode(fold).alias("p"))
               .select("isbn", F.col("p.d").alias("ledger_date"), F.col("p.u").alias("_u")))
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = (cal.select("isbn", "ledger_date", "days", "unit_cost", "run_day")
           .join(blended, ["isbn", "ledger_date"], "left")
           .withColumn("_first_run", F.min(F.when(F.col("run_day"), F.col("ledger_date"))).over(whole))
           .withColumn("_carry", F.last("_u", ignorenulls=True).over(upto)))
    cost = F.when(F.col("_first_run").isNull() | (F.col("ledger_date") < F.col("_first_run")),
                  F.col("unit_cost")).otherwise(F.col("_carry"))
    return every_day(out.select("isbn", "ledger_date", "days", cost.alias("unit_cost")))


def stock_turnover(ledger: DataFrame, since: date = date(2021, 1, 1)) -> DataFrame:
    """Units sold / mean daily stock per ISBN and month, plus company-wide rows (isbn null)."""
    cal = intervals_since(ledger, since)
    per = (cal.groupBy("isbn", month_start("ledger_date").alias("month"))
           .agg(F.sum("units").alias("units"),
                daily_mean("total_balance").alias("mean_stock")))
    overall = (per.groupBy("month")
               .agg(F.sum("units").alias("units"), F.sum("mean_stock").alias("mean_stock"))
               .select(F.lit(None).cast("string").alias("isbn"), "month", "units", "mean_stock"))
    both = per.unionByName(overall)
    return both.select("isbn", "month", F.col("units").cast("bigint").alias("units"), "mean_stock",
                       ratio("units", "mean_stock").alias("turnover"))


def monthly_cost_flows(ledger: DataFrame, since: date = date(2021, 1, 1)) -> DataFrame:
    """Company-wide monthly production cost, COGS, shrinkage value and its running total."""
    cal = intervals_since(ledger, since)
    monthly = (cal.groupBy(month_start("ledger_date").alias("month"))
               .agg(F.sum("production_cost").cast(MONEY).alias("production_cost"),
                    F.sum("cogs").alias("cogs"),
                    F.sum(F.col("shrinkage") * F.col("unit_cost")).alias("shrinkage_value")))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_shrinkage_value", F.sum("shrinkage_value").over(running))


def product_stock_panel(ledger: DataFrame, grain: str = "month") -> DataFrame:
    """Per ISBN and month (or year): opening, produced, sold, shrinkage, closing, COGS, values.

    Periods before the first one closing with non-zero stock are dropped.
    closing = opening + produced - units + shrinkage.
    """
    cal = ledger.where("in_calendar")
    period = F.trunc("ledger_date", grain)
    panel = (cal.groupBy("isbn", period.alias("period"))
             .agg(F.min_by("prev_total", "ledger_date").alias("_opening"),
                  F.sum("produced").alias("produced"), F.sum("units").alias("units"),
                  F.sum("shrinkage").alias("shrinkage"),
                  F.max_by("total_balance", "ledger_date").alias("closing"),
                  F.sum("cogs").alias("cogs"), daily_mean("stock_value").alias("mean_value"),
                  F.sum(F.col("shrinkage") * F.col("unit_cost")).alias("shrinkage_value")))
    first_stocked = F.min(F.when(F.col("closing") != 0, F.col("period"))).over(Window.partitionBy("isbn"))
    return (panel.withColumn("_first", first_stocked)
            .where(F.col("period") >= F.col("_first"))
            .select("isbn", "period", F.coalesce("_opening", F.lit(0)).cast("bigint").alias("opening"),
                    F.col("produced").cast("bigint").alias("produced"),
                    F.col("units").cast("bigint").alias("units"),
                    F.col("shrinkage").cast("bigint").alias("shrinkage"),
                    F.col("closing").cast("bigint").alias("closing"), "cogs", "mean_value",
                    "shrinkage_value"))


def product_income_panel(lines: DataFrame, stock_panel: DataFrame,
                         royalty_rate: float = PANEL_ROYALTY_RATE,
                         tax_rate: float = DEFAULT_TAX_RATE) -> DataFrame:
    """Monthly income per book with a flat royalty, over gap-filled sales months.

    COGS comes from the monthly stock panel; COGS and margin are null where
    the panel has no row.
    """
    sales = book_sales_by_month(lines).where(is_book("isbn"))
    spans = sales.groupBy("isbn").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = spans.select("isbn", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month")))
                          .alias("month"))
    filled = months.join(sales, ["isbn", "month"], "left")
    cogs = stock_panel.select("isbn", F.col("period").alias("month"), "cogs")
    m = (filled.join(cogs, ["isbn", "month"], "left")
         .withColumn("gross", F.coalesce("gross", F.lit(0)).cast(MONEY))
         .withColumn("net", F.coalesce("net", F.lit(0)).cast(MONEY))
         .withColumn("units", F.coalesce("units", F.lit(0)).cast("bigint")))
    royalty = F.lit(royalty_rate) * F.col("gross").cast("double")
    tax = F.lit(tax_rate) * F.col("net").cast("double")
    return m.select(
        "isbn", "month", "gross", "net", "units", (1.0 - ratio("net", "gross")).alias("discount"),
        royalty.alias("royalty"), tax.alias("tax"), "cogs",
        (F.col("net").cast("double") - royalty - tax - F.col("cogs")).alias("margin"))


def opening_continuity(moves: DataFrame, history: DataFrame, products: DataFrame,
                       cutoff: date = date(2022, 12, 31)) -> DataFrame:
    """Printed books whose opening in the first monthly report differs from the consolidated
    balance at the cutover (or that have no consolidated balance by then)."""
    from colophon.sources.stock_report import is_monthly_file
    first = (moves.where(is_monthly_file() & F.col("product").isNotNull())
             .groupBy("product")
             .agg(F.min_by(F.struct(*[c for c in moves.columns if c != "product"]),
                           F.struct("source_file", "row_no")).alias("_f"))
             .select("product",
                     (F.col("_f.own_balance") - F.col("_f.own_in") + F.col("_f.own_out")).alias("own_opening"),
                     (F.col("_f.third_balance") - F.col("_f.third_in") + F.col("_f.third_out")).alias("third_opening"),
                     (F.col("_f.event_balance") - F.col("_f.event_in") + F.col("_f.event_out")).alias("event_opening")))
    names = product_name_map(products).where(is_book("isbn")).select("name_key", "isbn")
    opening = first.withColumn("name_key", upper_key("product")).join(names, "name_key")
    ledger = (history.where(F.col("balance_date") <= F.lit(cutoff)).groupBy("product")
              .agg(F.max_by(F.struct("own_balance", "third_balance", "event_balance"), "balance_date")
                   .alias("_l"))
              .select("product", F.col("_l.own_balance").alias("own_ledger"),
                      F.col("_l.third_balance").alias("third_ledger"),
                      F.col("_l.event_balance").alias("event_ledger")))
    both = opening.join(ledger, "product", "left")
    differs = (~F.col("own_opening").eqNullSafe(F.col("own_ledger"))
               | ~F.col("third_opening").eqNullSafe(F.col("third_ledger"))
               | ~F.col("event_opening").eqNullSafe(F.col("event_ledger")))
    return both.where(differs).select("isbn", "product", "own_opening", "third_opening",
                                      "event_opening", "own_ledger", "third_ledger", "event_ledger")


__all__ = [
    "DEFAULT_CUTOVER", "daily_balances", "stock_balance_history", "monthly_closing_balances",
    "product_name_map", "unmatched_report_names", "build_ledger", "daily_stock_ledger",
    "monthly_stock_valuation", "title_margin", "missing_royalty_rates",
    "ledger_isbns_without_title", "formatted_margin_report", "moving_average_unit_cost",
    "stock_turnover", "monthly_cost_flows", "product_stock_panel", "product_income_panel",
    "opening_continuity",
]
