"""Revenue and title lifecycle analytics over invoice lines.

A sale is *launch* while fewer than n whole months have passed since the
title's launch month, otherwise *backlist*; an unknown launch date means
backlist. All jobs de-duplicate repeated invoice lines first, and aggregate
before any join so the fact table is shuffled once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.functions import (
    is_book, is_digital, is_freight, month_diff, month_start, quarter_start, ratio, strip, year_start,
)
from colophon.operators.calendar import gap_fill
from colophon.operators.joins import checked_join
from colophon.operators.rows import distinct_lines
from colophon.sources.tables import MONEY

# Products of this collection are government-programme titles, reported apart.
PROGRAMME_COLLECTION = "Programme"
# Default horizon, in months, of the launch period.
LAUNCH_MONTHS = 6


def _money(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0)).cast(MONEY)


def programme_isbns(products: DataFrame) -> DataFrame:
    return (products.where(F.col("collection") == PROGRAMME_COLLECTION)
            .select(strip("isbn").alias("isbn")).distinct())


def without_blocked(lines: DataFrame, blocked: list[tuple[int, int]] | None) -> DataFrame:
    """Drop invoices on a (branch, invoice_no) block list."""
    if not blocked:
        return lines
    block = lines.sparkSession.createDataFrame(blocked, "branch int, invoice_no bigint")
    return lines.join(block, ["branch", "invoice_no"], "left_anti")


# Invoice-line columns that the sales views read, beside the line key.
SALES_COLUMNS = ["isbn", "title", "issue_date", "units", "gross", "net"]


def sales_lines(lines: DataFrame, blocked: list[tuple[int, int]] | None = None) -> DataFrame:
    """Distinct non-freight lines with a trimmed ``isbn``."""
    out = distinct_lines(lines, SALES_COLUMNS).where(~is_freight("title")).withColumn("isbn", strip("isbn"))
    return without_blocked(out, blocked)


def within_years(first: int, last: int) -> Column:
    """Issued from the first to the last of these years, as a date range that scans can use."""
    return F.col("issue_date").between(F.lit(date(first, 1, 1)), F.lit(date(last, 12, 31)))


def monthly_title_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units, gross, net and smallest line title per ISBN and month, without programme titles.

    Lines are summed first: what meets the product register is one row per
    title and month, however many lines a best-seller has.
    """
    per = sales.groupBy("isbn", month_start("issue_date").alias("month")).agg(
        F.min(strip("title")).alias("_ltitle"), F.sum("units").alias("units"), F.sum("gross").alias("gross"), F.sum("net").alias("net"))
    return per.join(programme_isbns(products), "isbn", "left_anti")


def monthly_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly net revenue with and without programme titles, gap-filled with zeros."""
    prog = programme_isbns(products).withColumn("_prog", F.lit(True))
    per = (distinct_lines(lines, ["isbn", "issue_date", "net"])
           .groupBy(strip("isbn").alias("isbn"), month_start("issue_date").alias("month")).agg(F.sum("net").alias("net")))
    monthly = (per.join(prog, "isbn", "left").groupBy("month")
               .agg(F.sum("net").alias("net_total"),
                    F.sum(F.when(F.col("_prog").isNull(), F.col("net"))).alias("net_without_programme")))
    monthly = monthly.select("month", _money("net_total").alias("net_total"),
                             _money("net_without_programme").alias("net_without_programme"))
    return gap_fill(monthly, "month", ["net_total", "net_without_programme"])


def launch_backlist_revenue(lines: DataFrame, products: DataFrame,
                            horizons: tuple[int, ...] = (6, 12)) -> DataFrame:
    """Monthly net revenue of launch and backlist titles at each horizon, plus freight."""
    distinct = distinct_lines(lines, ["isbn", "title", "issue_date", "net"])
    months = distinct.select(month_start("issue_date").alias("month")).distinct()
    freight = (distinct.where(is_freight("title"))
               .groupBy(month_start("issue_date").alias("month")).agg(F.sum("net").alias("freight")))
    titled = (distinct.where(~is_freight("title"))
              .groupBy(strip("isbn").alias("isbn"), month_start("issue_date").alias("month"))
              .agg(F.sum("net").alias("net")).where(F.col("net") != 0)
              .join(programme_isbns(products), "isbn", "left_anti"))
    launch = products.select(strip("isbn").alias("isbn"), "launch_date")
    classed = titled.join(launch, "isbn", "left")
    age = month_diff("month", "launch_date")
    sums = []
    for n in horizons:
        is_launch = F.coalesce(age < n, F.lit(False))
        sums += [F.sum(F.when(is_launch, F.col("net"))).alias(f"launch_{n}"),
                 F.sum(F.when(~is_launch, F.col("net"))).alias(f"backlist_{n}")]
    by_month = classed.groupBy("month").agg(*sums)
    out = months.join(by_month, "month", "left").join(freight, "month", "left")
    cols = [c for n in horizons for c in (f"launch_{n}", f"backlist_{n}")] + ["freight"]
    return out.select("month", *[_money(c).alias(c) for c in cols])


def isbns_without_launch_date(lines: DataFrame, products: DataFrame) -> DataFrame:
    """ISBNs sold (non-freight) whose product has no launch date, or that are not registered."""
    sold = sales_lines(lines).select("isbn").where(
        F.col("isbn").isNotNull()).distinct()
    known = products.where(F.col("launch_date").isNotNull()).select(strip("isbn").alias("isbn"))
    return sold.join(known, "isbn", "left_anti")


def classify_launch(month_col: Column | str, launch_col: Column | str,
                    months: int = LAUNCH_MONTHS) -> Column:
    """'launch' when fewer than ``months`` whole months separate the sale from the launch."""
    return F.when(F.coalesce(month_diff(month_col, launch_col) < months, F.lit(False)),
                  F.lit("launch")).otherwise(F.lit("backlist"))


def lifecycle_mix(lines: DataFrame, products: DataFrame,
                  blocked: list[tuple[int, int]] | None = None) -> DataFrame:
    """Revenue and distinct titles per month and class, with titles launched that month."""
    launch = products.select(strip("isbn").alias("isbn"), "launch_date")
    classed = (monthly_title_sales(sales_lines(lines, blocked), products).join(launch, "isbn", "left")
               .withColumn("class", classify_launch("month", "launch_date")))
    mix = (classed.groupBy("month", "class")
           .agg(F.sum("net").cast(MONEY).alias("net"), F.count_distinct("isbn").alias("titles")))
    launched = (products.where(F.col("launch_date").isNotNull())
                .groupBy(month_start("launch_date").alias("month"))
                .agg(F.count(F.lit(1)).alias("launched")))
    return (mix.join(launched, "month", "left")
            .select("month", "class", "net", "titles",
                    F.coalesce("launched", F.lit(0)).cast("bigint").alias("launched")))


def _titles(products: DataFrame) -> DataFrame:
    return products.select(strip("isbn").alias("isbn"), F.col("title").alias("_ptitle"))


def lifetime_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units, net and title per ISBN over all time (no freight, no programme titles)."""
    monthly = monthly_title_sales(sales_lines(lines).where(F.col("isbn").isNotNull()), products)
    per = monthly.groupBy("isbn").agg(F.sum("units").alias("units"), F.sum("net").cast(MONEY).alias("net"),
                                      F.min("_ltitle").alias("_ltitle"))
    return (per.join(_titles(products), "isbn", "left")
            .select("isbn", F.coalesce("_ptitle", "_ltitle").alias("title"), "units", "net"))


def best_sellers(lines: DataFrame, products: DataFrame, k: int = 50) -> DataFrame:
    """The k titles with most lifetime units (ties: smaller ISBN), rank 1 = most units."""
    from colophon.operators.ranking import top_k
    per = lifetime_sales(lines, products)
    best = top_k(per, [F.col("units").desc(), F.col("isbn").asc()], k)
    return best.select(F.col("rank").cast("int").alias("rank"), "isbn", "title",
                       F.col("units").cast("bigint").alias("units"), "net")


def sales_histogram(lines: DataFrame, products: DataFrame, cap: float = 1000,
                    bins: int = 20) -> DataFrame:
    """Titles per equal-width bin of lifetime units over [0, cap]; empty bins included."""
    from colophon.operators.stats import histogram
    return histogram(lifetime_sales(lines, products), [], "units", 0.0, float(cap), bins)


def top_titles_by_class(lines: DataFrame, products: DataFrame, year: int = 2023, k: int = 10,
                        blocked: list[tuple[int, int]] | None = None) -> DataFrame:
    """A year's k top launch and k top backlist titles by net revenue, with units."""
    from colophon.operators.ranking import top_k_per_group
    sales = sales_lines(lines, blocked).where(within_years(year, year) & F.col("isbn").isNotNull())
    launch = products.select(strip("isbn").alias("isbn"), "launch_date")
    classed = (monthly_title_sales(sales, products).join(launch, "isbn", "left")
               .withColumn("class", classify_launch("month", "launch_date")))
    per = (classed.groupBy("class", "isbn")
           .agg(F.sum("net").cast(MONEY).alias("net"), F.sum("units").alias("units")))
    top = top_k_per_group(per, ["class"], [F.col("net").desc(), F.col("isbn").asc()], k)
    return (top.join(_titles(products), "isbn", "left")
            .select("class", F.col("rank").cast("int").alias("rank"), "isbn",
                    F.col("_ptitle").alias("title"), "net", F.col("units").cast("bigint").alias("units")))


def launch_date_mismatches(lines: DataFrame, products: DataFrame,
                           blocked: list[tuple[int, int]] | None = None) -> DataFrame:
    """Titles whose first month with revenue is not the registered launch month."""
    sales = sales_lines(lines, blocked).where(
        F.col("isbn").isNotNull())
    first = (sales.groupBy("isbn", month_start("issue_date").alias("month"))
             .agg(F.sum("net").alias("net")).where(F.col("net") != 0)
             .groupBy("isbn").agg(F.min("month").alias("first_revenue_month")))
    reg = products.select(strip("isbn").alias("isbn"), "title", "launch_date")
    both = first.join(reg, "isbn", "left")
    differs = (F.col("launch_date").isNull()
               | (month_start("launch_date") != F.col("first_revenue_month")))
    return both.where(differs).select("isbn", "title", "first_revenue_month", "launch_date")


def listed_buyer_sales(lines: DataFrame, buyers: list[str] | None = None,
                       buyer_group: str = "NATIONAL SCHOOL BOOK FUND") -> DataFrame:
    """Monthly net revenue per listed public buyer (freight included); month null = total."""
    distinct = distinct_lines(lines, ["tax_id", "customer_group", "issue_date", "net"]).withColumn(
        "tax_id", strip("tax_id"))
    if buyers:
        listed = lines.sparkSession.createDataFrame([(b,) for b in buyers], "tax_id string")
    else:
        listed = (distinct.where(strip("customer_group") == buyer_group)
                  .select("tax_id").where(F.col("tax_id").isNotNull()).distinct())
    picked = distinct.join(listed, "tax_id", "left_semi")
    monthly = (picked.groupBy("tax_id", month_start("issue_date").alias("month"))
               .agg(F.sum("net").alias("net")))
    totals = monthly.groupBy("tax_id").agg(F.sum("net").alias("net")).select(
        "tax_id", F.lit(None).cast("date").alias("month"), "net")
    return (monthly.where(F.col("net") != 0).unionByName(totals)
            .select("tax_id", "month", F.col("net").cast(MONEY).alias("net")))


def presales(erp_lines: DataFrame, operation: str = "PRE-SALE") -> DataFrame:
    """Gap-filled monthly quantity and amount of pre-sale ERP lines."""
    lines = erp_lines.dropDuplicates(["source_file", "row_no"]).where(strip("operation") == operation)
    monthly = (lines.groupBy(month_start("issue_date").alias("month"))
               .agg(F.sum("quantity").cast("bigint").alias("quantity"),
                    F.sum("amount").cast(MONEY).alias("amount")))
    return gap_fill(monthly, "month", ["quantity", "amount"])


def approx_distinct_titles_by_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ISBNs sold per month (no de-duplication needed)."""
    isbn = strip("isbn")
    return (lines.where(~is_freight("title") & isbn.isNotNull())
            .groupBy(month_start("issue_date").alias("month"))
            .agg(F.approx_count_distinct(isbn, rsd).cast("bigint").alias("titles")))


def year_over_year(lines: DataFrame, year: int = 2024, account: str | None = None) -> DataFrame:
    """Monthly net revenue of ``year`` against the year before, with year-to-date sums."""
    sales = distinct_lines(lines, ["title", "customer_group", "issue_date", "net"]).where(~is_freight("title"))
    if account is not None:
        sales = sales.where(strip("customer_group") == account)
    sales = sales.where(within_years(year - 1, year))
    is_cur = F.year("issue_date") == year
    monthly = (sales.groupBy(F.month("issue_date").alias("month"))
               .agg(F.sum(F.when(is_cur, F.col("net"))).alias("cur"),
                    F.sum(F.when(~is_cur, F.col("net"))).alias("prev"),
                    F.max(F.when(is_cur, F.month("issue_date"))).alias("_reached")))
    months = sales.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    last_reached = monthly.agg(F.max("_reached")).scalar()
    ytd = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = (months.join(monthly, "month", "left")
         .withColumn("net_current", _money("cur")).withColumn("net_previous", _money("prev"))
         .withColumn("ytd_current", F.sum("net_current").over(ytd).cast(MONEY))
         .withColumn("ytd_previous", F.sum("net_previous").over(ytd).cast(MONEY)))
    reached = F.coalesce(F.col("month") <= last_reached, F.lit(False))

    def cur(c: Column) -> Column:
        return F.when(reached, c)

    return m.select(
        "month", cur(F.col("net_current")).alias("net_current"), "net_previous",
        cur(F.col("ytd_current")).alias("ytd_current"), "ytd_previous",
        cur(ratio("net_current", "net_previous") - 1.0).alias("growth"),
        cur(ratio("ytd_current", "ytd_previous") - 1.0).alias("ytd_growth"),
        cur((F.col("ytd_current") - F.col("ytd_previous")).cast(MONEY)).alias("gap"))


def title_lifecycle(lines: DataFrame, products: DataFrame,
                    aliases: DataFrame | None = None) -> DataFrame:
    """Monthly sales per title with observed launch month, digital flag and class.

    ``aliases`` (columns ``isbn`` and ``first_isbn``) folds a later edition
    into the edition it continues. One step only: an earlier edition that is
    itself listed stays.
    """
    sales = sales_lines(lines).where((F.col("units") != 0) & F.col("isbn").isNotNull())
    per = monthly_title_sales(sales, products)
    if aliases is not None:
        first = aliases.select(strip("isbn").alias("isbn"), strip("first_isbn").alias("_first")).distinct()
        per = (checked_join(per, first, ["isbn"]).groupBy(F.coalesce("_first", "isbn").alias("isbn"), "month")
               .agg(F.min("_ltitle").alias("_ltitle"), *[F.sum(c).alias(c) for c in ("units", "gross", "net")]))
    per = per.withColumns({c: F.col(c).cast(MONEY) for c in ("gross", "net")})
    per = (per.join(_titles(products), "isbn", "left")
           .withColumn("title", F.coalesce("_ptitle", "_ltitle")))
    launch = F.min(F.when(F.col("units") != 0, F.col("month"))).over(Window.partitionBy("isbn"))
    per = per.withColumn("launch_month", launch)
    return per.select(
        "isbn", "month", "title", F.col("units").cast("bigint").alias("units"), "gross", "net",
        "launch_month", is_digital("title").alias("digital"),
        classify_launch("month", "launch_month").alias("class"))


def lifecycle_variance(lines: DataFrame, products: DataFrame, account: str = "MEGASHELF",
                       year: int = 2024) -> DataFrame:
    """One account's launch and backlist revenue per month against the year before."""
    # Copies share their group, so the lifecycle's own de-duplication still counts each line once.
    own = lines.where(strip("customer_group") == account)
    life = title_lifecycle(own, products).where(F.year("month").isin(year, year - 1))
    is_cur = F.year("month") == year
    monthly = (life.groupBy("class", F.month("month").alias("month"))
               .agg(F.sum(F.when(is_cur, F.col("net"))).alias("cur"),
                    F.sum(F.when(~is_cur, F.col("net"))).alias("prev")))
    spark = lines.sparkSession
    grid = (spark.createDataFrame([("launch",), ("backlist",)], "class string")
            .select("class", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")))
    run = Window.partitionBy("class").orderBy("month").rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)
    m = (grid.join(monthly, ["class", "month"], "left")
         .withColumn("net_current", _money("cur")).withColumn("net_previous", _money("prev"))
         .withColumn("difference", (F.col("net_current") - F.col("net_previous")).cast(MONEY))
         .withColumn("running_difference", F.sum("difference").over(run).cast(MONEY))
         .withColumn("_run_prev", F.sum("net_previous").over(run)))
    return m.select("class", "month", "net_current", "net_previous", "difference",
                    "running_difference", ratio("running_difference", "_run_prev").alias("running_variance"))


def account_title_matrix(lines: DataFrame, products: DataFrame, account: str = "MEGASHELF",
                         scope: str = "launch") -> DataFrame:
    """One account's revenue and units per title and quarter, with a 'Total' row per quarter."""
    # Copies share their group, so the lifecycle's own de-duplication still counts each line once.
    own = lines.where(strip("customer_group") == account)
    life = title_lifecycle(own, products)
    if scope == "launch":
        rows = life.where(F.col("class") == "launch")
    else:
        with_launch = life.where(F.col("class") == "launch").select("isbn").distinct()
        rows = life.join(with_launch, "isbn", "left_semi")
    q = rows.withColumn("quarter", quarter_start("month"))
    per = (q.groupBy("isbn", "quarter")
           .agg(F.min("title").alias("title"), F.min("launch_month").alias("launch_month"),
                F.sum("net").cast(MONEY).alias("net"), F.sum("units").cast("bigint").alias("units")))
    total = (per.groupBy("quarter").agg(F.sum("net").cast(MONEY).alias("net"),
                                        F.sum("units").cast("bigint").alias("units"))
             .select(F.lit("Total").alias("isbn"), "quarter", F.lit(None).cast("string").alias("title"),
                     F.lit(None).cast("date").alias("launch_month"), "net", "units"))
    return per.unionByName(total)


def title_month_matrix(lines: DataFrame, products: DataFrame, year: int = 2023,
                       cls: str = "backlist", k: int = 30) -> DataFrame:
    """Net revenue per title and month of one year and class, with yearly and 'Total' rows.

    For backlist, titles outside the k largest by yearly net pool as 'Others'.
    """
    from colophon.operators.ranking import top_k
    life = title_lifecycle(lines, products).where(
        (F.year("month") == year) & (F.col("class") == cls))
    if cls == "backlist":
        yearly = life.groupBy("isbn").agg(F.sum("net").alias("_y"))
        keep = top_k(yearly, [F.col("_y").desc(), F.col("isbn").asc()], k).select(
            "isbn", F.lit(True).alias("_top"))
        life = (life.join(keep, "isbn", "left")
                .withColumn("title", F.when(F.col("_top"), F.col("title")).otherwise(F.lit("Others"))))
    per = life.groupBy("title", "month").agg(F.sum("net").alias("net"))
    titles = per.groupBy("title").agg(F.sum("net").alias("net")).select(
        "title", F.lit(None).cast("date").alias("month"), "net")
    month_total = per.groupBy("month").agg(F.sum("net").alias("net")).select(
        F.lit("Total").alias("title"), "month", "net")
    grand = per.agg(F.sum("net").alias("net")).select(
        F.lit("Total").alias("title"), F.lit(None).cast("date").alias("month"), "net")
    return (per.unionByName(titles).unionByName(month_total).unionByName(grand)
            .where(F.col("net").isNotNull() | (F.col("title") != "Total"))
            .select("title", "month", F.col("net").cast(MONEY).alias("net")))


def revenue_by_format(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly net revenue and units of print against digital titles, zero-filled."""
    life = title_lifecycle(lines, products)
    fmt = F.when(F.col("digital"), F.lit("digital")).otherwise(F.lit("print"))
    per = (life.groupBy(F.year("month").alias("year"), fmt.alias("format"))
           .agg(F.sum("net").alias("net"), F.sum("units").alias("units")))
    years = life.select(F.year("month").alias("year")).distinct()
    grid = years.select("year", F.explode(F.array(F.lit("print"), F.lit("digital"))).alias("format"))
    return (grid.join(per, ["year", "format"], "left")
            .select(F.col("year").cast("int").alias("year"), "format", _money("net").alias("net"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units")))


def titles_launched(lines: DataFrame, products: DataFrame, year: int = 2023) -> DataFrame:
    """Print titles whose observed launch month lies in ``year``, in launch order."""
    life = title_lifecycle(lines, products)
    return (life.where(~F.col("digital") & (F.year("launch_month") == year))
            .groupBy("isbn").agg(F.min("title").alias("title"), F.min("launch_month").alias("launch_month"))
            .orderBy("launch_month", "isbn"))


def launch_counts(products: DataFrame) -> DataFrame:
    """Registered launches per month, print against digital, gap-filled, with a running total."""
    books = products.where(F.col("launch_date").isNotNull() & is_book(strip("isbn")))
    per = (books.groupBy(month_start("launch_date").alias("month"))
           .agg(F.count(F.when(~is_digital("title"), 1)).alias("print"),
                F.count(F.when(is_digital("title"), 1)).alias("digital")))
    filled = gap_fill(per, "month", ["print", "digital"])
    run = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select("month", F.col("print").cast("bigint").alias("print"),
                         F.col("digital").cast("bigint").alias("digital"),
                         F.sum(F.col("print") + F.col("digital")).over(run).cast("bigint").alias("cumulative"))


def annual_review(lines: DataFrame, products: DataFrame, blocked: list[tuple[int, int]] | None = None) -> DataFrame:
    """Per year: net revenue with and without programme titles, freight, and titles first sold, in all and so far."""
    kept = without_blocked(distinct_lines(lines, SALES_COLUMNS), blocked)
    per = (kept.groupBy(strip("isbn").alias("isbn"), year_start("issue_date").alias("start"), is_freight("title").alias("_freight"))
           .agg(F.sum("net").alias("net")))
    plain = per.join(programme_isbns(products).withColumn("_prog", F.lit(True)), "isbn", "left")
    net, freight = F.col("net"), F.col("_freight")
    sums = plain.groupBy("start").agg(
        F.sum(F.when(~freight, net)).alias("net_total"), F.sum(F.when(freight, net)).alias("freight"),
        F.sum(F.when(~freight & F.col("_prog").isNull(), net)).alias("net_without_programme"))
    titles = (title_lifecycle(without_blocked(lines, blocked), products).groupBy("isbn")
              .agg(F.min("launch_month").alias("launch_month"), F.max("digital").alias("digital"))
              .groupBy(year_start("launch_month").alias("start"))
              .agg(F.count(F.when(~F.col("digital"), 1)).alias("launched_print"), F.count(F.when(F.col("digital"), 1)).alias("launched_digital")))
    ends = sums.agg(F.min("start").alias("lo"), F.max("start").alias("hi"))
    years = ends.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 year"))).alias("start"))
    so_far = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("launched_print", "launched_digital")]
    rows = years.join(sums, "start", "left").join(titles, "start", "left").select(
        "start", *[_money(c).alias(c) for c in ("net_total", "net_without_programme", "freight")], *counts)
    return rows.select(F.year("start").alias("year"), "net_total", "net_without_programme", "freight", "launched_print", "launched_digital",
                       F.sum(F.col("launched_print") + F.col("launched_digital")).over(so_far).alias("cumulative_titles"))


def quarterly_account_growth(lines: DataFrame) -> DataFrame:
    """Net revenue per customer group and quarter against the same quarter a year earlier; lost accounts stay listed."""
    sales = distinct_lines(lines, ["title", "customer_group", "customer_name", "issue_date", "net"]).where(~is_freight("title"))
    per = (sales.groupBy(F.coalesce(strip("customer_group"), strip("customer_name")).alias("customer_group"),
                         quarter_start("issue_date").alias("quarter")).agg(F.sum("net").alias("net")))
    last = per.agg(F.max("quarter")).scalar()
    nothing = F.lit(None).cast(per.schema["net"].dataType)
    # Each quarter counts once for itself and once, a year later, as the one before.
    both = per.select("customer_group", "quarter", F.col("net").alias("cur"), nothing.alias("prev")).unionByName(
        per.select("customer_group", F.add_months("quarter", 12).alias("quarter"), nothing.alias("cur"), F.col("net").alias("prev"))
        .where(F.col("quarter") <= last))
    out = both.groupBy("customer_group", "quarter").agg(_money(F.sum("cur")).alias("net_current"), _money(F.sum("prev")).alias("net_previous"))
    return out.select("*", (F.col("net_current") - F.col("net_previous")).cast(MONEY).alias("difference"),
                      (ratio("net_current", "net_previous") - 1.0).alias("growth"))


def monthly_operating_result(margin: DataFrame, expenses: DataFrame) -> DataFrame:
    """Margin of all books less operating expenses per month, with the running result."""
    sums = ["net", "royalties", "tax", "cogs", "margin"]
    books = margin.groupBy("month").agg(*[F.sum(c).alias(c) for c in sums])
    costs = expenses.groupBy(month_start("month").alias("month")).agg(F.sum("amount").alias("expenses"))
    money = [_money(c).alias(c) for c in ("net", "expenses")]
    rows = books.join(costs, "month", "full").select("month", *money, *[F.coalesce(c, F.lit(0.0)).alias(c) for c in sums[1:]])
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("result", F.col("margin") - F.col("expenses").cast("double"))
            .select("month", *sums, "expenses", "result", ratio("result", "net").alias("result_pct"),
                    F.sum("result").over(so_far).alias("cumulative_result")))
