"""Launch cohorts: how each book sells and consigns in its first months.

A book's launch month is its first month with positive net units. Horizon
sums take every line dated before launch + n months (there is no lower
bound). A horizon is reported only for titles old enough: launch month <
last month + offset(n), the last month being the latest with any invoice.

Lines are aggregated per ISBN and month before anything else, so a
best-seller never puts more than one row per month into a per-title step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.functions import is_book, is_digital, month_start, ratio, strip
from colophon.operators.ordering import running_sum_totals
from colophon.operators.ranking import top_k
from colophon.operators.rows import distinct_lines, union_all
from colophon.operators.stats import box_summary, describe, histogram
from colophon.plans.revenue import programme_isbns
from colophon.sources.tables import MONEY

# Months added to the last invoice month to decide whether a horizon is mature.
MATURITY_OFFSETS = {1: 1, 4: -3, 6: -6, 12: -12}


def book_lines(lines: DataFrame) -> DataFrame:
    """Distinct invoice lines of book ISBNs, with a trimmed isbn and their month."""
    cols = ["isbn", "issue_date", "units", "own_delta", "third_delta"]
    return (distinct_lines(lines, cols).withColumn("isbn", strip("isbn")).where(is_book("isbn"))
            .withColumn("month", month_start("issue_date")))


def last_invoice_month(lines: DataFrame) -> Column:
    """Scalar subquery: the latest month having any invoice line."""
    return lines.agg(F.max(month_start("issue_date"))).scalar()


def monthly_units(books: DataFrame) -> DataFrame:
    return books.groupBy("isbn", "month").agg(F.sum("units").alias("units"))


def launch_months(monthly: DataFrame) -> DataFrame:
    """Per ISBN: launch_month (first month with positive summed units) and its units.

    ``monthly`` is :func:`monthly_units` output (one row per ISBN and month).
    """
    return (monthly.where(F.col("units") > 0).groupBy("isbn")
            .agg(F.min_by("units", "month").alias("launch_units"), F.min("month").alias("launch_month")))


def _mature(launch: Column, last: Column, n: int, offsets: dict[int, int]) -> Column:
    return launch < F.add_months(last, offsets[n])


def launch_sales(lines: DataFrame, horizons: tuple[int, ...] = (1, 4, 6, 12),
                 offsets: dict[int, int] = MATURITY_OFFSETS) -> DataFrame:
    """Per book: launch month, launch-month units and units within each horizon."""
    monthly = monthly_units(book_lines(lines))
    launch = launch_months(monthly)
    last = last_invoice_month(lines)
    joined = monthly.join(launch, "isbn")
    sums = [F.sum(F.when(F.col("month") < F.add_months("launch_month", n), F.col("units"))).alias(f"_u{n}")
            for n in horizons]
    per = joined.groupBy("isbn", "launch_month", "launch_units").agg(*sums)
    return per.select(
        "isbn", "launch_month", F.col("launch_units").cast("bigint").alias("launch_units"),
        *[F.when(_mature(F.col("launch_month"), last, n, offsets), F.coalesce(f"_u{n}", F.lit(0)))
          .cast("bigint").alias(f"units_{n}") for n in horizons])


def launch_consigned_mean(lines: DataFrame, horizons: tuple[int, ...] = (4, 6, 12),
                          offsets: dict[int, int] = MATURITY_OFFSETS) -> DataFrame:
    """Per book: mean over lines within each horizon of the month-restarting consigned sum.

    The running sum restarts each month and follows (issue_date, branch,
    invoice_no, item_no). Horizons cover whole months, so each mean is the
    sum of the months' running-sum totals over their line counts; those
    totals come from a cluster-wide sort rather than a window, so a
    best-selling title's busiest day is still split over many tasks.
    """
    books = book_lines(lines)
    launch = launch_months(monthly_units(books)).select("isbn", "launch_month")
    months = running_sum_totals(books, ["isbn", "month"],
                                ["issue_date", "branch", "invoice_no", "item_no", "series"], "third_delta")
    last = last_invoice_month(lines)
    within = {n: F.col("month") < F.add_months("launch_month", n) for n in horizons}
    sums = []
    for n in horizons:
        sums += [F.sum(F.when(within[n], F.col("running_total"))).alias(f"_t{n}"),
                 F.sum(F.when(within[n], F.col("n"))).alias(f"_n{n}")]
    per = months.join(launch, "isbn").groupBy("isbn", "launch_month").agg(*sums)
    means = {n: F.when(F.col(f"_n{n}") > 0, F.col(f"_t{n}").cast("double") / F.col(f"_n{n}")) for n in horizons}
    return per.select("isbn", *[F.when(_mature(F.col("launch_month"), last, n, offsets), means[n])
                                .alias(f"mean_{n}") for n in horizons])


def launch_consignment(lines: DataFrame, horizons: tuple[int, ...] = (1, 4, 12),
                       offsets: dict[int, int] = MATURITY_OFFSETS) -> DataFrame:
    """Per book: units consigned and consigned units sold within each horizon."""
    books = book_lines(lines)
    third = F.col("third_delta")
    shipped = (third == -F.col("own_delta")) & (third != 0)
    sold = (third == -F.col("units")) & (third != 0)
    monthly = (books.groupBy("isbn", "month")
               .agg(F.sum(F.when(shipped, third)).alias("_c"), F.sum(F.when(sold, third)).alias("_s")))
    launch = launch_months(monthly_units(books)).select("isbn", "launch_month")
    last = last_invoice_month(lines)
    within = {n: F.col("month") < F.add_months("launch_month", n) for n in horizons}
    aggs = []
    for n in horizons:
        aggs += [F.sum(F.when(within[n], F.col("_c"))).alias(f"_c{n}"),
                 F.sum(F.when(within[n], F.col("_s"))).alias(f"_s{n}")]
    per = monthly.join(launch, "isbn").groupBy("isbn", "launch_month").agg(*aggs)
    cols = []
    for n in horizons:
        ok = F.add_months("launch_month", n) < F.add_months(last, offsets[n])
        cols += [F.when(ok, F.coalesce(f"_c{n}", F.lit(0))).cast("bigint").alias(f"consigned_{n}"),
                 F.when(ok, -F.coalesce(f"_s{n}", F.lit(0))).cast("bigint").alias(f"sold_{n}")]
    return per.select("isbn", *cols)


def print_title_isbns(products: DataFrame) -> DataFrame:
    """ISBNs that are neither digital editions nor programme titles (flag per registered isbn)."""
    return products.select(strip("isbn").alias("isbn"),
                           (is_digital("title")).alias("_digital")).join(
        programme_isbns(products).withColumn("_prog", F.lit(True)), "isbn", "left")


def _print_titles(df: DataFrame, products: DataFrame) -> DataFrame:
    """Rows of ``df`` whose isbn is not a digital edition nor a programme title."""
    flags = print_title_isbns(products)
    return (df.join(flags, "isbn", "left")
            .where(~F.coalesce("_digital", F.lit(False)) & F.col("_prog").isNull())
            .drop("_digital", "_prog"))


def _sell_through_rates(lines: DataFrame, products: DataFrame) -> DataFrame:
    cons = _print_titles(launch_consignment(lines), products)
    return cons.select("isbn", *[ratio(f"sold_{n}", f"consigned_{n}").alias(f"rate_{n}") for n in (1, 4, 12)], "sold_12")


def consignment_sell_through(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Sold / consigned per horizon for print titles, with top-k ranks by rate and by units."""
    rates = _sell_through_rates(lines, products)
    by_rate = top_k(rates.where(F.col("rate_12").isNotNull()),
                    [F.col("rate_12").desc(), F.col("isbn").asc()], k, "rank_rate").select("isbn", "rank_rate")
    by_units = top_k(rates.where(F.col("sold_12").isNotNull()),
                     [F.col("sold_12").desc(), F.col("isbn").asc()], k, "rank_units").select("isbn", "rank_units")
    return (rates.join(by_rate, "isbn", "left").join(by_units, "isbn", "left")
            .select("isbn", "rate_1", "rate_4", "rate_12", "sold_12",
                    F.col("rank_rate").cast("int").alias("rank_rate"),
                    F.col("rank_units").cast("int").alias("rank_units")))


def _launch_values(lines: DataFrame, products: DataFrame, horizons: tuple[int, ...]) -> DataFrame:
    """(isbn, horizon, value) of launch units for print, non-programme titles; nulls left out."""
    sales = _print_titles(launch_sales(lines), products)
    stack = F.explode(F.array(*[F.struct(F.lit(n).alias("horizon"), F.col(f"units_{n}").alias("value"))
                                for n in horizons])).alias("_h")
    return (sales.select("isbn", stack).select("isbn", "_h.horizon", "_h.value")
            .where(F.col("value").isNotNull()))


def launch_distribution(lines: DataFrame, products: DataFrame,
                        horizons: tuple[int, ...] = (1, 4, 12), k: float = 1.5) -> DataFrame:
    """Per horizon: summary statistics, interpolated quartiles, outlier fence and count (0 without mature titles).

    The fence starts at the median: median + k x (q3 - q1).
    """
    values = _launch_values(lines, products, horizons)
    stats = describe(values, ["horizon"], "value").withColumn(
        "fence", F.col("median") + F.lit(k) * (F.col("q3") - F.col("q1")))
    fences = stats.select("horizon", "fence")
    outliers = (values.join(F.broadcast(fences), "horizon")
                .groupBy("horizon").agg(F.count(F.when(F.col("value") > F.col("fence"), 1)).alias("outliers")))
    wanted = lines.sparkSession.createDataFrame([(h,) for h in horizons], "horizon int")
    return (wanted.join(stats, "horizon", "left").join(outliers, "horizon", "left")
            .select("horizon", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    "mean", "stddev", F.col("min").cast("bigint").alias("min"), "q1", "median", "q3",
                    F.col("max").cast("bigint").alias("max"), "fence",
                    F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers")))


def launch_histograms(lines: DataFrame, products: DataFrame, horizons: tuple[int, ...] = (1, 4, 12),
                      lo: float = 0.0, hi: float = 1000.0, bins: int = 20) -> DataFrame:
    """Equal-width histograms of launch units per horizon."""
    return histogram(_launch_values(lines, products, horizons), ["horizon"], "value", lo, hi, bins)


def launch_outliers(lines: DataFrame, products: DataFrame, horizons: tuple[int, ...] = (1, 4, 12),
                    k: float = 1.5) -> DataFrame:
    """Titles above their horizon's fence, largest first."""
    values = _launch_values(lines, products, horizons)
    fences = launch_distribution(lines, products, horizons, k).select("horizon", "fence")
    return (values.join(F.broadcast(fences), "horizon").where(F.col("value") > F.col("fence"))
            .orderBy("horizon", F.col("value").desc(), "isbn"))


def sales_front_loading(lines: DataFrame, products: DataFrame, cap: int = 1000) -> DataFrame:
    """Ratios of 1- to 4-, 4- to 12- and 6- to 12-month units for mature print titles."""
    return _front_loading(_print_titles(launch_sales(lines), products), cap)


def _front_loading(sales: DataFrame, cap: int) -> DataFrame:
    full = sales.where(F.col("units_1").isNotNull() & F.col("units_4").isNotNull()
                       & F.col("units_6").isNotNull() & F.col("units_12").isNotNull()
                       & (F.col("units_12") < cap))
    return full.select("isbn", ratio("units_1", "units_4").alias("r_1_4"),
                       ratio("units_4", "units_12").alias("r_4_12"),
                       ratio("units_6", "units_12").alias("r_6_12"))


# What the box summary describes: launch units, front-loading ratios and sell-through rates.
BOX_METRICS = ["units_1", "units_4", "units_12", "r_1_4", "r_4_12", "r_6_12", "rate_1", "rate_4", "rate_12"]


def launch_box_summary(lines: DataFrame, products: DataFrame, cap: int = 1000) -> DataFrame:
    """Box summaries over print titles of launch sales, front-loading and consignment sell-through."""
    def long(df: DataFrame) -> DataFrame:
        named = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in BOX_METRICS if m in df.columns]
        return df.select(F.inline(F.array(*named)))

    sales = _print_titles(launch_sales(lines), products)
    values = [long(df) for df in (sales, _front_loading(sales, cap), _sell_through_rates(lines, products))]
    return box_summary(union_all(values), "metric", "value", BOX_METRICS)


def approx_launch_quantiles(lines: DataFrame, products: DataFrame,
                            probabilities: tuple[float, ...] = (0.25, 0.5, 0.75),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of 12-month launch units (rank error about 1/accuracy)."""
    values = _launch_values(lines, products, (12,))
    q = values.agg(F.percentile_approx("value", list(probabilities), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q").alias("value"))
    return (q.select(F.explode(pairs).alias("_z"))
            .select(F.col("_z.p").alias("p"), F.col("_z.value").cast("bigint").alias("value")))


def print_run_summary(print_runs: DataFrame) -> DataFrame:
    """Per book: first run date, initial run (that month and the next), totals and unit costs."""
    runs = print_runs.withColumn("isbn", strip("isbn"))
    first = F.min("run_date").over(Window.partitionBy("isbn"))
    tagged = runs.withColumn("_first", first)
    initial = (month_start("run_date") >= month_start("_first")) & (
        month_start("run_date") <= F.add_months(month_start("_first"), 1))
    on_first = F.col("run_date") == F.col("_first")
    per = tagged.groupBy("isbn").agg(
        F.min("run_date").alias("first_run_date"),
        F.sum(F.when(initial, F.col("quantity"))).alias("initial_quantity"),
        F.sum("quantity").alias("total_quantity"), F.sum("cost").alias("total_cost"),
        F.sum(F.when(on_first, F.col("cost"))).alias("_fc"),
        F.sum(F.when(on_first, F.col("quantity"))).alias("_fq"))
    return per.select("isbn", "first_run_date", F.col("initial_quantity").cast("bigint").alias("initial_quantity"),
                      F.col("total_quantity").cast("bigint").alias("total_quantity"),
                      F.col("total_cost").cast(MONEY).alias("total_cost"),
                      ratio("total_cost", "total_quantity").alias("unit_cost"),
                      ratio("_fc", "_fq").alias("first_unit_cost"))


def title_scorecard(lines: DataFrame, products: DataFrame, print_runs: DataFrame,
                    history: DataFrame) -> DataFrame:
    """One row per launched book: launch sales and consignment per horizon, print runs,
    lifetime units, months on sale, balances at the end of the last sales month and loss.

    loss = produced - lifetime units - (own + third + event balance); positive means
    copies are missing. Balances are the product's latest consolidated day at or
    before the end of its last sales month (as-of join by product name).
    """
    from colophon.plans.stock import product_name_map
    from colophon.functions import upper_key
    sales = launch_sales(lines)
    cons = launch_consignment(lines)
    runs = print_run_summary(print_runs).select("isbn", "initial_quantity", "total_quantity", "unit_cost")
    books = book_lines(lines)
    life = books.groupBy("isbn").agg(F.sum("units").alias("lifetime_units"),
                                     F.max("month").alias("last_sales_month"))
    names = product_name_map(products).select("name_key", "isbn")
    named = history.withColumn("name_key", upper_key("product")).join(names, "name_key")
    asof = (named.join(life.select("isbn", "last_sales_month"), "isbn")
            .where(F.col("balance_date") <= F.last_day("last_sales_month"))
            .groupBy("isbn")
            .agg(F.max_by(F.struct("own_balance", "third_balance", "event_balance"), "balance_date").alias("_b")))
    card = (sales.join(cons, "isbn", "left").join(runs, "isbn", "left").join(life, "isbn", "left")
            .join(asof, "isbn", "left"))
    months_on_sale = (F.year("last_sales_month") * 12 + F.month("last_sales_month")
                      - F.year("launch_month") * 12 - F.month("launch_month") + 1)
    balance = F.col("_b.own_balance") + F.col("_b.third_balance") + F.col("_b.event_balance")
    return card.select(
        "isbn", "launch_month", "launch_units", "units_1", "units_4", "units_6", "units_12",
        "consigned_1", "sold_1", "consigned_4", "sold_4", "consigned_12", "sold_12",
        "initial_quantity", "total_quantity", F.col("unit_cost").alias("print_unit_cost"),
        F.col("lifetime_units").cast("bigint").alias("lifetime_units"),
        months_on_sale.cast("int").alias("months_on_sale"),
        F.col("_b.own_balance").alias("own_balance"), F.col("_b.third_balance").alias("third_balance"),
        F.col("_b.event_balance").alias("event_balance"),
        (F.col("total_quantity") - F.col("lifetime_units") - balance).cast("bigint").alias("loss"))
