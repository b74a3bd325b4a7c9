"""Approximate aggregates stay within their stated error of the exact answer."""

from pyspark.sql import functions as F

from colophon import jobs
from colophon.functions import is_freight, month_start, strip
from colophon.plans.launches import _launch_values
from colophon.sources.tables import read_source


def test_distinct_titles_within_five_percent(spark, sf001):
    lines = read_source(spark, sf001, "invoice_lines")
    exact = {r.month: r.n for r in lines.where(~is_freight("title") & strip("isbn").isNotNull())
             .groupBy(month_start("issue_date").alias("month")).agg(F.count_distinct(strip("isbn")).alias("n")).collect()}
    approx = {r.month: r.titles for r in jobs.approx_distinct_titles_by_month(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_launch_quantiles_within_rank_tolerance(spark, sf001):
    lines, products = read_source(spark, sf001, "invoice_lines"), read_source(spark, sf001, "products")
    values = sorted(r.value for r in _launch_values(lines, products, (12,)).collect())
    n = len(values)
    for r in jobs.approx_launch_quantiles(spark, sf001).collect():
        assert r.value in values
        at_most = sum(1 for v in values if v <= r.value)
        below = sum(1 for v in values if v < r.value)
        assert at_most >= (r.p - 0.01) * n and below <= (r.p + 0.01) * n
