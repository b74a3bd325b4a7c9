"""Identities that must hold on the real tables whatever the data."""

import os

from pyspark.sql import functions as F

from colophon import jobs
from colophon.sources.tables import read_source


def test_stock_panel_rolls_forward(spark, sf001):
    panel = jobs.product_stock_panel(spark, sf001)
    bad = panel.where(F.col("closing") != F.col("opening") + F.col("produced") - F.col("units") + F.col("shrinkage"))
    assert panel.count() > 0 and bad.count() == 0


def test_launch_plus_backlist_is_the_same_at_every_horizon(spark, sf001):
    rev = jobs.launch_backlist_revenue(spark, sf001)
    assert rev.where(F.col("launch_6") + F.col("backlist_6") != F.col("launch_12") + F.col("backlist_12")).count() == 0


def test_import_neither_loses_nor_doubles_lines(spark, sf001):
    lines = read_source(spark, sf001, "invoice_lines")
    table = jobs.import_invoice_lines(spark, sf001)
    assert table.count() == lines.distinct().count()
    assert table.where(F.col("operation").isNotNull()).count() > 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = sorted(map(tuple, jobs.title_margin(spark, sf001).collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    many = sorted(map(tuple, jobs.title_margin(spark, sf001).collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert one == many


def test_margin_month_totals_agree_with_the_matrix_total(spark, sf001):
    m = jobs.title_month_matrix(spark, sf001)
    total = m.where("title = 'Total' and month is null").first().net
    rows = m.where("title <> 'Total' and month is not null").agg(F.sum("net")).first()[0]
    assert total == rows
