"""Consigned stock per customer group, month and title, valued at the month's unit cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.functions import month_start, strip, upper_key
from colophon.operators.asof import asof_join
from colophon.operators.rows import filter_any_nonzero
from colophon.plans.stock import product_name_map

CONSIGNMENT_COLUMNS = ["third_in", "third_out", "event_in", "event_out"]


def customer_groups_by_name(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Trimmed customer name -> tax id (smallest among its headers) -> registered group."""
    tax = (headers.groupBy(strip("customer_name").alias("customer_name"))
           .agg(F.min(strip("tax_id")).alias("tax_id")))
    groups = (customers.where(F.col("customer_group").isNotNull())
              .groupBy(strip("tax_id").alias("tax_id")).agg(F.min("customer_group").alias("_group")))
    return tax.join(groups, "tax_id", "left")


def consignment_balances(spliced: DataFrame, headers: DataFrame, customers: DataFrame,
                         products: DataFrame, valuation: DataFrame) -> DataFrame:
    """Running consigned balance per (group, title) over months with movement, valued at the
    ISBN's unit cost of that month (null when the month has no valuation row).

    Movement lines are summed per product, customer and month before any
    window, so the running sum sees one row per group, title and month.
    """
    moves = filter_any_nonzero(spliced, CONSIGNMENT_COLUMNS)
    net = F.col("third_in") - F.col("third_out") + F.col("event_in") - F.col("event_out")
    monthly = (moves.groupBy("product", strip("customer_name").alias("customer_name"),
                             month_start("movement_date").alias("month"))
               .agg(F.sum(net).alias("net")))
    names = product_name_map(products).select("name_key", "isbn", "title")
    titled = monthly.withColumn("name_key", upper_key("product")).join(names, "name_key")
    grouped = (titled.join(customer_groups_by_name(headers, customers), "customer_name", "left")
               .withColumn("customer_group", F.coalesce("_group", "customer_name")))
    # Dealt out once for both the monthly sums and the running balance.
    per = (grouped.repartition("customer_group", "title").groupBy("customer_group", "title", "month")
           .agg(F.sum("net").alias("net"), F.min("isbn").alias("isbn")))
    run = Window.partitionBy("customer_group", "title").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    balances = per.withColumn("balance", F.sum("net").over(run).cast("bigint"))
    cost = valuation.select("isbn", month_start("month_end").alias("month"), "unit_cost")
    valued = balances.join(cost, ["isbn", "month"], "left")
    return valued.select("customer_group", "month", "title", "balance",
                         (F.col("balance") * F.col("unit_cost")).alias("value"))


def unresolved_consignment_names(spliced: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer names with no tax id in the headers, and product names with no product."""
    moves = filter_any_nonzero(spliced, CONSIGNMENT_COLUMNS)
    names = moves.select(strip("customer_name").alias("name")).distinct()
    known = headers.select(strip("customer_name").alias("name"))
    no_tax = names.join(known, "name", "left_anti").select(F.lit("customer").alias("kind"), "name")
    prods = moves.select(F.col("product").alias("name")).distinct().withColumn("name_key", upper_key("name"))
    no_product = (prods.join(product_name_map(products), "name_key", "left_anti")
                  .select(F.lit("product").alias("kind"), "name"))
    return no_tax.unionByName(no_product)


NATURES = {"sent": "consignment_sent", "returned": "consignment_returned", "sold": "consignment_sold"}


def consignment_statements(signed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Monthly statement per consignee and book: copies held, sent, returned and sold, at the unit cost of each day.

    ``signed`` are the ERP lines of :func:`colophon.plans.movements.signed_lines`,
    ``ledger`` the intervals of :func:`colophon.plans.stock.build_ledger`. Lines
    are summed per consignee, book and day before their cost is looked up.
    """
    quantities = [F.sum(F.when(F.col("nature") == n, F.col("quantity")).otherwise(F.lit(0))).alias(c) for c, n in NATURES.items()]
    daily = (signed.where(F.col("consigned") != 0)
             .groupBy(F.col("_tax").alias("tax_id"), strip("isbn").alias("isbn"), F.col("issue_date").alias("ledger_date")).agg(*quantities))
    costs = ledger.where(F.col("unit_cost").isNotNull()).select("isbn", "ledger_date", "unit_cost")
    valued = asof_join(daily, costs, ["isbn"], "ledger_date", ["unit_cost"])
    cost = F.coalesce("unit_cost", F.lit(0.0))
    monthly = valued.groupBy("tax_id", "isbn", month_start("ledger_date").alias("month")).agg(
        *[F.sum(c).alias(c) for c in NATURES], *[F.sum(F.col(c) * cost).alias(f"{c}_value") for c in NATURES])
    run = Window.partitionBy("tax_id", "isbn").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = F.col("sent") - F.col("returned") - F.col("sold")
    return monthly.withColumn("closing", F.sum(net).over(run)).select(
        "tax_id", "isbn", "month", (F.col("closing") - net).alias("opening"), *NATURES, "closing", *[f"{c}_value" for c in NATURES])
