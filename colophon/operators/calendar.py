"""Calendar skeletons and gap filling of monthly series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_series(first: Column, last: Column, name: str = "month") -> Column:
    """Generator of month starts from ``first`` to ``last`` inclusive (use in ``select``)."""
    return F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias(name)


def gap_fill(df: DataFrame, month_col: str, measures: list[str]) -> DataFrame:
    """Every month from the first to the last of ``df``; missing months get 0 measures.

    ``df`` has one row per month. The bounds are a one-row aggregate used as a
    scalar subquery, so the skeleton is generated without a join to the data.
    """
    bounds = df.agg(F.min(month_col).alias("lo"), F.max(month_col).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    skeleton = df.sparkSession.range(1).select(month_series(lo, hi, month_col))
    out = skeleton.join(df, month_col, "left")
    fills = {m: F.coalesce(F.col(m), F.lit(0).cast(df.schema[m].dataType)).alias(m) for m in measures}
    return out.select(*[fills.get(c, F.col(c)) for c in out.columns])
