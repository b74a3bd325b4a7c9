"""Summary statistics and histograms, as grouped aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.session import materialize


def describe(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per group."""
    q = F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (df.where(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.count(value).alias("count"), F.avg(F.col(value).cast("double")).alias("mean"),
                 F.stddev_samp(F.col(value).cast("double")).alias("stddev"),
                 F.min(value).alias("min"), q.alias("_q"), F.max(value).alias("max"))
            .select(*keys, "count", "mean", "stddev", "min",
                    F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "max"))


def box_summary(df: DataFrame, key: str, value: str, groups: list[str], reach: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and the number of values beyond them for each of ``groups``.

    Quartiles interpolate between order statistics. A whisker ends at the last
    value within ``reach`` x (q3 - q1) of its quartile, and never inside the
    box. Nulls are left out; a group without values has counts of 0 and no
    other figure. Values are first counted, so equal ones cost one row.
    """
    counts = materialize(df.where(F.col(value).isNotNull())
                         .groupBy(key, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
    quartiles = F.percentile("_v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_n"))
    box = (counts.groupBy(key).agg(quartiles.alias("_q"), F.sum("_n").alias("count"))
           .select(key, "count", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
           .withColumn("_lo", F.col("q1") - reach * (F.col("q3") - F.col("q1")))
           .withColumn("_hi", F.col("q3") + reach * (F.col("q3") - F.col("q1"))))
    v, n = F.col("_v"), F.col("_n")
    beyond = (counts.join(F.broadcast(box.select(key, "_lo", "_hi")), key).groupBy(key)
              .agg(F.min(F.when(v >= F.col("_lo"), v)).alias("_low"), F.max(F.when(v <= F.col("_hi"), v)).alias("_high"),
                   F.sum(F.when(v < F.col("_lo"), n)).alias("_below"), F.sum(F.when(v > F.col("_hi"), n)).alias("_above")))
    wanted = df.sparkSession.createDataFrame([(g,) for g in groups], f"{key} string")
    return wanted.join(box, key, "left").join(beyond, key, "left").select(
        key, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.least("_low", "q1").alias("lower_whisker"), "q1", "median", "q3", F.greatest("_high", "q3").alias("upper_whisker"),
        F.coalesce("_below", F.lit(0)).cast("bigint").alias("below"), F.coalesce("_above", F.lit(0)).cast("bigint").alias("above"))


def histogram(df: DataFrame, keys: list[str], value: str, lo: float, hi: float,
              bins: int) -> DataFrame:
    """Equal-width bin counts over [lo, hi]; the last bin is closed; empty bins appear with 0.

    Values outside the range are left out.
    """
    width = (hi - lo) / bins
    v = F.col(value).cast("double")
    b = F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = (df.where(v.isNotNull() & (v >= lo) & (v <= hi))
              .groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    every_bin = F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    if keys:
        skeleton = df.select(*keys).distinct().select(*keys, every_bin)
    else:
        skeleton = df.sparkSession.range(1).select(every_bin)
    return (skeleton.join(counts, [*keys, "bin"], "left")
            .select(*keys, "bin",
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).cast("double").alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).cast("double").alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("titles")))
