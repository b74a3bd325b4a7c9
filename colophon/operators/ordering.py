"""Positions of rows in a cluster-wide order, without one task per group.

A window ``PARTITION BY k ORDER BY o`` puts every row of one key into one
task, so a key holding a third of the data becomes a third of the job on a
single core. A global sort instead range-partitions on the whole order key
(Spark samples the key to pick bounds), which splits a hot key over as many
tasks as its size needs. Each row then gets its position within its sorted
partition, and a per-partition row count (one row per partition, so its
size is bounded by the partition count, not the data) turns those into
positions in the global order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.session import materialize

# monotonically_increasing_id keeps the partition index above bit 33 and the
# row's place within the partition in the low 33 bits.
_ROW_BITS = 33


def sorted_positions(df: DataFrame, order: list[str | Column]) -> DataFrame:
    """Sort ``df`` by ``order`` and tag rows with ``_part`` and ``_pos`` (0-based within the partition)."""
    ids = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    return (ids.withColumn("_part", F.shiftright("_id", _ROW_BITS))
            .withColumn("_pos", F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1))
            .drop("_id"))


def partition_offsets(pieces: DataFrame) -> DataFrame:
    """Per sorted partition, the number of rows in all earlier partitions (``_part``, ``_offset``).

    ``pieces`` holds row counts ``_n`` per group and ``_part``. The result has
    one row per partition: a bounded table, safe to broadcast.
    """
    counts = pieces.groupBy("_part").agg(F.sum("_n").alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))


def row_numbers(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 1 in ``order`` (which must be unique within a group).

    The same numbers as a window over ``keys``, but a group of any size is
    spread over the tasks of a sort. Rows are counted within their sorted
    partition; only the group a partition starts with can continue an earlier
    one, so the rows to add form a table with at most one row per partition.
    Null key values form groups like any other value.
    """
    pos = materialize(sorted_positions(df, [*keys, *order]))
    pieces = pos.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (pieces.withColumn("_before", F.sum("_n").over(earlier)).where(F.col("_before").isNotNull())
               .select("_part", F.struct(*keys).alias("_group"), "_before"))
    local = F.row_number().over(Window.partitionBy("_part", *keys).orderBy("_pos"))
    same = F.struct(*keys).eqNullSafe(F.col("_group"))
    return (pos.withColumn("_local", local).join(F.broadcast(carried), "_part", "left")
            .withColumn(name, (F.col("_local") + F.when(same, F.col("_before")).otherwise(F.lit(0))).cast("int"))
            .drop("_part", "_pos", "_local", "_group", "_before"))


def running_sum_totals(df: DataFrame, keys: list[str], order: list[str], value: str) -> DataFrame:
    """Per group of ``keys``: rows with a running sum (``n``) and the sum of those running sums.

    The running sum follows ``order`` within each group, one row at a time
    (a ROWS frame). For a group with values d_j at global positions g_j,
    first position g0 and total D, the sum of running sums is
    ``(n + g0) * D - sum(d_j * g_j)``, so only aggregates are needed: each
    sorted partition combines its own part of a group, and the parts are
    merged per group after adding the partition's offset. Sums of
    value * position are carried as decimal(38, 0) so they cannot overflow.
    As in SQL, nulls are skipped by the sum, and rows before the group's
    first non-null value have a null running sum and are not counted.

    The per-partition pieces (at most one row per group and partition) are
    stored once, so the partition counts and the pieces come from the same
    sort even if an executor is lost and a stage re-runs.
    """
    exact = "decimal(38,0)"
    pos = sorted_positions(df.select(*keys, *order, value), [*keys, *order])
    pieces = pos.groupBy(*keys, "_part").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(value).cast(exact).alias("_d"),
        F.sum(F.col(value).cast(exact) * F.col("_pos").cast(exact)).alias("_s"),
        F.min("_pos").alias("_p0"),
        F.min(F.when(F.col(value).isNotNull(), F.col("_pos"))).alias("_pf"))
    pieces = materialize(pieces)
    merged = pieces.join(partition_offsets(pieces), "_part").groupBy(*keys).agg(
        F.sum("_n").alias("_n"),
        F.sum("_d").alias("_d"),
        F.sum(F.col("_s") + F.col("_offset").cast(exact) * F.col("_d")).alias("_s"),
        F.min(F.col("_p0") + F.col("_offset")).alias("_g0"),
        F.min(F.col("_pf") + F.col("_offset")).alias("_gf"))
    total = (F.col("_n") + F.col("_g0")).cast(exact) * F.coalesce(F.col("_d"), F.lit(0)) - F.coalesce(
        F.col("_s"), F.lit(0))
    counted = F.coalesce(F.col("_n") - (F.col("_gf") - F.col("_g0")), F.lit(0))
    return merged.select(*keys, counted.alias("n"), total.cast(exact).alias("running_total"))
