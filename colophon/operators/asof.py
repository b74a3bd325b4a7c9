"""As-of join: for each row, the latest value of its key on or before its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.operators.ordering import sorted_positions
from colophon.session import materialize


def asof_join(probes: DataFrame, values: DataFrame, on: list[str], at: str, columns: list[str]) -> DataFrame:
    """``probes`` with ``columns`` of the latest row of ``values`` with the same ``on`` and no later ``at`` (else null).

    Both sides are sorted together once and values carried forward, so any
    number of probes may ask for one key, and a key of any size is spread over
    the tasks of the sort. Only the key a sorted partition starts with can
    need a value from an earlier one; these values form a table with at most
    one row per partition. Null keys and times match nothing. ``values`` has
    at most one row per key and time.
    """
    known = F.lit(True)
    for c in [*on, at]:
        known = known & F.col(c).isNotNull()
    side = values.where(known).select(*on, at, F.struct(*columns).alias("_value"), F.lit(None).cast(probes.schema).alias("_probe"))
    asked = probes.select(*on, at, F.lit(None).cast(side.schema["_value"].dataType).alias("_value"), F.struct(*probes.columns).alias("_probe"))
    # At equal times the value comes first.
    order = [*on, at, F.col("_probe").isNotNull()]
    rows = materialize(sorted_positions(side.unionByName(asked), order))

    pieces = rows.groupBy(*on, "_part").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_pos"))).alias("_last"))
    earlier = Window.partitionBy(*on).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (pieces.withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier)).where(F.col("_carried").isNotNull())
               .select("_part", F.struct(*on).alias("_key"), "_carried"))
    upto = Window.partitionBy("_part", *on).orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumn("_local", F.last("_value", ignorenulls=True).over(upto)).where(F.col("_probe").isNotNull())
    same = F.struct(*on).eqNullSafe(F.col("_key"))
    value = F.when(F.col(at).isNotNull(), F.coalesce("_local", F.when(same, F.col("_carried"))))
    return (local.join(F.broadcast(carried), "_part", "left").select("_probe", value.alias("_value"))
            .select("_probe.*", *[F.col(f"_value.{c}").alias(c) for c in columns]))
