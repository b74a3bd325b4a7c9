"""Joins with cardinality guards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _unique(df: DataFrame, on: list[str]) -> DataFrame:
    """The same rows; computing them fails if two share all of ``on``. Null keys match nothing and may repeat."""
    copies = F.count(F.when(F.concat(*[F.col(k).cast("string") for k in on]).isNotNull(), 1)).over(Window.partitionBy(*on))
    message = F.concat(F.lit("key "), F.to_json(F.struct(*on)), F.lit(" occurs "), F.col("_copies").cast("string"), F.lit(" times"))
    # Part of a key column, so no optimization can drop the guard.
    key = F.when(F.col("_copies") > 1, F.raise_error(message)).otherwise(F.col(on[0]))
    return df.withColumn("_copies", copies).withColumn(on[0], key).drop("_copies")


def checked_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "left",
                 cardinality: str = "many_to_one", broadcast: bool = False) -> DataFrame:
    """Join whose right side (and for one-to-one the left) must be unique on ``on``.

    The guard is part of the plan: nothing runs early, and the query fails
    with the first repeated key it meets instead of doubling rows.
    """
    if cardinality == "one_to_one":
        left = _unique(left, on)
    right = _unique(right, on)
    return left.join(F.broadcast(right) if broadcast else right, on, how)
