"""Forward fill of marker values down an ordered file, without one task per file.

A report names a product on a header line and lists its movements below.
Filling the name down with a window over the whole file would put a whole
file (possibly a third of all rows) into one task. Instead rows are cut into
blocks of ``block_size`` consecutive positions: the fill runs within each
block, and the value carried into a block comes from a small per-block table
(one row per block) filled across blocks. Task size is bounded by the block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 16
# Number of a row's block within its group.
FILL_BLOCK = "_fill_block"


def fill_down(df: DataFrame, group_col: str, order_col: str, marker_col: str, out_col: str,
              block_size: int = DEFAULT_BLOCK_SIZE, keep_block: bool = False) -> DataFrame:
    """Add ``out_col``: the latest non-null ``marker_col`` at or before each row of its group.

    With ``keep_block`` the rows keep their :data:`FILL_BLOCK`. A block's rows lie in one
    partition, so grouping by ``group_col``, block and anything else needs no shuffle.
    """
    blk = FILL_BLOCK
    with_blk = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block_size)))
    inside = (Window.partitionBy(group_col, blk).orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = with_blk.withColumn("_fill_local", F.last(marker_col, ignorenulls=True).over(inside))

    ends = with_blk.groupBy(group_col, blk).agg(
        F.max_by(F.col(marker_col),
                 F.when(F.col(marker_col).isNotNull(), F.col(order_col))).alias("_fill_end"))
    before = (Window.partitionBy(group_col).orderBy(blk)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = ends.select(group_col, blk,
                        F.last("_fill_end", ignorenulls=True).over(before).alias("_fill_carry"))

    return (local.join(carry, [group_col, blk], "left")
            .withColumn(out_col, F.coalesce("_fill_local", "_fill_carry"))
            .drop("_fill_local", "_fill_carry", *([] if keep_block else [blk])))
