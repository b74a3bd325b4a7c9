"""Row-level operators: de-duplication, unions and non-zero filters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows repeated in full count once (one hash shuffle on every column)."""
    return df.dropDuplicates()


def distinct_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for tables whose equal keys are promised to be copies."""
    return df.dropDuplicates(keys)


# Invoice lines equal in these columns are copies of one line.
INVOICE_LINE_KEY = ["branch", "series", "invoice_no", "item_no"]
# Column metadata of tables that hold each line once.
DISTINCT = "distinct_lines"


def mark_distinct_lines(lines: DataFrame) -> DataFrame:
    """State that each line is there once, as in the stored invoice table, so that no job compares them again."""
    return lines.withMetadata(INVOICE_LINE_KEY[-1], {DISTINCT: True})


def distinct_lines(lines: DataFrame, cols: list[str] | None = None, summed: str | None = None) -> DataFrame:
    """Invoice lines with repeated copies counted once.

    Copies are equal on the whole row, and lines equal on the line key are
    copies, so grouping on the key gives the same rows as a whole-row
    distinct while letting the scan read only the columns a job uses.

    Without ``cols`` every column is kept, one row per line key; Spark plans
    that as a sort aggregate because it picks a first value of string
    columns. With ``cols`` only the line key and those columns are kept and
    the projected rows are de-duplicated whole: the same rows, planned as a
    hash aggregate whose map-side partial step also absorbs a hot line
    copied many times.

    ``summed`` names the one of ``cols`` that is only summed up. Lines with 0 there
    add nothing, however many they are, so they lose their key and those equal
    in ``cols`` may become one before the shuffle.

    Lines marked by :func:`mark_distinct_lines` are taken as they are.
    """
    marked = lines.schema[INVOICE_LINE_KEY[-1]].metadata.get(DISTINCT, False)
    if cols is None:
        return lines if marked else lines.dropDuplicates(INVOICE_LINE_KEY)
    used = lines.select(*INVOICE_LINE_KEY, *[c for c in cols if c not in INVOICE_LINE_KEY])
    if marked:
        return used
    if summed is not None:
        counts = F.coalesce(F.col(summed) != 0, F.lit(True))
        used = used.withColumns({c: F.when(counts, F.col(c)) for c in INVOICE_LINE_KEY if c not in cols})
    return used.distinct()


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Append tables by column name; columns missing from a frame become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def filter_any_nonzero(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows where at least one of the measures is non-zero."""
    cond = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) != 0, F.lit(False)) for c in cols])
    return df.where(cond)
