"""Small hand-built tables for unit tests (all rows are made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

from colophon.sources.tables import SCHEMAS

GRID_FIELDS = [f.name for f in SCHEMAS["stock_report"].fields]


def table(spark, name, rows):
    """A DataFrame with the raw table's schema; rows are dicts, missing columns are null."""
    fields = SCHEMAS[name].fields

    def value(f, r):
        v = r.get(f.name)
        if v is not None and isinstance(f.dataType, T.DecimalType):
            return Decimal(str(v))
        return v
    return spark.createDataFrame([tuple(value(f, r) for f in fields) for r in rows], SCHEMAS[name])


def grid_row(source_file, row_no, col_a, own_balance=None, third_balance=None, event_balance=None, **kw):
    row = {"source_file": source_file, "row_no": row_no, "col_a": col_a,
           "own_balance": own_balance, "third_balance": third_balance, "event_balance": event_balance}
    row.update(kw)
    return row
