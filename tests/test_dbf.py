"""DBF records as typed rows, from a small file that the test writes byte by byte."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from colophon.sources import dbf
from colophon.sources.dbf import dbf_files, read_dbf

FIELDS = [("NAME", "C", 6, 0), ("COPIES", "N", 5, 0), ("PRICE", "N", 7, 2), ("SOLD_ON", "D", 8, 0), ("OPEN", "L", 1, 0)]
# The second record is marked as deleted.
RECORDS = [(b" ", b"Livro", b"12", b"1.50", b"20240131", b"T"), (b"*", b"gone", b"1", b"1.00", b"20240101", b"F"),
           (b" ", b" \xe9 x", b"", b"-3.25", b"", b"?"), (b" ", b"", b"-7", b"", b"20230105", b"F")]


@pytest.fixture
def folder():
    out = tempfile.mkdtemp(prefix="colophon-test-")
    width = 1 + sum(f[2] for f in FIELDS)
    fields = b"".join(n.encode().ljust(11, b"\0") + k.encode() + bytes(4) + bytes([w, p]) + bytes(14) for n, k, w, p in FIELDS) + b"\r"
    records = [r[0] + b"".join(v.rjust(w) if k == "N" else v.ljust(w) for v, (_, k, w, _) in zip(r[1:], FIELDS)) for r in RECORDS]
    start = b"\x03\x18\x01\x01" + len(records).to_bytes(4, "little") + (32 + len(fields)).to_bytes(2, "little") + width.to_bytes(2, "little")
    for name in ("a.DBF", "b.dbf", "notes.txt"):
        with open(f"{out}/{name}", "wb") as f:
            f.write(start + bytes(20) + fields + b"".join(records) + b"\x1a")
    return out


def test_fields_get_their_types(spark, folder):
    df = read_dbf(spark, dbf_files(folder)[:1], encoding="cp1252")
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("name", "string"), ("copies", "bigint"), ("price", "decimal(7,2)"), ("sold_on", "date"), ("open", "boolean")]
    rows = sorted(map(tuple, df.collect()), key=str)
    assert rows == sorted([("Livro", 12, Decimal("1.50"), dt.date(2024, 1, 31), True), (" é x", None, Decimal("-3.25"), None, False),
                                            ("", -7, None, dt.date(2023, 1, 5), False)], key=str)


def test_only_wanted_columns_and_dates_are_read(spark, folder):
    schema = T.StructType([T.StructField("copies", T.IntegerType())])
    # A task per record; both files count.
    recent = read_dbf(spark, dbf_files(folder), schema, "sold_on", dt.date(2024, 1, 1), task_bytes=1)
    assert [r.copies for r in recent.collect()] == [12, 12]
    with pytest.raises(Exception, match="no field missing"):
        read_dbf(spark, dbf_files(folder), T.StructType([T.StructField("missing", T.StringType())])).collect()


def test_a_range_is_decoded_in_small_batches(folder, monkeypatch):
    schema = T.StructType([T.StructField("copies", T.IntegerType())])
    reader = dbf.DbfReader(schema, {"path": dbf_files(folder)[0]})
    monkeypatch.setattr(dbf, "BATCH_BYTES", 60)  # two records
    (whole,) = reader.partitions()
    assert [b.column(0).to_pylist() for b in reader.read(whole)] == [[12], [None, -7]]
