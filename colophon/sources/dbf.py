"""Read DBF tables, the ERP's native files, in parallel.

A DBF file is a header that describes its fields, then records of one fixed
length, so any range of records can be read on its own. Files are cut into
such ranges; a task reads its range in small batches and decodes only the
columns of the wanted schema, and with a date limit only the records it keeps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from colophon.sources.store import Refresh
from colophon.sources.tables import SCHEMAS

FORMAT = "dbf"
NAME_LENGTH = 10  # characters of a field name that the format keeps
TASK_BYTES = 64 << 20
BATCH_BYTES = 4 << 20  # held in memory at once, several times over while it is decoded
DELETED = ord("*")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    uri = re.sub(r"^file:/+", "file:///", path)
    return fs.FileSystem.from_uri(uri) if re.match(r"[A-Za-z][\w+.-]+:/", uri) else (fs.LocalFileSystem(), path)


@dataclass
class Field:
    name: str
    kind: str
    start: int
    length: int
    places: int


@dataclass
class Range(InputPartition):
    """Consecutive records of one file."""

    path: str
    offset: int
    records: int
    width: int
    fields: list[Field]


def _header(path: str) -> Range:
    """All records of a file, from its header."""
    system, inner = _open(path)
    with system.open_input_file(inner) as file:
        start = file.read(32)
        records, size, width = (int.from_bytes(start[a:b], "little") for a, b in ((4, 8), (8, 10), (10, 12)))
        described = file.read(size - 32)
    fields, at = [], 1  # a record's first byte marks it as deleted
    for i in range(0, len(described) - 31, 32):
        entry = described[i:i + 32]
        if entry[0] == 0x0D:
            break
        kind = chr(entry[11])
        # Texts may be longer than one byte can tell; they have no decimal places.
        length, places = (entry[16] + 256 * entry[17], 0) if kind == "C" else (entry[16], entry[17])
        fields.append(Field(entry[:11].split(b"\0")[0].decode("ascii").lower(), kind, at, length, places))
        at += length
    return Range(path, size, records, width, fields)


def _spark_type(field: Field) -> T.DataType:
    if field.kind in "NF":
        return T.DecimalType(min(field.length, 38), field.places) if field.places or field.length > 18 else T.LongType()
    return {"D": T.DateType(), "L": T.BooleanType()}.get(field.kind, T.StringType())


def _decode(cells: np.ndarray, kind: T.DataType, encoding: str) -> pa.Array:
    """One column: trailing spaces are padding; blank numbers and dates are null, blank texts empty."""
    raw = pa.FixedSizeBinaryArray.from_buffers(pa.binary(cells.shape[1]), len(cells), [None, pa.py_buffer(cells.tobytes())])
    if isinstance(kind, T.StringType) and encoding.lower() not in ("utf-8", "ascii"):
        return pa.array([v.rstrip(b" ").decode(encoding) for v in raw.to_pylist()], pa.string())
    text = pc.utf8_rtrim(raw.cast(pa.binary()).cast(pa.string()), " ")
    if isinstance(kind, T.StringType):
        return text
    text = pc.utf8_trim(text, " \0")
    text = pc.if_else(pc.equal(text, ""), pa.scalar(None, pa.string()), text)
    if isinstance(kind, T.DateType):
        return pc.strptime(text, format="%Y%m%d", unit="s").cast(pa.date32())
    if isinstance(kind, T.BooleanType):
        return pc.is_in(text, pa.array(["T", "t", "Y", "y"]))
    if isinstance(kind, T.DecimalType):
        return text.cast(pa.decimal128(kind.precision, kind.scale))
    return text.cast({T.IntegerType: pa.int32(), T.LongType: pa.int64()}.get(type(kind), pa.float64()))


class DbfReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict[str, str]):
        self.schema, self.encoding = schema, options.get("encoding", "utf-8")
        self.paths = options["path"].split(",")
        self.date_column, self.since = options.get("datecolumn"), options.get("since")
        self.task_bytes = int(options.get("taskbytes", TASK_BYTES))

    def partitions(self) -> list[Range]:
        ranges = []
        for path in self.paths:
            whole = _header(path)
            step = max(1, self.task_bytes // whole.width)
            ranges += [Range(path, whole.offset + first * whole.width, min(step, whole.records - first), whole.width, whole.fields)
                       for first in range(0, whole.records, step)]
        return ranges or [Range(self.paths[0], 0, 0, 1, [])]

    def read(self, partition: Range) -> Iterator[pa.RecordBatch]:
        if not partition.records:
            return
        system, inner = _open(partition.path)
        step = max(1, BATCH_BYTES // partition.width)
        with system.open_input_file(inner) as file:
            for first in range(0, partition.records, step):
                records = min(step, partition.records - first)
                data = file.read_at(records * partition.width, partition.offset + first * partition.width)
                yield self._batch(partition, np.frombuffer(data, "u1").reshape(records, partition.width))

    def _batch(self, partition: Range, rows: np.ndarray) -> pa.RecordBatch:
        fields = {f.name: f for f in partition.fields}
        rows = rows[rows[:, 0] != DELETED]

        def column(name: str, kind: T.DataType) -> pa.Array:
            field = fields.get(name[:NAME_LENGTH].lower())
            if field is None:
                raise ValueError(f"{partition.path} has no field {name}")
            return _decode(np.ascontiguousarray(rows[:, field.start:field.start + field.length]), kind, self.encoding)

        if self.since:
            recent = pc.greater_equal(column(self.date_column, T.DateType()), pa.scalar(date.fromisoformat(self.since)))
            rows = rows[pc.fill_null(recent, False).to_numpy(zero_copy_only=False)]
        return pa.RecordBatch.from_arrays([column(f.name, f.dataType) for f in self.schema.fields], [f.name for f in self.schema.fields])


class DbfSource(DataSource):
    """``format("dbf")``: options ``path`` (files, parted by commas), ``encoding``, ``dateColumn``, ``since`` and ``taskBytes``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> T.StructType:
        fields = _header(self.options["path"].split(",")[0]).fields
        return T.StructType([T.StructField(f.name, _spark_type(f)) for f in fields])

    def reader(self, schema: T.StructType) -> DbfReader:
        return DbfReader(schema, dict(self.options))


def dbf_files(folder: str) -> list[str]:
    """The DBF files in a folder, in the order of their names."""
    system, inner = _open(folder)
    found = system.get_file_info(fs.FileSelector(inner))
    return [f"{folder.rstrip('/')}/{f.base_name}" for f in sorted(found, key=lambda f: f.base_name) if f.base_name.lower().endswith(".dbf")]


def read_dbf(spark: SparkSession, files: list[str], schema: T.StructType | None = None, date_column: str | None = None,
             since: date | None = None, encoding: str = "utf-8", task_bytes: int = TASK_BYTES) -> DataFrame:
    """Records of DBF files as typed rows; without a schema every field of the first file is read.

    Columns are matched by the ten characters that field names keep. With
    ``since``, only records dated on or after it are read. Deleted records are left out.
    """
    spark.dataSource.register(DbfSource)
    reader = spark.read.format(FORMAT).option("path", ",".join(files)).option("encoding", encoding).option("taskBytes", task_bytes)
    if schema is not None:
        reader = reader.schema(schema)
    if since is not None:
        reader = reader.option("dateColumn", date_column).option("since", since.isoformat())
    return reader.load()


def import_registers(run: Refresh, header_files: list[str], customer_files: list[str],
                     since: date = date(2000, 1, 1), encoding: str = "utf-8") -> None:
    """Store the ERP's document headers from a date on and its whole customer register.

    Headers stored earlier and dated before ``since`` stay; later ones are replaced.
    """
    spark = run.store.spark
    run.replace_since("invoice_headers", read_dbf(spark, header_files, SCHEMAS["invoice_headers"], "issue_date", since, encoding), "issue_date", since)
    run.replace("customers", read_dbf(spark, customer_files, SCHEMAS["customers"], encoding=encoding))
