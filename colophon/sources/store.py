"""A store of tables whose readers always see whole refreshes.

Every refresh writes its tables to a folder of its own. A small manifest says
which folder holds each table, or each month of a table, and appending one
manifest file makes all of a refresh visible in one step. So a refresh that
stops halfway leaves the stored tables as they were, running it again cannot
double a row, and a month that the refresh leaves alone is never rewritten.

Layout below the root: ``manifest/`` with one file per version, and
``data/<refresh>/<table>/``. Folders of earlier versions stay, so an earlier
version can still be read; whoever runs the store decides when to clear them.
One refresh at a time may write to a store: one that finds a newer version
than it started from fails instead of undoing it.
"""

from __future__ import annotations

import json
import uuid
from datetime import date
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = "version bigint, refresh string, table string, month string, folder string, columns string"
# Month column of the written files; it exists only in folder names.
MONTH_FOLDER = "_stored_month"
# Rows without a date have a part of their own, which belongs to every refreshed date range.
UNDATED = "undated"


class ConcurrentRefreshError(RuntimeError):
    """Another refresh became visible while this one was writing."""


class Entry(NamedTuple):
    """Where one table, or one month of it, is stored (month None: the whole table)."""

    table: str
    month: str | None
    folder: str
    columns: str


def _month_name(day: Column) -> Column:
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit(UNDATED))


class TableStore:
    """Tables below one root folder that driver and executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def manifest(self, version: int | None = None) -> tuple[int, list[Entry]]:
        """The number and entries of a version, by default of the latest; (0, []) for an empty store.

        One row per table and month: metadata that does not grow with the rows.
        """
        try:
            rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/manifest")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, []
        if version is not None:
            rows = rows.where(F.col("version") == version)
        latest = rows.agg(F.max(F.struct("version", "refresh")).alias("v")).first()["v"]
        if latest is None:
            return 0, []
        entries = rows.where((F.col("version") == latest["version"]) & (F.col("refresh") == latest["refresh"]))
        return latest["version"], [Entry(r["table"], r["month"], r["folder"], r["columns"]) for r in entries.collect()]

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """A stored table as of a version, by default the latest."""
        return self._load(table, self.manifest(version)[1])

    def _load(self, table: str, entries: list[Entry]) -> DataFrame:
        mine = [e for e in entries if e.table == table]
        if not mine:
            raise KeyError(f"{self.root} holds no table {table}")
        schema = T.StructType.fromJson(json.loads(mine[0].columns))
        folders = [f"{self.root}/{e.folder}" for e in mine if e.folder]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def refresh(self) -> Refresh:
        """Start a refresh; nothing it writes is visible before its ``publish``."""
        return Refresh(self)


class Refresh:
    """Tables written together and made visible together."""

    def __init__(self, store: TableStore):
        self.store = store
        self.id = uuid.uuid4().hex
        self.version, self.entries = store.manifest()

    def read(self, table: str) -> DataFrame:
        """A table as this refresh leaves it, so that later tables can build on earlier ones."""
        return self.store._load(table, self.entries)

    def _write(self, df: DataFrame, table: str, figures: dict[str, Column], by_month: bool) -> dict:
        folder = f"data/{self.id}/{table}"
        seen = Observation()
        # Observed right below the write, where each written row counts once even if tasks are repeated.
        df = df.observe(seen, F.count(F.lit(1)).alias("row_count"), *[c.alias(n) for n, c in figures.items()])
        writer = df.write.partitionBy(MONTH_FOLDER) if by_month else df.write
        writer.parquet(f"{self.store.root}/{folder}")
        return {**seen.get, "folder": folder}

    def replace(self, table: str, df: DataFrame, **figures: Column) -> dict:
        """Store ``df`` in place of ``table``.

        Returns ``row_count`` and the given aggregates of the stored rows,
        taken in the same pass that writes them.
        """
        result = self._write(df, table, figures, by_month=False)
        new = Entry(table, None, result.pop("folder"), df.schema.json())
        self.entries = [e for e in self.entries if e.table != table] + [new]
        return result

    def replace_since(self, table: str, fresh: DataFrame, date_col: str, cutoff: date | None = None) -> None:
        """Replace the stored rows dated on or after ``cutoff`` by those of a fresh extract.

        Stored rows dated before the cutoff stay; fresh ones before it are
        ignored. Months before the cutoff's keep their folders, so the cost
        follows the refreshed range and not the table. Months that the extract
        no longer has disappear. Rows without a date always come from the
        extract. Without a cutoff, or while the table is new, the whole
        extract is stored.
        """
        old = [e for e in self.entries if e.table == table]
        rows, stay = fresh, []
        if cutoff is not None and old:
            if any(e.month is None for e in old):
                raise ValueError(f"{table} is not stored by month")
            cut_month = cutoff.strftime("%Y-%m")
            stay = [e for e in old if e.month < cut_month]
            split = [e for e in old if e.month == cut_month]
            day = F.col(date_col)
            rows = fresh.where(day.isNull() | (day >= F.lit(cutoff)))
            if split:
                rows = self.store._load(table, split).where(day < F.lit(cutoff)).unionByName(rows)
        # Rebalancing splits a large month over several tasks and merges small ones.
        dealt = rows.withColumn(MONTH_FOLDER, _month_name(F.col(date_col))).hint("rebalance", MONTH_FOLDER)
        result = self._write(dealt, table, {"months": F.collect_set(MONTH_FOLDER)}, by_month=True)
        columns = fresh.schema.json()
        new = [Entry(table, m, f"{result['folder']}/{MONTH_FOLDER}={m}", columns) for m in sorted(result["months"])]
        if not stay and not new:
            new = [Entry(table, UNDATED, "", columns)]
        self.entries = [e for e in self.entries if e.table != table] + [e for e in stay if e.folder] + new

    def publish(self) -> int:
        """Make everything written so far visible, as one new version; returns its number."""
        if self.store.manifest()[0] != self.version:
            raise ConcurrentRefreshError(f"another refresh of {self.store.root} was published meanwhile")
        rows = [(self.version + 1, self.id, *e) for e in self.entries]
        frame = self.store.spark.createDataFrame(rows, MANIFEST_SCHEMA)
        # One task writes one file, so the new version appears whole or not at all.
        frame.coalesce(1).write.mode("append").parquet(f"{self.store.root}/manifest")
        self.version += 1
        return self.version
