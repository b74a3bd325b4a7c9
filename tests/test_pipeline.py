import os
import tempfile

import pytest
from pyspark.sql import functions as F

from colophon import jobs
from colophon.pipeline import DATASETS, publish, refresh_datasets
from colophon.plans.movements import DuplicatePrintRunError
from colophon.sources.store import TableStore
from tests.compare import close, diff, rows_of_spark


def _without_repeated_runs(spark, folder):
    """The data folder with each (isbn, run_date) of the print runs once; other tables are linked as they are."""
    out = tempfile.mkdtemp(prefix="colophon-test-")
    for name in os.listdir(folder):
        if name != "print_runs.parquet":
            os.symlink(os.path.join(folder, name), os.path.join(out, name))
    runs = spark.read.parquet(f"{folder}/print_runs.parquet").dropDuplicates(["isbn", "run_date"])
    runs.write.parquet(f"{out}/print_runs.parquet")
    return out


def test_publish_writes_every_output(spark, sf0001):
    out = tempfile.mkdtemp(prefix="colophon-test-")
    written = publish(spark, sf0001, out)
    assert len(written) >= 30
    store = TableStore(spark, out)
    for name in written:
        df = spark.read.option("header", True).csv(name) if "/reports/" in name else store.read(name)
        assert df.columns, name
    assert store.read("title_margin").count() > 0


def test_publish_refuses_print_runs_registered_twice(spark, sf0001):
    folder, out = _without_repeated_runs(spark, sf0001), tempfile.mkdtemp(prefix="colophon-test-")
    runs = spark.read.parquet(f"{folder}/print_runs.parquet")
    runs.limit(1).withColumn("quantity", F.lit(1).cast("bigint")).write.mode("append").parquet(f"{folder}/print_runs.parquet")
    with pytest.raises(DuplicatePrintRunError):
        publish(spark, folder, out)
    assert os.listdir(out) == []


def test_refreshed_datasets_equal_their_jobs_and_a_second_run_changes_nothing(spark, sf0001):
    out = tempfile.mkdtemp(prefix="colophon-test-")
    first = rows_of_spark(refresh_datasets(spark, sf0001, out))
    store = TableStore(spark, out)
    tables = {name: rows_of_spark(store.read(name)) for name in DATASETS}
    for name, rows in tables.items():
        want = rows_of_spark(getattr(jobs, name)(spark, sf0001))
        assert close(rows, want), (name, diff(rows, want))
    assert [r[0] for r in first] == sorted(DATASETS) and all(r[1] == len(tables[r[0]]) for r in first)
    ledger = store.read("daily_stock_ledger").agg(F.min("ledger_date"), F.max("ledger_date"), F.sum("units")).first()
    assert next(r for r in first if r[0] == "daily_stock_ledger")[2:] == (
        ledger[0].isoformat(), ledger[1].isoformat(), float(ledger[2]))
    assert close(rows_of_spark(refresh_datasets(spark, sf0001, out)), first)
    assert all(close(rows_of_spark(store.read(name)), rows) for name, rows in tables.items())
