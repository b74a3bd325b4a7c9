"""The table store: refreshed date ranges, reruns, stops before the switch and empty tables."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from colophon.sources.store import ConcurrentRefreshError, TableStore

COLUMNS = "doc_no bigint, issue_date date, status int"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _docs(spark, *rows):
    return spark.createDataFrame([(n, day and dt.date.fromisoformat(day), s) for n, day, s in rows], COLUMNS)


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="colophon-test-"))


def _refresh(store, fresh, cutoff=None):
    run = store.refresh()
    run.replace_since("headers", fresh, "issue_date", cutoff and dt.date.fromisoformat(cutoff))
    return run.publish()


def test_refresh_replaces_only_the_range_and_drops_vanished_months(spark, store):
    _refresh(store, _docs(spark, (1, "2023-12-31", 0), (2, "2024-01-10", 0), (3, "2024-01-15", 0),
                          (4, "2024-02-01", 0), (5, "2024-03-09", 0), (6, None, 0)))
    before = {e.month: e.folder for e in store.manifest()[1]}
    # February has no document in the fresh extract; one row lies before the cutoff and is ignored.
    fresh = _docs(spark, (9, "2024-01-14", 1), (3, "2024-01-15", 1), (5, "2024-03-09", 1), (7, "2024-03-10", 1), (8, None, 1))
    want = sorted([(1, dt.date(2023, 12, 31), 0), (2, dt.date(2024, 1, 10), 0), (3, dt.date(2024, 1, 15), 1),
                   (5, dt.date(2024, 3, 9), 1), (7, dt.date(2024, 3, 10), 1), (8, None, 1)], key=str)
    for version in (2, 3):  # the second run changes nothing
        assert _refresh(store, fresh, "2024-01-15") == version
        assert _rows(store.read("headers")) == want
    after = {e.month: e.folder for e in store.manifest()[1]}
    assert after["2023-12"] == before["2023-12"] and "2024-02" not in after
    assert store.read("headers", version=1).count() == 6


def test_nothing_is_visible_before_the_switch(spark, store):
    _refresh(store, _docs(spark, (1, "2024-01-10", 0)))
    stopped = store.refresh()
    stopped.replace_since("headers", _docs(spark, (1, "2024-01-10", 1)), "issue_date", dt.date(2024, 1, 1))
    stopped.replace("other", _docs(spark, (5, None, 5)))
    assert _rows(store.read("headers")) == [(1, dt.date(2024, 1, 10), 0)]
    with pytest.raises(KeyError):
        store.read("other")
    _refresh(store, _docs(spark, (1, "2024-01-10", 2)), "2024-01-01")
    assert _rows(store.read("headers")) == [(1, dt.date(2024, 1, 10), 2)]
    with pytest.raises(ConcurrentRefreshError):
        stopped.publish()


def test_figures_describe_the_stored_rows(spark, store):
    run = store.refresh()
    figures = run.replace("docs", _docs(spark, (1, "2024-01-10", 3), (2, None, 4)).repartition(2),
                          last=F.max("issue_date"), total=F.sum("status"))
    assert figures == {"row_count": 2, "last": dt.date(2024, 1, 10), "total": 7}
    assert run.read("docs").count() == 2
    assert run.replace("none", _docs(spark).where("doc_no > 0"), total=F.sum("status")) == {"row_count": 0, "total": None}
    run.publish()
    assert store.read("none").count() == 0 and store.read("none").columns == ["doc_no", "issue_date", "status"]


def test_empty_months_and_replacement_without_cutoff(spark, store):
    _refresh(store, _docs(spark))
    assert _rows(store.read("headers")) == []
    _refresh(store, _docs(spark, (1, "2024-01-10", 0), (2, "2023-01-10", 0)), "2024-01-01")
    assert store.read("headers").count() == 1
    _refresh(store, _docs(spark, (4, "2020-01-10", 0)))
    assert [r[0] for r in _rows(store.read("headers"))] == [4]
    _refresh(store, _docs(spark), "2019-01-01")
    assert _rows(store.read("headers")) == [] and store.read("headers").columns == ["doc_no", "issue_date", "status"]
