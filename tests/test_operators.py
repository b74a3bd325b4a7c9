import random

from pyspark.sql import functions as F

from colophon.operators.fill import fill_down
from colophon.operators.stats import describe, histogram
from colophon.operators.calendar import gap_fill
from colophon.operators.joins import checked_join
import datetime as dt
import pytest
from pyspark.errors import SparkRuntimeException


def test_fill_down_matches_a_sequential_scan_for_any_block_size(spark):
    rng = random.Random(7)
    rows = []
    for f in ("a", "b", "c"):
        for i in range(1, 60):
            rows.append((f, i, f"{f}{i}" if rng.random() < 0.15 else None))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, pos long, marker string")
    expected = {}
    for f in ("a", "b", "c"):
        last = None
        for g, pos, m in sorted(r for r in rows if r[0] == f):
            last = m if m is not None else last
            expected[(g, pos)] = last
    for block in (1, 4, 7, 1 << 16):
        got = {(r.g, r.pos): r.filled for r in fill_down(df, "g", "pos", "marker", "filled", block).collect()}
        assert got == expected, block


def test_quartiles_fence_and_example(spark):
    df = spark.createDataFrame([(1, v) for v in (1, 2, 4, 10)], "h int, v long")
    r = describe(df, ["h"], "v").first()
    assert (r["count"], r.q1, r.median, r.q3, r.min, r.max) == (4, 1.75, 3.0, 5.5, 1, 10)
    assert r.median + 1.5 * (r.q3 - r.q1) == 8.625


def test_histogram_closes_the_last_bin_and_drops_out_of_range(spark):
    df = spark.createDataFrame([(v,) for v in (0, 500, 1000, 1001, -1)], "v long")
    got = [(r.bin, r.titles) for r in histogram(df, [], "v", 0.0, 1000.0, 2).orderBy("bin").collect()]
    assert got == [(1, 1), (2, 2)]


def test_gap_fill_adds_missing_months_with_zero(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1), 5), (dt.date(2021, 4, 1), 2)], "month date, n long")
    got = [(r.month.month, r.n) for r in gap_fill(df, "month", ["n"]).orderBy("month").collect()]
    assert got == [(1, 5), (2, 0), (3, 0), (4, 2)]


def test_checked_join_rejects_a_duplicated_dimension(spark):
    facts = spark.createDataFrame([(1,), (2,)], "k int")
    dim = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    with pytest.raises(SparkRuntimeException, match="occurs 2 times"):
        checked_join(facts, dim, ["k"]).select("k").collect()
    with pytest.raises(SparkRuntimeException, match="occurs 2 times"):
        checked_join(dim, facts, ["k"], cardinality="one_to_one").collect()
    assert checked_join(facts, dim.withColumn("k", F.lit(None).cast("int")), ["k"]).count() == 2
    assert checked_join(facts, dim.limit(1), ["k"]).count() == 2


def test_running_sum_totals_match_a_sequential_scan_with_one_hot_group(spark):
    from colophon.operators.ordering import running_sum_totals
    rng = random.Random(11)
    rows = []
    # Group "hot" holds most rows, so the sort spreads it over many partitions;
    # leading nulls in "nul" leave those rows without a running sum.
    for g, size in (("hot", 400), ("a", 7), ("b", 1), ("nul", 5)):
        for i in range(size):
            value = rng.randint(-5, 9)
            if g == "nul" and i < 2 or rng.random() < 0.05:
                value = None
            rows.append((g, i // 3, i, value))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, day int, seq int, v long").repartition(9)
    expected = {}
    for g in {r[0] for r in rows}:
        running, total, counted = None, 0, 0
        for _, _, _, v in sorted(r for r in rows if r[0] == g):
            if v is not None:
                running = (running or 0) + v
            if running is not None:
                total, counted = total + running, counted + 1
        expected[g] = (counted, total)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = {r.g: (r.n, int(r.running_total))
               for r in running_sum_totals(df, ["g"], ["day", "seq"], "v").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert got == expected


def test_distinct_lines_on_columns_equals_the_whole_row_distinct(spark):
    from colophon.operators.rows import INVOICE_LINE_KEY, distinct_lines
    from tests.builders import table
    # Made-up invoice lines: one line copied many times, a null isbn,
    # padded text and two lines that differ only in item_no.
    base = {"issue_date": dt.date(2024, 3, 1), "branch": 1, "series": "1", "invoice_no": 10,
            "customer_name": "A", "title": "T", "fiscal_code": "5102", "gross": 10, "net": 8,
            "own_delta": -1, "third_delta": 0}
    rows = [dict(base, item_no=1, isbn="978 ", units=1)] * 40
    rows += [dict(base, item_no=2, isbn="978 ", units=1), dict(base, item_no=3, isbn=None, units=2)]
    rows += [dict(base, item_no=3, isbn=None, units=2), dict(base, invoice_no=11, item_no=1, isbn="979", units=5)]
    lines = table(spark, "invoice_lines", rows).repartition(5)
    cols = ["isbn", "units", "issue_date"]
    got = sorted(distinct_lines(lines, cols).collect())
    whole = sorted(lines.distinct().select(*INVOICE_LINE_KEY, *cols).collect())
    assert got == whole == sorted(distinct_lines(lines).select(*INVOICE_LINE_KEY, *cols).collect())
    assert len(got) == 4
    plan = distinct_lines(lines, cols)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
