"""As-of joins against a plain search, with one key that most rows ask for."""

import random

from colophon.operators.asof import asof_join


def test_latest_value_is_found_across_tasks(spark):
    r = random.Random(4)
    # Key "hot" has values on its first days only, so later sorted partitions must take them from earlier ones.
    values = [("hot", d, d * 1.5, None if d == 3 else "v") for d in (2, 3, 5)] + [("a", 10, 1.0, "x"), ("b", 50, 2.0, "y"), (None, 1, 9.0, "z"), ("a", None, 8.0, "w")]
    probes = [("hot", r.randrange(400), i) for i in range(3000)] + [(k, d, 0) for k in ("a", "b", "c", None) for d in (9, 10, 11, 60, None)]
    got = asof_join(spark.createDataFrame(probes, "k string, day int, n int").repartition(5),
                    spark.createDataFrame(values, "k string, day int, cost double, note string"), ["k"], "day", ["cost", "note"])
    assert got.columns == ["k", "day", "n", "cost", "note"]

    def latest(k, day):
        found = [v for v in values if k is not None and day is not None and v[0] == k and v[1] is not None and v[1] <= day]
        return max(found, key=lambda v: v[1])[2:] if found else (None, None)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((k, d, n, *latest(k, d)) for k, d, n in probes), key=str)
