"""Vector links against brute force, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import Row

from colophon.llm.vector_dedup import link_vectors, passes_for, vector_groups


def brute(rows, cosine=0.93):
    """Links and smallest linked number of each (number, vector, label)."""
    def sound(i, v, label):
        return i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    unit = [np.array(v, "f8") / np.linalg.norm(np.array(v, "f8")) if sound(i, v, label) else None for i, v, label in rows]
    near = [[j for j in range(len(rows)) if j != i and unit[i] is not None and unit[j] is not None and rows[i][2] == rows[j][2]
             and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= cosine] for i in range(len(rows))]
    least = [i if i is not None else -1 for i, _, _ in rows]
    for _ in rows:
        after = [min([least[i], *(least[j] for j in near[i])]) for i in range(len(rows))]
        if after == least:
            break
        least = after
    return [(i, len(n), i and c, i is None or c == i) for (i, _, _), n, c in zip(rows, near, least)]


@pytest.mark.parametrize("block", [2048, 20])
def test_links_match_brute_force(spark, block):
    r = np.random.default_rng(block)
    rows = [(1, None, 1), (2, [], 1), (3, [0.0] * 16, 1), (4, [None] * 16, 1), (5, [float("nan")] * 16, 1), (6, [1.0] * 16, None), (7, [1.0] * 8, 1),
            (8, [1.0] * 16, 1), (9, [1.0] * 16, 1), (10, [float("inf")] * 16, 1), (11, [1.0] * 16, 2), (12, [1e-30] * 16, 1), (None, [1.0] * 16, 1)]
    for size in (1, 2, 3, 5, 90):
        for _ in range(3):
            centre = r.standard_normal(16)
            rows += [(100 + (len(rows) + k) * 37 % 4001, (centre + r.standard_normal(16) * 0.2).tolist(), 1 + len(rows) % 2) for k in range(size)]
    rows += [(5000 + i, rows[-1][1], rows[-1][2]) for i in range(30)]
    table = spark.createDataFrame([Row(vec_id=i, embedding=v, label=x, size=0) for i, v, x in rows], "vec_id long, embedding array<float>, label int, size int")
    single = [(i, v if v is None else [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    assert sorted(map(tuple, link_vectors(table, block=block).collect()), key=str) == sorted(brute(single), key=str)


def test_more_vectors_take_more_passes():
    assert passes_for(100, 0.93, 64, 0.01) < passes_for(10**5, 0.93, 64, 0.01) < passes_for(10**8, 0.93, 64, 0.01)


def test_few_links_are_lost_among_one_sided_vectors(spark):
    """Pairs right at the threshold, all vectors to one side of the origin."""
    r, pairs, width = np.random.default_rng(5), 6000, 48
    side = np.eye(width)[0]

    def across(v):  # a random direction at a right angle to each vector
        w = r.standard_normal(v.shape)
        w -= (w * v).sum(axis=1, keepdims=True) * v
        return w / np.linalg.norm(w, axis=1, keepdims=True)
    one = np.sqrt(0.7) * side + np.sqrt(0.3) * across(np.tile(side, (pairs, 1)))
    two = 0.932 * one + np.sqrt(1 - 0.932**2) * across(one)
    rows = [(2 * i + k, v.tolist(), 1) for i in range(pairs) for k, v in enumerate((one[i], two[i]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    groups = {x.id: x.component for x in link_vectors(table).collect()}
    assert sum(groups[2 * i] == groups[2 * i + 1] for i in range(pairs)) >= 0.998 * pairs


def test_all_embeddings_and_none(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = [(r.vec_id, list(r.embedding), r.label) for r in table.collect()]
    assert sorted(map(tuple, vector_groups(spark, sf001).collect())) == sorted(brute(rows))
    assert link_vectors(table.limit(0)).count() == 0
