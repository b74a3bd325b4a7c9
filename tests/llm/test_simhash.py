"""Fingerprints, links and components against brute force, on texts made up for the tests."""

import random
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

from colophon.llm.components import connected_components
from colophon.llm.simhash import keep_one_of_each, near_copies, plan_probes


def brute_print(text, shingle=4):
    words = (text or "").encode().lower().split()
    hashes = [xxh64_intdigest(b" ".join(words[i:i + shingle]), 42) for i in range(max(1, len(words) - shingle + 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_groups_match_brute_force(spark):
    r = random.Random(3)
    words = [f"w{i}" for i in range(500)] + ["É", "Straße", "UPPER"]
    rows = [(1, None), (2, ""), (3, " \t"), (4, "one two"), (5, "ONE\ntwo"), (6, "one"), (None, "a b c d e"), (7, "A b c d e")]
    for g in range(25):
        base = [r.choice(words) for _ in range(r.randrange(50, 400))]
        for _ in range(r.choice([1, 2, 3, 60 if g < 2 else 4])):
            text = list(base)
            for _ in range(r.randrange(4)):
                text[r.randrange(len(text))] = r.choice(words)
            rows.append((len(rows) * 7 % 1009 + 10, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    prints = {(i, t): brute_print(t) for i, t in rows}
    ids = {k: 2**63 - 1 if k[0] is None else k[0] for k in prints}
    want = brute_components(ids.values(), ((ids[a], ids[b]) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4))
    got = sorted((g.id or 2**63 - 1, g.print % 2**64, g.component) for g in near_copies(docs).collect())
    assert got == sorted((ids[k], p, want[ids[k]]) for k, p in prints.items())
    stay = sorted(r.doc_id for r in keep_one_of_each(docs).collect())
    assert stay == sorted(set(want.values()))


def test_texts_with_missing_or_shared_numbers_stay_apart(spark):
    r = random.Random(4)
    a, b, c, d, e = (" ".join(r.choice("abcdefghijklmnop") * 3 + str(r.randrange(99)) for _ in range(80)) for _ in range(5))
    docs = spark.createDataFrame([(None, a), (None, b), (1, b), (2, c), (2, d), (None, e), (None, e)], "doc_id long, text string")
    assert sorted((x.doc_id or 0, x.text) for x in keep_one_of_each(docs).collect()) == sorted([(0, a), (1, b), (2, c), (2, d), (0, e)])
    want = [(None, a, None), (None, b, 1), (1, b, 1), (2, c, 2), (2, d, 2), (None, e, None), (None, e, None)]
    got = [(x.id, x.print % 2**64, x.component) for x in near_copies(docs).collect()]
    assert sorted(got, key=str) == sorted(((i, brute_print(t), g) for i, t, g in want), key=str)


def test_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(2, "a b c d e f", 7, "x", 1.5), (1, "a b c d e f", 8, "y", 2.5)],
                                 "doc_id long, text string, number int, text_id string, group double")
    out = keep_one_of_each(docs)
    assert out.columns == docs.columns and [tuple(r) for r in out.collect()] == [(1, "a b c d e f", 8, "y", 2.5)]


def test_every_near_pair_meets():
    """Whatever the bit statistics, the groups and radii account for more than the distance."""
    r = np.random.default_rng(1)
    for rows in (1, 1000, 10**6, 10**10):
        for bits in (r.random((200, 64)) < 0.5, np.repeat(r.random((200, 8)) < 0.9, 8, axis=1)):
            plan = plan_probes((bits.T.astype(float) @ bits) * rows / 200, rows, 4)
            assert sum(2 * radius + 1 for _, radius in plan) > 4
            used = [b for group, _ in plan for b in group]
            assert len(used) == len(set(used))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1100)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(1000, 1100)}}


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
