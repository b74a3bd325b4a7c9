"""Passages of test items in texts against a plain search, on rows made up for the tests."""

import hashlib
import random
import re

import pytest

from colophon.llm.benchmark_overlap import benchmark_overlap, find_overlap, remove_overlap

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(docs, items, length=10):
    windows = {}
    for name, text in items:
        words = WORD.findall(_lower(text))
        for i in range(max(1, len(words) - length + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + length]), set()).add("" if name is None else str(name))
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        words, hit, names = WORD.findall(_lower(text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                found = windows.get(tuple(words[i:i + size]))
                if found:
                    hit.update(range(i, i + size))
                    names |= found
        out.append((doc, len(words), len(hit), sorted(names)))
    return out


def _rows(r):
    vocabulary = ["the", "Zug", "é", "x1", "été", "don", "t", "42"]
    text = lambda n: "".join(r.choice(vocabulary) + r.choice([" ", ", ", "\n", "--", "\x00"]) for _ in range(n))
    items = [(i, text(r.choice([1, 4, 9, 10, 11, 30]))) for i in range(12)] + [(None, "no name here"), (7, "no name here"), (8, None), (9, "..."), (9, "")]
    docs = [(1, None), (2, ""), (3, "!?"), (4, "NO  name-HERE"), (4, "no name"), (None, "no name here"), (5, "ſun" + " no name herE" * 3)]
    for i in range(60):
        chosen = r.choice(items)[1] or ""
        docs.append((10 + i, text(r.choice([0, 3, 40])) + chosen.upper().replace("É", "é") + " " + text(r.choice([0, 20]))))
    return docs + [(99, text(20000) + items[5][1])] + docs[-5:], items


@pytest.mark.parametrize("largest", [1 << 26, 2500])
def test_hits_match_a_plain_search(spark, largest):
    docs, items = _rows(random.Random(largest))
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in docs], "doc_id long, text string, items string, hits int").repartition(3)
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = [(r.doc_id, r.n_words, sum(h.stop - h.start for h in r.hits), r["items"]) for r in find_overlap(table, tests, largest=largest).collect()]
    assert sorted(got, key=str) == sorted(brute(docs, items), key=str)


def test_cut_texts_keep_their_surroundings_and_columns(spark):
    item = "one two three four five six seven eight nine ten"
    docs = [(1, f"Before: {item.title()}! After.", 5, "a"), (2, f"{item}. {item}", 6, None), (3, "nine ten one", 7, "b"), (4, None, 8, "c")]
    table = spark.createDataFrame(docs, "n_words int, body string, hits int, text string")
    tests = spark.createDataFrame([(item,)], "text string")
    cut = remove_overlap(table, tests, text_col="body")
    assert cut.schema == table.schema
    assert sorted(map(tuple, cut.collect())) == [(1, "Before: ! After.", 5, "a"), (2, "", 6, None), (3, "nine ten one", 7, "b"), (4, None, 8, "c")]
    assert sorted(r.n_words for r in remove_overlap(table, tests, text_col="body", whole_texts=True).collect()) == [3, 4]
    assert remove_overlap(table.limit(0), tests, text_col="body").count() == 0
    assert remove_overlap(table, tests.limit(0), text_col="body").count() == 4


def test_all_documents(spark, sf0001):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    want = [(d, n, h, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), h > 0) for d, n, h, names in brute(docs, items)]
    assert sorted(map(tuple, benchmark_overlap(spark, sf0001).collect())) == sorted(want)
    assert any(w[5] for w in want)
