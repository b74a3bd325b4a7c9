"""Repeated strings and passages against brute force, on texts made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import types as T

from colophon.llm import repeats
from colophon.llm.passage_dedup import remove_repeated_words
from colophon.llm.suffix_dedup import remove_repeated_bytes, remove_repeated_passages

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("slot", T.StringType()), T.StructField("kept_too", T.IntegerType())])


def brute(rows, units, length, join):
    """What each row keeps, by looking up every window of every document."""
    number = [2**63 - 1 if i is None else i for i, _ in rows]
    parts = [units(t) for _, t in rows]
    least = {}
    for i, p in zip(number, parts):
        for k in range(len(p) - length + 1):
            w = tuple(p[k:k + length])
            least[w] = min(i, least.get(w, i))
    out = []
    for i, p in zip(number, parts):
        gone = [False] * len(p)
        for k in range(len(p) - length + 1):
            if least[tuple(p[k:k + length])] < i:
                gone[k:k + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(p), sum(gone), spans, join([x for x, g in zip(p, gone) if not g])))
    return out


def made_up(seed):
    r = random.Random(seed)
    words = ["of", "the", "a", "größe", "x" * 30, "ab", "aba", "line", "№5"]
    passages = [" ".join(r.choice(words) for _ in range(40)) for _ in range(4)]
    rows = [(None, passages[0]), (7, None), (8, ""), (9, " \n\t "), (10, "a" * 400), (11, "b" + "a" * 200 + "b"), (12, "short"),
            (13, passages[1]), (13, passages[1] + " more"), (13, passages[1]), (-4, passages[2] + "\n" + passages[3])]
    for i in range(60):
        rows.append((100 + r.randrange(1000), "\n".join(r.choice(passages)[r.randrange(30):][:r.randrange(20, 300)] if r.random() < .6
                     else " ".join(r.choice(words) for _ in range(r.randrange(30))) for _ in range(r.randrange(5)))))
    r.shuffle(rows)
    return rows


def split(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


@pytest.mark.parametrize("small_portions", [False, True])
def test_bytes_and_words_match_brute_force(spark, monkeypatch, small_portions):
    if small_portions:  # several slices and portions, as large inputs have
        monkeypatch.setattr(repeats, "SLICE_BYTES", 900)
    rows = made_up(small_portions)
    docs = spark.createDataFrame([(i, t, str(k), k) for k, (i, t) in enumerate(rows)], SCHEMA).repartition(3)
    for found, want in (
            (remove_repeated_bytes(docs, length=50), brute(rows, lambda t: (t or "").encode(), 50, bytes)),
            (remove_repeated_bytes(docs, length=17), brute(rows, lambda t: (t or "").encode(), 17, bytes)),
            (remove_repeated_words(docs, length=13), brute(rows, split, 13, b" ".join))):
        got = {r.kept_too: (r.n_units, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()}
        assert len(got) == len(rows)
        for k, row in enumerate(want):
            assert got[k] == row, rows[k]


def test_texts_without_a_number_keep_their_own_repeats(spark):
    """Many unrelated texts without a number, or with a shared one, lose nothing to each other's repeats."""
    r = random.Random(9)
    passage = "The minutes of the last meeting were read and approved without any change."
    texts = ["".join(r.choice("abcdefgh ") for _ in range(160)) for _ in range(3000)]
    rows = [(1, passage, 0)] + [(i, passage + t if k % 10 == 0 else t, k + 1) for k, t in enumerate(texts) for i in [None if k % 2 else 5]]
    rows += [(None, passage + "z", 9000 + k) for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    found = remove_repeated_passages(docs).collect()
    assert sorted((x.kept, x.text) for x in found) == sorted((k, t if i == 1 else t.removeprefix(passage)) for i, t, k in rows)


def test_a_very_long_text(spark):
    r = random.Random(10)
    text = " ".join(str(r.randrange(10**9)) for _ in range(600_000))
    docs = spark.createDataFrame([(1, text[3_000_000:3_000_100]), (2, text)], "doc_id long, text string")
    assert {x.doc_id: x.text for x in remove_repeated_passages(docs).collect()}[2] == text[:3_000_000] + text[3_000_100:]


def test_portions_give_the_same_spans():
    """A bucket read in many portions finds what it finds at once."""
    import numpy as np

    from colophon.llm.suffix_dedup import sort_windows
    texts = [b"0123456789abcdefghij" * 3, b"x" * 10 + b"0123456789abcdefghij" * 2, b"0123456789abcdefghij" * 3]
    one = [repeats.Records(*(np.array([v]) for v in (i, 0, 0, len(t) - 15, len(t))), t) for i, t in zip((5, 3, 1), texts)]

    def marks(spans):
        return {(i, k) for i, _, a, b in zip(*(x.tolist() for x in spans)) for k in range(a, b)}
    whole, _ = repeats.decide(repeats.Records.joined(one), 16, sort_windows(16))
    found, left = set(), None
    for r in one:
        spans, left = repeats.decide(repeats.Records.joined([left, r] if left else [r]), 16, sort_windows(16))
        found |= marks(spans)
    assert found == marks(whole) and found


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_bytes(docs).count() == 0 and remove_repeated_words(docs).count() == 0


def test_passages_keep_columns_and_whole_characters(spark):
    shared = "é" * 40
    docs = spark.createDataFrame([(1, shared, "en", "a", 40), (2, "ü" + shared + "z", "en", "a", 42), (3, None, None, None, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    out = remove_repeated_passages(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in out.collect()} == {1: (shared, 40), 2: ("üz", 2), 3: (None, None)}


def test_registered_columns(spark, sf0001):
    from colophon.llm.passage_dedup import passage_dedup
    from colophon.llm.suffix_dedup import suffix_dedup
    import duckdb
    texts = dict(duckdb.sql(f"select doc_id, text from '{sf0001}/documents.parquet'").fetchall())
    got = {r.doc_id: r for r in suffix_dedup(spark, sf0001).collect()}
    rows = sorted(texts.items())
    for (i, _), (n, gone, spans, kept) in zip(rows, brute(rows, lambda t: (t or "").encode(), 50, bytes)):
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (n, gone, spans)
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
    got = {r.doc_id: r for r in passage_dedup(spark, sf0001).collect()}
    for (i, _), (n, gone, _, kept) in zip(rows, brute(rows, split, 13, b" ".join)):
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (n, gone, hashlib.sha256(kept).hexdigest())
