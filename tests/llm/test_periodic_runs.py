"""Runs and collapsed texts against comparing every word with the one a period earlier, on texts made up for the tests."""

import random
import re

import pytest

from colophon.llm.periodic_runs import periodic_runs, runs_of

WORD = re.compile("[^\x20\x09-\x0D]+")


def brute(words, times=4, shortest=6):
    """The smallest period of each longest stretch in which words a period apart are equal."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop > start and stop + period - start >= max(shortest, times * period):
                found.setdefault((start, stop + period - start), period)
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _repetitive(r, longest):
    words = []
    while len(words) < longest:
        words += [r.randrange(r.choice([1, 2, 3, 9])) for _ in range(r.randrange(1, 7))] * r.choice([1, 1, 2, 4, 5, 7])
    return words


@pytest.mark.parametrize("times, shortest", [(4, 6), (3, 4)])
def test_runs_match_a_plain_comparison(times, shortest):
    r, found = random.Random(times), 0
    for _ in range(1500):
        words = _repetitive(r, r.choice([0, 5, 20, 70]))
        want = brute(words, times, shortest)
        assert runs_of(words, times, shortest) == want
        found += len(want)
    assert found > 1000


def test_texts_are_searched_and_collapsed_whole(spark):
    r = random.Random(3)
    texts = [None, "", " \n\t", "a", "x " * 5, "x " * 6, "so be it " * 4, "é ß " * 9 + "end", "v " + "so be it\x0b" * 4 + "so"]
    texts += [" ".join(map(str, _repetitive(r, 60))) for _ in range(200)]
    long = [str(r.randrange(3000)) for _ in range(9000)]
    texts += [" ".join(long[:3000] * 7), " ".join(long + long[4000:] * 3 + long), "y " * 40000] + texts[5:8]
    table = spark.createDataFrame([(i % 250, t, "", 0) for i, t in enumerate(texts)], "doc_id int, text string, runs string, n_words int")
    want = []
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = brute(words) if len(words) < 1000 else runs_of(words)
        drop = {w for start, length, period in runs for w in range(start + period, start + length)}
        want.append((i % 250, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in drop)))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed.decode()) for r in periodic_runs(table.repartition(3)).collect()]
    assert sorted(got) == sorted(want)
    assert (0, 21000, 3000) in [run for row in want for run in row[2]]
    assert periodic_runs(table.limit(0)).count() == 0


def test_runs_need_three_periods():
    with pytest.raises(ValueError):
        periodic_runs(None, times=2)
