"""Recurring line templates against a brute-force version, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from xxhash import xxh64_intdigest

from colophon.llm.line_templates import drop_recurring_lines, drop_template_lines


def signed_hash(text):
    value = xxh64_intdigest(text.encode(), 42)
    return value - 2**64 if value >= 2**63 else value


def brute(rows, min_docs=3, depth=3):
    """Cleaned text per row, by the same tree in plain Python; the larger hash settles which of equally common lines comes first."""
    leaves = defaultdict(Counter)
    parsed = []
    for i, text in rows:
        lines = [re.sub(r"[ \t\r\x0b\f]+", " ", re.sub("[0-9]+", "<*>", x)).strip(" ").split(" ") for x in (text or "").split("\n")]
        parsed.append((2**63 - 1 if i is None else i, lines))
        for t in lines:
            if t != [""]:
                leaves[len(t), *t[:depth]][tuple(t)] += 1

    def alike(a, b):
        same = sum(x == y and "<*>" not in x for x, y in zip(a[depth:], b[depth:]))
        return same >= 5 and all(4 * same >= 3 * sum("<*>" not in x for x in t[depth:]) for t in (a, b))
    found = {}
    for kinds in leaves.values():
        templates = []
        for t in sorted(kinds, key=lambda t: (kinds[t], signed_hash(" ".join(t))), reverse=True):
            found[t] = next((other for other in templates if alike(t, other)), t)
            if found[t] == t:
                templates.append(t)

    def template(t):
        return found[tuple(t)]
    docs = defaultdict(set)
    for i, lines in parsed:
        for t in lines:
            if t != [""]:
                docs[template(t)].add(i)
    return [None if text is None else "\n".join(raw for raw, t in zip(text.split("\n"), lines) if t == [""] or len(docs[template(t)]) < min_docs
                                                or i == min(docs[template(t)])) for (_, text), (i, lines) in zip(rows, parsed)]


def test_matches_brute_force(spark):
    r = random.Random(6)
    rows = [(None, "Page 1 of 9\nown text"), (None, "Page 2 of 9"), (1, None), (2, ""), (3, "\n\n \n"), (4, "Page 3 of 10\n\nPage 4 of 10")]
    for i in range(5, 60):
        lines = [f"Page {i} of  {i * 7}", f"word{r.randrange(10**6)}x own line " + " ".join(r.choice("abcdefgh") for _ in range(9)), ""]
        lines += ["Posted by the editor on a day in the spring"] * 2 if r.random() < .5 else [f"Posted by the {r.choice('XYZ')} on a day in the spring"]
        lines += [f"We saw the {' '.join(r.choice('abcdefgh') + str(r.random()).translate(str.maketrans('0123456789.', 'abcdefghijk')) for _ in range(7))}"]
        r.shuffle(lines)
        rows.append((i, "\n".join(lines[:r.randrange(1, 6)])))
    rows += [(70 + i, "We saw the common ending of this line at last in May") for i in range(2)]
    docs = spark.createDataFrame([(i, t, k, "x") for k, (i, t) in enumerate(rows)], "doc_id long, text string, line int, gone string").repartition(3)
    want = dict(enumerate(brute(rows)))
    assert {r.line: r.cleaned for r in drop_template_lines(docs).collect()} == want
    assert {r.line: r.cleaned for r in drop_template_lines(docs, ahead=2).collect()} == want


def test_ordinary_sentences_with_the_same_beginning_stay(spark):
    texts = ["I do not know.", "I do not care.", "I do not mind.", "I do not know what he said", "I do not know what she said", "I do not know what they said"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.cleaned for r in drop_template_lines(docs).collect()} == dict(enumerate(texts))


def test_every_family_of_a_leaf_is_found(spark):
    """Both families begin alike and have as many words; a name is their variable field."""
    names = ["Ada", "Ben", "Cleo", "Dan"]
    texts = [f"This page was written by {n} for the village history society\nThis page was printed for {n} at the old harbour press" for n in names]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.cleaned for r in drop_template_lines(docs).collect()} == {0: texts[0], 1: "", 2: "", 3: ""}


def test_keeps_columns_and_copes_with_long_and_empty_input(spark):
    long = "\n".join(f"{'abcdefghij'[i % 10]} {i}" for i in range(60_000))
    docs = spark.createDataFrame([(i, long, "en", "a", 1) for i in range(4)], "doc_id long, text string, lang string, source string, n_chars long")
    out = drop_recurring_lines(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.n_chars for r in out.collect()} == {0: len(long), 1: 0, 2: 0, 3: 0}
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(i, "Page 7 of 9", "r", "c", i) for i in range(3)], "doc_id long, text string, raw string, cleaned string, n_lines int")
    out = drop_recurring_lines(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [(0, "Page 7 of 9", "r", "c", 0), (1, "", "r", "c", 1), (2, "", "r", "c", 2)]
