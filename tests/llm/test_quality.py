"""Base counts by direct reading and line verdicts, on texts made up for the tests."""

import random
import re
from collections import Counter

from colophon.llm.quality import good_line, judge_documents, keep_good_documents

PROSE = "The committee met on Monday and agreed to publish the report before the end of the month."


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered.update(range(i, i + 5))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered),
            len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_base_counts_match_direct_reading(spark):
    r = random.Random(4)
    texts = [None, "", " ", "\n\n", "a", "a a a a a a", "\x1c\x85 x", PROSE, " \r\n".join([PROSE] * 3)]
    texts += ["".join(r.choice(["of", "é", " ", " ", " ", "\n", "\t", "#", "x", "the "]) for _ in range(r.randrange(120))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    rows = judge_documents(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == brute(row.text), row.text
        assert not (row.base_failed and row.kept)


def test_lines():
    assert good_line(PROSE) and good_line('"Really?!" she asked.') and good_line("Costs rose by 12% & more in the third quarter of the year 2020.")
    for bad in ("Home | News | Contact.", "no end mark", "BUY!! NOW!! CHEAP!!", "a### b$$$ c&&& d.", "All rights reserved.", "Home > Books > Poetry."):
        assert not good_line(bad), bad
    assert good_line("In a long review the author recalls how the first web browsers stored cookies on disk and what that meant for readers.")


def test_documents_lose_lines_or_go(spark):
    other = "Its authors had worked through the winter and were glad to see it in print at last."
    rows = [(1, f"{PROSE}\nHome | News | Contact\n\n{other}", "en", "a", 0), (2, f"{PROSE}\n" + "menu | " * 40, "en", "a", 0), (3, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    text = f"{PROSE}\n\n{other}"
    assert [tuple(r) for r in kept.collect()] == [(1, text, "en", "a", len(text))]
    assert keep_good_documents(docs.limit(0)).count() == 0


def test_everyday_words_are_no_notices():
    for good in ("She baked cookies for the whole class on Friday afternoon.", "The court ruled that copyright ends after seventy years.",
                 "He had to log in the old oak before winter.", "Few people subscribe to that view today.", "Sign up sheets hung by the door."):
        assert good_line(good), good
    for bad in ("We use cookies to improve your experience.", "Copyright 2019 Example Press. All rights reserved.", "© 2020 Example Press.",
                "Please enable JavaScript to view this page.", "Read more.", "Subscribe to our newsletter for weekly updates from the whole team, "
                "with all the news about books, events, prizes and special offers that you will not want to miss this year."):
        assert not good_line(bad), bad


def test_other_scripts():
    for good in ("समिति सोमवार को मिली और रिपोर्ट छापने पर सहमत हुई।", "کمیٹی کا اجلاس پیر کو ہوا۔", "委员会周一开会，同意在月底前发布报告，其中百分之十(10%)的内容是新的。"):
        assert good_line(good), good


def test_wrapped_paragraphs_need_one_end_mark(spark):
    words = (PROSE + " Its authors had worked through the winter and were glad to see it in print at last, as were we.").split()
    lines = [[]]
    for word in words:
        if len(" ".join([*lines[-1], word])) > 50:
            lines.append([])
        lines[-1].append(word)
    wrapped = "\n".join(map(" ".join, lines))
    menu = "Home\nOpening times and prices\nContact\nNews from our branch offices in the north\nJobs"
    rows = [(1, wrapped), (2, f"{menu}\n\n{wrapped}\n\n{wrapped.upper().lower()}"), (3, menu + "\nOther pages of ours that you may like")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.cleaned for r in judge_documents(docs).collect()}
    assert kept == {1: wrapped, 2: f"\n{wrapped}\n\n{wrapped.lower()}", 3: ""}


def test_clashing_columns_and_very_long_texts(spark):
    text = (PROSE + " Nobody objected.\n") + "".join(f"In year {i} the river rose by {i * 7} feet above mark {i * 3}.\n" for i in range(40_000))
    docs = spark.createDataFrame([(1, text, 5, "a", "b", True)], "doc_id long, text string, n_words int, cleaned string, raw string, kept boolean")
    assert [tuple(r) for r in keep_good_documents(docs).collect()] == [(1, text, 5, "a", "b", True)]
