"""Clean documents line by line, then reject those that lose too much.

Every line is judged by itself: it must end like a sentence, and must not consist of symbols or
shouting, look like a navigation bar, or be a standard site or licence notice. Lines of a paragraph that
is broken at a fixed width need no end mark but the last. Failing lines go. A document is rejected if it fails the base rules (too few words, or too many repeated ones) or if more
than ``max_lost`` of its characters went with their lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colophon.llm.repeats import covered, per_row
from colophon.llm.revise import revise_texts
from colophon.llm.words import Words, number_pairs, portions, split_words, text_column

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\r\x0b\x0c"
SENTENCE_ENDS = tuple(".!?…。｡！？।॥۔؟։።\"'”’»)]」』】）")
SEPARATORS = re.compile(r"\s[|›»•·/>]\s")
SHOUTS = re.compile(r"[!?！？]{2,}")
SENTENCES = re.compile(r"[^.!?]+[.!?]*")
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")  # scripts without spaces between words
# Whole phrases of notices. Single words like "cookies" or "copyright" also stand in ordinary prose.
NOTICES = re.compile(
    r"all rights reserved|(?:©|\(c\)|^\s*copyright)\s*(?:©|\(c\))?\s*(?:19|20)\d\d|(?:19|20)\d\d\s*©"
    r"|licen[sc]ed under (?:the|a) .*licen[sc]e|released under (?:the|a) .*licen[sc]e"
    r"|(?:privacy|cookie) policy (?:and|&) terms|terms of (?:use|service) (?:and|&) privacy|you (?:agree|consent) to (?:our|the use of cookies)"
    r"|(?:we|site|website|page) uses? cookies|accept (?:all )?cookies"
    r"|(?:enable|requires?|turn on) javascript|javascript (?:is|must be|has been) (?:disabled|enabled|required|turned off)"
    r"|lorem ipsum dolor|click here (?:to|for)\b|^\s*(?:click here|read more|sign (?:in|up)|log ?in|subscribe)(?: now| today| here)?\s*[.!]*$"
    r"|^\s*share this (?:article|page|post|story)|^\s*(?:sign (?:in|up)|log ?in) (?:to|for|with)\b|^\s*subscribe to (?:our|the|this)\b",
    re.IGNORECASE)
# Every notice has one of these.
NOTICE_HINTS = ("rights reserved", "©", "(c)", "copyright", "licen", "policy", "terms of", "you agree to", "you consent to", "cookies",
                "javascript", "lorem ipsum", "click here", "read more", "share this", "sign in", "sign up", "log in", "login", "subscribe")
ADDED = (*((n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_chars")),
         ("base_failed", T.BooleanType()), ("kept", T.BooleanType()), ("cleaned", T.StringType()))


def is_notice(line: str) -> bool:
    """Whether sentences with the phrases of a notice make up half of the line or more."""
    lower = line.lower()
    if not any(hint in lower for hint in NOTICE_HINTS):
        return False
    sentences = SENTENCES.findall(line) or [line]
    return 2 * sum(len(s) for s in sentences if NOTICES.search(s)) >= sum(map(len, sentences))


def good_line(line: str, goes_on: bool = False) -> bool:
    """Whether a line that has words passes the rules; one that ``goes_on`` in the next line needs no end mark."""
    line = line.rstrip()
    if not (goes_on or line.endswith(SENTENCE_ENDS)):
        return False
    words = line.count(" ") + 1
    if not line.isascii():
        words += len(UNSPACED.findall(line)) // 2
    if 4 * sum(map(line.count, SYMBOLS)) > words or 3 * len(SEPARATORS.findall(line)) > words:
        return False
    if any(mark in line for mark in ("!!", "??", "！！", "？？")) and 5 * len(SHOUTS.findall(line)) > words:
        return False
    return not is_notice(line)


def _wrapped(lines: list[str]) -> bool:
    """Whether the lines are one paragraph broken at a fixed width: none has room for the first word of the next."""
    width = max(map(len, lines))
    return (lines[-1].endswith(SENTENCE_ENDS) and (len(lines) > 2 or lines[-1][0].islower())
            and all(len(a) + len(b.split(" ", 1)[0]) >= width for a, b in pairwise(lines)))


def _going_on(lines: list[str]) -> set[int]:
    """Places of the lines that go on in the next one; lines without words are empty and part paragraphs."""
    found, first = set(), 0
    for at, line in enumerate([*lines, ""]):
        if not line:
            if at - first > 1 and _wrapped(lines[first:at]):
                found.update(range(first, at - 1))
            first = at + 1
    return found


def _cleaned(text: str) -> tuple[str, int, int]:
    """The text without failing lines, how many characters went, and how many lines repeat an earlier one."""
    kept, lost, seen, repeated = [], 0, set(), 0
    lines = text.split("\n")
    bare = [line.strip(BLANKS) for line in lines]
    going_on = _going_on(bare) if any(b and not b.endswith(SENTENCE_ENDS) for b in bare) else ()
    for at, (line, has_words) in enumerate(zip(lines, bare)):
        if not has_words:
            kept.append(line)
            continue
        repeated += line in seen
        seen.add(line)
        if good_line(line, at in going_on):
            kept.append(line)
        else:
            lost += len(line)
    return "\n".join(kept), lost, repeated


def repeated_words(words: Words, window: int = 5) -> np.ndarray:
    """Words of each text that lie in a window found twice or more in that text."""
    n = len(words.bounds) - 1
    if n < window:
        return np.zeros(len(words.docs) - 1, np.int64)
    names = words.array().dictionary_encode().indices.to_numpy().astype("u8")
    span = 1
    while 2 * span < window:
        names = number_pairs(names[:-span], names[span:])[0]
        span *= 2
    names = number_pairs(names[:n - window + 1], names[window - span:])[0]
    doc = np.repeat(np.arange(len(words.docs) - 1), np.diff(words.docs))
    inside = np.flatnonzero(doc[:n - window + 1] == doc[window - 1:])
    _, order, same = number_pairs(doc[inside].astype("u8"), names[inside])
    start = inside[order[same | np.append(same[1:], False)]] if len(inside) else inside
    return per_row(covered(n, start, start + window), words.docs)


def judge_documents(docs: DataFrame, text_col: str = "text", min_words: int = 10, max_repeated: float = 0.2,
                    max_lost: float = 0.5) -> DataFrame:
    """``docs`` with its base counts, ``base_failed``, ``kept`` and ``cleaned``, the text without failing lines.

    A null text has no words, fails the base rules and stays null. Lines without words always stay.
    ``max_repeated`` is the largest share of words in repeated five-word windows, ``max_lost`` that of
    characters in failing lines. Repeated rows are judged alike and all returned. Texts of any length are
    judged whole; a task holds one text, or some megabytes of shorter ones, at a time.
    """
    names = docs.columns
    column = names.index(text_col)
    plain = docs.toDF(*(f"c{i}" for i in range(len(names))))
    schema = T.StructType([*plain.schema.fields, *(T.StructField(n, t) for n, t in ADDED)])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, column):
            data, offsets = text_column(batch.column(column))
            words, raw = split_words(data, offsets), np.frombuffer(data, "u1")
            letters = np.frombuffer(words.text, "u1")
            chars = per_row((letters != 32) & ((letters & 0xC0) != 0x80), words.bounds[words.docs])
            symbols = per_row(np.isin(raw, np.frombuffer(SYMBOLS.encode(), "u1")), offsets)
            count, repeated = np.diff(words.docs), repeated_words(words)
            failed = (count < min_words) | (repeated > max_repeated * count)
            texts = batch.column(column)
            lines = [_cleaned(t or "") for t in texts.to_pylist()]
            lost, sizes = np.array([x[1] for x in lines]), pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
            cleaned = pa.array([x[0] for x in lines], pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False))
            arrays = [count, chars, symbols, np.array([x[2] for x in lines]), repeated, lost, failed, ~failed & (lost <= max_lost * sizes)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, arrays), cleaned], schema.names)

    return plain.mapInArrow(judge, schema).toDF(*names, *(n for n, _ in ADDED))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """Documents that pass, with the same columns, without their failing lines; ``n_chars`` follows the text."""
    return revise_texts(docs, lambda plain, _, text: judge_documents(plain, text).filter("kept"), "cleaned")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base counts and verdict of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_chars")
