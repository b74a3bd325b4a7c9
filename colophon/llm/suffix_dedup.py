"""Cut byte strings that an earlier document has too, found by suffix sorting.

Every byte covered by a ``length``-byte string that also starts in a document with a smaller number
is removed. Strings are judged on the input, matches never cross documents, and overlaps count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.llm import repeats
from colophon.llm.repeats import MIX, binary_array, joined, routed, runs, without, words_at
from colophon.llm.revise import revise_texts
from colophon.llm.words import text_column

GROUP = 8  # bytes of a minimiser


def _equal(words: np.ndarray, at: np.ndarray, other: np.ndarray, length: int) -> np.ndarray:
    """Where ``length`` bytes are equal: their ends differ most often, so these come first."""
    found = np.flatnonzero(words[at + length - 8] == words[other + length - 8])
    for depth in range(0, length - 8, 8):
        found = found[words[at[found] + depth] == words[other[found] + depth]]
    return found


def _by_prefix(at: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Positions in the order of the ``length`` bytes from each on; ties are refined four bytes at a time."""
    keys = words[at]
    order = np.argsort(keys)
    at, keys = at[order], keys[order]
    tie = np.concatenate([np.zeros(min(1, len(at)), bool), keys[1:] == keys[:-1]])  # with the position before
    for depth in range(8, length, 4):
        tied = np.flatnonzero(tie | np.append(tie[1:], False))
        if not len(tied):
            break
        firsts = np.flatnonzero(~tie[tied])
        if depth == 16:  # most ties left are copies in full; they need no order
            copy = np.zeros(len(tied), bool)
            copy[_equal(words, at[tied[1:]], at[tied[:-1]], length) + 1] = True
            copy[firsts] = True
            done = np.repeat(np.logical_and.reduceat(copy, firsts), np.diff(np.append(firsts, len(tied))))
            tie[tied[done]] = False
            tied = tied[~done]
            if not len(tied):
                break
        keys = np.cumsum(~tie[tied], dtype="u8")
        keys <<= np.uint64(32)
        keys |= words[at[tied] + depth] >> np.uint64(32)
        order = np.argsort(keys)
        at[tied], keys = at[tied[order]], keys[order]
        tie[tied[1:]] = keys[1:] == keys[:-1]
    return at


def sorted_suffixes(text: np.ndarray, words: np.ndarray, wanted: np.ndarray, rises: np.ndarray, length: int) -> np.ndarray:
    """The wanted positions in the order of their suffixes, by their first ``length`` bytes at least.

    Two stages. Suffixes smaller than their successor are sorted directly. Each other suffix is its
    first byte followed by a suffix that sorts earlier, so a scan over the buckets of first bytes, in
    order, puts it in place. ``wanted`` must hold the successor of each wanted suffix of this second kind.
    """
    falls = wanted & ~rises
    direct = _by_prefix(np.flatnonzero(wanted & rises), words, length)
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    done = []
    for byte in range(256):
        wave = np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        placed = [wave]
        while len(wave) and len(placed) <= length:  # a run of equal bytes: each longer run sorts after the shorter ones
            wave = wave[wave > 0] - 1
            wave = wave[falls[wave] & (text[wave] == byte)]
            placed.append(wave)
        if len(wave):  # runs of over ``length`` equal bytes are equal as far as they are compared
            placed.append(np.setdiff1d(np.flatnonzero(falls & (text == byte)), np.concatenate(placed)))
        bucket = np.concatenate([*placed, direct[bounds[byte]:bounds[byte + 1]]])
        done.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[falls[before] & (text[before] > byte)]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        ends = np.cumsum(np.bincount(first, minlength=256))
        for other in np.unique(first).tolist():
            waiting[other].append(before[ends[other - 1]:ends[other]])
    return np.concatenate(done)


def rising(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than their successor; the last run of equal bytes counts as rising."""
    up = np.append(text[1:] > text[:-1], True)
    level = np.flatnonzero(text[1:] == text[:-1])
    if len(level):  # within a run of equal bytes, what follows the run decides
        ends = np.flatnonzero(np.diff(level, append=-1) != 1)
        up[level] = np.repeat(up[level[ends] + 1], np.diff(ends, prepend=-1))
    return up


def sort_windows(length: int):
    def sort(data: bytes, sizes: np.ndarray, windows: np.ndarray):
        """Record and offset of the windows that occur twice or more, in suffix order, and whether each equals the one before."""
        text = np.frombuffer(data + bytes(2), "u1")
        words = words_at(data + bytes(length))
        base = np.cumsum(sizes, dtype=np.int64) - sizes
        steps = np.zeros(len(text) + 1, "i1")
        steps[base] += 1
        steps[base + windows] -= 1
        window = np.cumsum(steps[:-1], dtype="i1") > 0
        wanted, rises = window.copy(), rising(text)
        after = base + windows
        while len(after):  # the chain from each last window to a suffix that is sorted directly
            wanted[after] = True
            after = after[~rises[after]] + 1
        order = sorted_suffixes(text, words, wanted, rises, length)
        order = order[window[order]]
        same = np.zeros(len(order), bool)
        same[_equal(words, order[1:], order[:-1], length) + 1] = True  # common prefixes of neighbours
        twins = np.flatnonzero(same | np.append(same[1:], False))
        order, same = order[twins], same[twins]
        record = np.searchsorted(base, order, "right") - 1
        return record, order - base[record], same

    return sort


def _to_rows(length: int):
    def rows(ids, tags, offsets, text: bytes, buckets: int) -> Iterator[dict]:
        hashes = (words_at(text)[:len(text)] * MIX >> np.uint64(32)).astype("u4")
        docs, first, count, keys = runs(hashes, offsets, GROUP, length)
        return routed(ids, tags, docs, first - offsets[docs], count, keys, text, first, first + count + length - 1, buckets)

    return rows


def _cut(texts: pa.Array, row: np.ndarray, start: np.ndarray, stop: np.ndarray, whole_characters: bool) -> list[pa.Array]:
    data, offsets = text_column(texts)
    start, stop = start + offsets[row], stop + offsets[row]
    if whole_characters:
        inner = (np.frombuffer(data + b" ", "u1") & 0xC0) == 0x80
        for _ in range(3):  # a character has three further bytes at most
            start, stop = start - inner[start], stop + inner[stop]
    row, start, stop = joined(row, start, stop)
    size, removed = np.diff(offsets), np.bincount(row, stop - start, len(texts)).astype("i8")
    return [binary_array(without(data, start, stop), size - removed), pa.array(size), pa.array(removed),
            pa.array(np.bincount(row, minlength=len(texts)))]


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                          whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (binary: the bytes that remain), ``n_units`` (bytes), ``n_removed`` and ``n_spans``.

    A null text counts as empty. A null document number counts as larger than all others. Rows with
    the same number are one document: they take nothing from each other. ``length`` is 16 at least.
    With ``whole_characters`` a character goes as a whole if any of its bytes does.
    """
    if length < 16:
        raise ValueError("length must be 16 or more")
    return repeats.cut_repeats(docs, id_col, text_col, length, _to_rows(length), sort_windows(length),
                               partial(_cut, whole_characters=whole_characters))


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """A table with the columns of ``documents``, its texts without the repeated passages.

    ``n_chars`` follows the text. Null texts stay null.
    """
    def revise(plain: DataFrame, number: str, text: str) -> DataFrame:
        kept = remove_repeated_bytes(plain, number, text, length, whole_characters=True)
        return kept.withColumn("left", F.when(F.col(text).isNotNull(), F.col("kept").cast("string")))

    return revise_texts(docs, revise, "left")


def suffix_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents have."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
