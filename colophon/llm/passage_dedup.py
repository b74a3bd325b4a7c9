"""Cut passages of words that an earlier document has too.

Windows of consecutive words that share a minimiser travel as one packed string to its bucket, where
sorting finds equal windows exactly. Every word covered by a window that also starts in a document
with a smaller number is removed. Windows are judged on the input and never cross documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.llm import repeats
from colophon.llm.repeats import MIX, binary_array, joined, routed, runs, without, words_at
from colophon.llm.words import Words, number_pairs, split_words, text_column

GROUP = 3  # words of a minimiser: single words are too common to deal out windows by


def _word_hashes(text: bytes, bounds: np.ndarray) -> np.ndarray:
    """A hash of each word's first and last eight bytes and size; equal for equal words."""
    at, size = words_at(text), np.diff(bounds)
    short = (8 * np.maximum(0, 8 - size)).astype("u8")
    head = at[bounds[:-1]] >> short
    tail = at[np.maximum(bounds[1:] - 8, bounds[:-1])] >> short
    mixed = (head * MIX) ^ ((tail + size.astype("u8")) * np.uint64(0xC2B2AE3D27D4EB4F))
    return mixed ^ (mixed >> np.uint64(29))


def _to_rows(length: int):
    def rows(ids, tags, offsets, text: bytes, buckets: int) -> Iterator[dict]:
        words = split_words(text, offsets)
        if not len(words.text):
            return iter(())
        hashes = np.append(_word_hashes(words.text, words.bounds), np.zeros(GROUP - 1, "u8"))
        n = len(words.bounds) - 1
        mixed = np.zeros(n, "u8")
        for i in range(GROUP):
            mixed = (mixed + hashes[i:i + n]) * MIX
        docs, first, count, keys = runs((mixed >> np.uint64(32)).astype("u4"), words.docs, GROUP, length)
        return routed(ids, tags, docs, first - words.docs[docs], count, keys, words.text,
                      words.bounds[first], words.bounds[first + count + length - 1], buckets)

    return rows


def sort_windows(length: int):
    def sort(text: bytes, sizes: np.ndarray, windows: np.ndarray):
        """Record and offset of the windows that occur twice or more, sorted, and whether each equals the one before."""
        bounds = np.concatenate([[0], np.flatnonzero(np.frombuffer(text, "u1") == 32) + 1])
        names = Words(text, bounds, bounds[:0]).array().dictionary_encode().indices.to_numpy().astype("u8")
        counts = windows + length - 1
        base = np.cumsum(counts, dtype=np.int64) - counts
        record = np.repeat(np.arange(len(windows), dtype="i4"), windows)
        offset = np.arange(len(record)) - np.repeat(np.cumsum(windows, dtype=np.int64) - windows, windows)
        # Number the distinct sequences of 2, 4, 8 ... words by sorting pairs of shorter ones.
        span = 1
        while 2 * span < length:
            names, _, _ = number_pairs(names[:-span], names[span:])
            span *= 2
        at = base[record] + offset
        _, order, same = number_pairs(names[at], names[at + length - span])
        twins = np.flatnonzero(same | np.append(same[1:], False))
        order = order[twins]
        return record[order], offset[order], same[twins]

    return sort


def _cut(texts: pa.Array, row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> list[pa.Array]:
    words = split_words(*text_column(texts))
    row, start, stop = joined(row, start + words.docs[row], stop + words.docs[row])
    count, removed = np.diff(words.docs), np.bincount(row, stop - start, len(texts)).astype("i8")
    start, stop = words.bounds[start], words.bounds[stop]
    size = np.diff(words.bounds[words.docs]) - np.bincount(row, stop - start, len(texts)).astype("i8")
    ends = np.cumsum(size)
    last = ends[size > 0] - 1  # no space follows the last word of a text
    kept = without(without(words.text, start, stop), last, last + 1)
    return [binary_array(kept, np.maximum(size - 1, 0)), pa.array(count), pa.array(removed), pa.array(np.bincount(row, minlength=len(texts)))]


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 13) -> DataFrame:
    """``docs`` with ``kept`` (binary: the remaining words joined by spaces), ``n_units`` (words), ``n_removed`` and ``n_spans``.

    A null text has no words. A null document number counts as larger than all others. Rows with the
    same number are one document: they take nothing from each other. ``length`` is 4 at least.
    """
    if length <= GROUP:
        raise ValueError(f"length must be over {GROUP}")
    return repeats.cut_repeats(docs, id_col, text_col, length, _to_rows(length), sort_windows(length), _cut)


def passage_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 13-word windows that earlier documents have."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_words(docs).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
