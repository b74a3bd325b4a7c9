"""Find and remove passages of test sets in training texts.

Every window of consecutive words of a test item is hashed. The hashes, with the words behind them, are
sent to all tasks, which slide the same windows over their documents, look the hashes up and compare the
words of each hit. Test sets that exceed the bound of one broadcast are sent in parts, one after another.

A word is a run of letters and digits, where every character outside ASCII counts as a letter; A-Z equal
a-z. An item of fewer words than a window is one window. Null texts and texts without words match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.llm.storage import stored
from colophon.llm.words import Words, portions, split_words, text_column

MIX = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 20
LARGEST = 64 << 20  # bytes of windows and item names in one broadcast

# Letters and digits stay, in lower case; all other ASCII characters part words.
PLAIN = bytes(c if c >= 0x80 or chr(c).isalnum() else 32 for c in range(256)).lower()
HITS = "array<struct<start:int,stop:int>>"


def words_of(column: pa.Array) -> Words:
    data, offsets = text_column(column)
    return split_words(data.translate(PLAIN), offsets)


def _word_hashes(words: Words) -> np.ndarray:
    """A hash of each word, equal for equal words: a polynomial in its bytes."""
    if len(words.bounds) < 2:
        return np.zeros(0, "u8")
    text = np.frombuffer(words.text, "u1").astype("u8") + np.uint64(1)
    size = np.diff(words.bounds)
    place = np.arange(len(text)) - np.repeat(words.bounds[:-1], size)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(int(size.max()) - 1, MIX)]), dtype="u8")
    mixed = np.add.reduceat(text * powers[place], words.bounds[:-1])
    return (mixed ^ (mixed >> np.uint64(31))) * MIX


def window_hashes(words: Words, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each number of words up to ``length``, the hash of the window that starts at each word."""
    single = _word_hashes(words)
    mixed = np.zeros(len(single), "u8")
    for size in range(1, length + 1):
        if size > len(single):
            return
        mixed = mixed[:len(single) - size + 1] * MIX + single[size - 1:]
        yield size, mixed ^ (mixed >> np.uint64(32))


def _item_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, "text"):
        words = words_of(batch.column("text"))
        count = np.diff(words.docs)
        for size, hashes in window_hashes(words, length):
            # Whole windows of long items, and the one window of each item with just this many words.
            wanted = count >= length if size == length else count == size
            starts = np.concatenate([np.zeros(0, "i8"), *[np.arange(words.docs[i], words.docs[i + 1] - size + 1) for i in np.flatnonzero(wanted)]])
            if len(starts):
                item = np.searchsorted(words.docs, starts, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), size, "i4")), pa.array(hashes[starts].view("i8")),
                     _slices(words, starts, starts + size), batch.column("item").take(pa.array(item))],
                    ["size", "hash", "words", "item"])


def _slices(words: Words, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    """The words from each start to each stop, as binaries."""
    first, last = words.bounds[start], words.bounds[stop]
    sizes = last - first
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - sizes), sizes)
    text = np.frombuffer(words.text, "u1")[at]
    return pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(np.concatenate([[0], ends]).astype("i8")), pa.py_buffer(text.tobytes())])


@dataclass
class Windows:
    """Distinct windows in the order of their hashes, with the items that hold them."""

    length: int
    sizes: np.ndarray
    hashes: np.ndarray
    words: pa.Array
    items: pa.Array
    filter: np.ndarray
    twins: int  # most windows with one hash

    @staticmethod
    def of(table: pa.Table, length: int) -> Windows:
        hashes = table["hash"].to_numpy().view("u8")
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        table = table.take(pa.array(order)).combine_chunks()
        present = np.zeros(1 << FILTER_BITS, bool)
        present[hashes >> np.uint64(64 - FILTER_BITS)] = True
        twins = int(np.unique(hashes, return_counts=True)[1].max(initial=0))
        column = lambda name, kind: pa.concat_arrays(table[name].chunks).cast(kind) if len(table) else pa.array([], kind)
        return Windows(length, table["size"].to_numpy(), hashes, column("words", pa.large_binary()), column("items", pa.list_(pa.string())), present, twins)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, last word + 1 and number of every window found; windows never cross texts."""
        found = [(np.zeros(0, "i8"),) * 3]
        ends = np.repeat(words.docs[1:], np.diff(words.docs))
        present = set(self.sizes.tolist())
        for size, hashes in window_hashes(words, self.length):
            if size not in present:
                continue
            start = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)])
            start = start[start + size <= ends[start]]
            place = np.searchsorted(self.hashes, hashes[start])
            for _ in range(self.twins):
                inside = place < len(self.hashes)
                start, place = start[inside], place[inside]
                same = self.hashes[place] == hashes[start]
                start, place = start[same], place[same]
                equal = pc.equal(_slices(words, start, start + size), self.words.take(pa.array(place))).to_numpy(zero_copy_only=False)
                found.append((start[equal], start[equal] + size, place[equal]))
                place = place + 1
        return tuple(np.concatenate(part) for part in zip(*found))


def _covered(words: Words, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word + 1 of the stretches that the spans cover together; texts part stretches."""
    depth = np.zeros(len(words.bounds) + 1, "i8")
    np.add.at(depth, start, 1)
    np.add.at(depth, stop, -1)
    hit = np.concatenate([[False], np.cumsum(depth)[:len(words.bounds) - 1] > 0, [False]])
    first = np.zeros(len(hit), bool)
    first[words.docs] = True  # a text's first word starts a stretch of its own
    begins = np.flatnonzero(hit[1:-1] & (~hit[:-2] | first[:len(hit) - 2]))
    stops = np.flatnonzero(hit[1:-1] & (~hit[2:] | first[1:len(hit) - 1])) + 1
    return begins, stops


def _scan(batches: Iterator[pa.RecordBatch], shared, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Add what one part of the windows finds to ``hits`` and ``items``; ``names`` are the columns to return."""
    windows = shared.value
    for batch in portions(batches, "text"):
        words = words_of(batch.column("text"))
        start, stop, window = windows.find(words)
        row = np.searchsorted(words.docs, start, "right") - 1

        items = batch.column("items").to_pylist()
        pairs = np.unique(row << 32 | window)
        for doc, found in zip((pairs >> 32).tolist(), windows.items.take(pa.array(pairs & 0xFFFFFFFF)).to_pylist()):
            items[doc] = set(items[doc]).union(found)

        before = batch.column("hits")
        base = np.repeat(words.docs[:-1], before.value_lengths().to_numpy(zero_copy_only=False))
        known = before.flatten()
        start, stop = _covered(words, np.concatenate([start, known.field("start").to_numpy() + base]),
                               np.concatenate([stop, known.field("stop").to_numpy() + base]))
        owner = np.searchsorted(words.docs, start, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array((at - words.docs[owner]).astype("i4")) for at in (start, stop)], ["start", "stop"])
        bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype("i4")
        new = {"n_words": pa.array(np.diff(words.docs)), "hits": pa.ListArray.from_arrays(pa.array(bounds), spans),
               "items": pa.array([sorted(i) for i in items], pa.list_(pa.string()))}
        yield pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(n) for n in names], names)


def _item_table(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("text"))


def _parts(items: DataFrame, length: int, largest: int) -> Iterator[Windows]:
    """All windows of the test items, in as many parts as keep each below ``largest`` bytes."""
    # A word lies in ``length`` windows at most, and at most every second byte starts a word.
    bound = F.octet_length("text") * (length + 1 + F.octet_length("item") / 2)
    parts = int((items.agg(F.sum(bound)).first()[0] or 0) // largest) + 1
    windows = (items.mapInArrow(lambda batches: _item_windows(batches, length), "size int, hash bigint, words binary, item string")
               .groupBy("size", "hash", "words").agg(F.sort_array(F.collect_set("item")).alias("items")))
    windows = stored(windows) if parts > 1 else windows
    for part in range(parts):
        yield Windows.of(windows.where(F.pmod("hash", F.lit(parts)) == part).toArrow(), length)


def _search(rows: DataFrame, items: DataFrame, length: int, largest: int, keep_text: bool) -> DataFrame:
    """``rows`` (with a column ``text``) and their ``n_words``, ``hits`` and ``items``."""
    columns = [c for c in rows.columns if c != "text" or keep_text]
    found = rows.select("*", F.lit(0).cast("bigint").alias("n_words"), F.array().cast(HITS).alias("hits"), F.array().cast("array<string>").alias("items"))
    pending = None
    for windows in _parts(items, length, largest):
        if pending is not None:
            # One part's windows at a time: the rows are stored before the next part follows.
            found = stored(_pass(found, pending, found.columns))
        pending = rows.sparkSession.sparkContext.broadcast(windows)
    return _pass(found, pending, [*columns, "n_words", "hits", "items"])


def _pass(found: DataFrame, shared, names: list[str]) -> DataFrame:
    schema = found.select(*names).schema
    return found.mapInArrow(lambda batches: _scan(batches, shared, names), schema)


def find_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                 item_text: str = "text", length: int = 10, largest: int = LARGEST) -> DataFrame:
    """Per text: ``doc_id``, ``n_words``, ``hits`` (stretches of words found in test items) and ``items``.

    ``hits`` count words from 0 and end before ``stop``; overlapping windows form one stretch. ``items``
    names each item with a window in the text once, in the order of the names; items without a name
    count as one with an empty name. Repeated texts each get their own row, and other columns, whatever
    their names, are ignored. ``largest`` bounds the bytes of windows sent to the tasks at once.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return _search(rows, _item_table(benchmark, item_col, item_text), length, largest, keep_text=False)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, "text"):
        data, offsets = text_column(batch.column("text"))
        letters = np.frombuffer(data.translate(PLAIN), "u1") != 32
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        first = np.flatnonzero(letters & (edge[:-1] | ~np.concatenate([[False], letters[:-1]])))
        last = np.flatnonzero(letters & (edge[1:] | ~np.concatenate([letters[1:], [False]]))) + 1
        texts = batch.column("text").to_pylist()
        for row, hits in enumerate(batch.column("hits").to_pylist()):
            if hits:
                base, start, end = np.searchsorted(first, offsets[row]), offsets[row], offsets[row + 1]
                kept, at = [], start
                for hit in hits:
                    kept.append(data[at:first[base + hit["start"]]])
                    at = last[base + hit["stop"] - 1]
                texts[row] = b"".join([*kept, data[at:end]]).decode()
        names = [n for n in batch.schema.names if n not in ("hits", "text")]
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *[batch.column(n) for n in names]], ["text", *names])


def remove_overlap(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_text: str = "text",
                   whole_texts: bool = False, length: int = 10, largest: int = LARGEST) -> DataFrame:
    """``docs`` without the stretches of text that test items have too, or without the texts that hold any.

    A cut takes everything from a stretch's first word to its last; what surrounds it stays as it is. All
    columns keep their names, order and values.
    """
    place = docs.columns.index(text_col)
    inner = ["text" if i == place else f"c{i}" for i in range(len(docs.columns))]
    items = benchmark.select(F.lit("").alias("item"), F.col(item_text).alias("text"))
    found = _search(docs.toDF(*inner), items, length, largest, keep_text=True).drop("n_words", "items")
    if whole_texts:
        clean = found.where(F.size("hits") == 0)
    else:
        columns = [c for c in inner if c != "text"]
        clean = found.select("text", *columns, "hits").mapInArrow(_cut, found.select("text", *columns).schema)
    return clean.select(*inner).toDF(*docs.columns)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word windows of benchmark items, and of which."""
    docs, benchmark = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + h["stop"] - h["start"])
    return find_overlap(docs, benchmark).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
