"""Words of many texts at once. A word is a run of characters other than ASCII white space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Words:
    """``text`` holds every word followed by one space; ``bounds`` cuts it into words, ``docs`` bounds the texts in words."""

    text: bytes
    bounds: np.ndarray
    docs: np.ndarray

    def array(self) -> pa.Array:
        """The words, each with its space, as Arrow binaries."""
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1,
                                     [None, pa.py_buffer(self.bounds.astype("i4")), pa.py_buffer(self.text)])


def split_words(data: bytes, offsets: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """Words of the texts that ``offsets`` cut ``data`` into; ``cuts`` are places where a word ends as well."""
    letters = ~SPACES[np.frombuffer(data, "u1")]
    starts = np.zeros(len(data) + 1, bool)
    starts[offsets] = True
    if cuts is not None:
        starts[cuts] = True
    stops = starts.copy()
    starts[1:] |= ~letters
    stops[:-1] |= ~letters
    first, last = np.flatnonzero(starts[:-1] & letters), np.flatnonzero(stops[1:] & letters)
    sizes = last - first + 1
    bounds = np.concatenate([[0], np.cumsum(sizes + 1)])
    text = np.full(bounds[-1], 32, "u1")
    text[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = np.frombuffer(data, "u1")[letters]
    return Words(text.tobytes(), bounds, np.searchsorted(first, offsets))


def text_column(batch_column: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of a column of texts and the offsets of its rows; nulls are empty."""
    texts = batch_column.cast(pa.binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], "i4")[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    return (data[int(offsets[0]):int(offsets[-1])].to_pybytes() if data and len(texts) else b""), offsets - offsets[0]


def number_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each distinct pair, the sorted order, and whether each pair in it equals the one before.

    Applied to the numbers of neighbouring words, then of those pairs and so on, it numbers word sequences.
    """
    keys = (left << np.uint64(32)) | right
    order = np.argsort(keys)
    keys = keys[order]
    same = np.concatenate([np.zeros(min(1, len(keys)), bool), keys[1:] == keys[:-1]])
    names = np.empty(len(keys), "u8")
    names[order] = np.cumsum(~same)
    return names, order, same


def portions(batches: Iterator[pa.RecordBatch], column: int | str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of one text column."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(ends):
            start = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, start + size, "right")))
            yield batch.slice(first, last - first)
            first = last
