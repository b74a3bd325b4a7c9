"""Find sequences that repeat across documents, and cut them out.

Shared by the byte and the word de-duplication. A *window* is a fixed number of consecutive units
(bytes or words) of one document. Each window belongs to the bucket of its minimiser, the smallest
hash among its short unit groups, so equal windows of any documents meet in one bucket.
Neighbouring windows mostly share their minimiser and travel as one *record*: the stretch of text
that covers them all.

1. Each task turns its documents into records. A stretch that it sees in several documents is sent
   once, with the smallest document number; the other documents' windows are decided on the spot.
   A passage that a third of the corpus shares thus reaches its bucket once per slice of input.
2. Each bucket sorts its windows. A window is repeated if a smaller document has it too. Buckets
   read their records in bounded portions and keep only those that are not wholly decided.
3. The repeated spans meet their documents again and are cut out.

Numbers of buckets follow from the total text size, so what a task holds stays the same at any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colophon.llm.storage import stored

LAST = np.iinfo(np.int64).max  # stands for a null document number: it sorts after all others
SLICE_BYTES = 4 << 20
PORTION_BYTES = 4 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Records:
    """Stretches of text and the windows that start in each. ``sizes`` is 0 where a stretch is already decided.

    ``tags`` are hashes of the whole texts: they tell apart documents that share a number or have none.
    """

    ids: np.ndarray
    tags: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    sizes: np.ndarray
    text: bytes

    DTYPES = ("i8", "i8", "i4", "i4", "i4")

    def pack(self) -> bytes:
        arrays = [getattr(self, f.name) for f in fields(self)[:-1]]
        arrays[0] = np.diff(arrays[0], prepend=np.int64(0))
        return _packed(arrays, self.DTYPES, self.text)

    @classmethod
    def unpack(cls, payload: bytes) -> Records:
        arrays, text = _unpacked(payload, cls.DTYPES)
        arrays[0] = np.cumsum(arrays[0])
        return cls(*arrays, text)

    @classmethod
    def joined(cls, parts: list[Records]) -> Records:
        arrays = [np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(cls)[:-1]]
        return cls(*arrays, b"".join(p.text for p in parts))


def _packed(arrays: list[np.ndarray], dtypes: tuple[str, ...], text: bytes = b"") -> bytes:
    """Equal-length arrays byte plane by byte plane, then the text, compressed."""
    planes = [np.ascontiguousarray(a, dtype=d).view("u1").reshape(len(a), -1).T.tobytes()
              for a, d in zip(arrays, dtypes)]
    body = b"".join([len(arrays[0]).to_bytes(8, "little"), *planes, text])
    return len(body).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(body, asbytes=True)


def _unpacked(payload: bytes, dtypes: tuple[str, ...]) -> tuple[list[np.ndarray], bytes]:
    body = pa.Codec("zstd").decompress(payload[8:], int.from_bytes(payload[:8], "little"), asbytes=True)
    n, at, arrays = int.from_bytes(body[:8], "little"), 8, []
    for d in dtypes:
        width = np.dtype(d).itemsize
        planes = np.frombuffer(body, "u1", n * width, at).reshape(width, n)
        arrays.append(np.ascontiguousarray(planes.T).view(d).reshape(n))
        at += n * width
    return arrays, body[at:]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """(document numbers, tags, offsets, text) of about SLICE_BYTES each; input columns are the number, the text and the tag."""
    for batch in batches:
        ids = batch.column(0).fill_null(LAST).to_numpy(zero_copy_only=False)
        tags = batch.column(2).to_numpy()
        texts = batch.column(1).cast(pa.binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], "i4")[texts.offset:texts.offset + len(texts) + 1]
        data, first = texts.buffers()[2], 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
            a, b = int(offsets[first]), int(offsets[last])
            yield (ids[first:last], tags[first:last], offsets[first:last + 1].astype(np.int64) - a,
                   data[a:b].to_pybytes() if b > a else b"")
            first = last


def words_at(text: bytes, width: int = 8) -> np.ndarray:
    """The big-endian number in the ``width`` bytes from every position on; zeros follow the text."""
    padded = text + bytes(64)
    return np.ndarray((len(text) + 64 - width,), f">u{width}", padded, strides=(1,)).astype(f"u{width}")


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def runs(hashes: np.ndarray, offsets: np.ndarray, group: int, length: int):
    """Runs of windows with one minimiser: document index, first unit, windows and minimiser of each.

    ``hashes`` has one value per group of ``group`` units; ``offsets`` bounds the documents in units.
    """
    none = np.zeros(0, np.int64)
    if offsets[-1] < length:
        return none, none, none, none.astype("u4")
    least = sliding_min(hashes[:offsets[-1] - group + 1], length - group + 1)
    changes = np.concatenate([[True], least[1:] != least[:-1]])
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])  # where windows stop fitting into the document
    for cut in (offsets[:-1], ends):
        changes[cut[cut < len(least)]] = True
    first = np.flatnonzero(changes)
    count = np.diff(np.append(first, len(least)))
    doc = np.searchsorted(offsets, first, "right") - 1
    fits = first < ends[doc]
    return doc[fits], first[fits], count[fits], least[first[fits]]


def _new_stretches(text: bytes, begin: np.ndarray, end: np.ndarray, ids: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The stretches, and which of them no smaller document has in full; they must come by document number."""
    seen: dict[bytes, int] = {}
    pieces = [text[a:b] for a, b in zip(begin.tolist(), end.tolist())]
    return pieces, np.fromiter((seen.setdefault(p, i) == i for p, i in zip(pieces, ids.tolist())), bool, len(ids))


def routed(ids, tags, docs, starts, windows, keys, text: bytes, begin, end, buckets: int) -> Iterator[dict]:
    """One row per bucket with the records of a slice; ``begin`` and ``end`` bound each record's bytes."""
    if not len(docs):
        return
    ids, tags = ids[docs], tags[docs]
    home = (keys.astype("u8") * MIX >> np.uint64(20)) % np.uint64(buckets)
    order = np.lexsort((ids, home))  # by document number, so the smallest document is seen first
    ids, tags, starts, windows, home = ids[order], tags[order], starts[order], windows[order], home[order]
    begin, end = begin[order], end[order]
    pieces, new = _new_stretches(text, begin, end, ids)
    sizes = np.where(new, end - begin, 0)
    # Decided windows need no partner: any bucket can pass them on, so they are dealt out by document.
    home = np.where(new, home, (ids.astype("u8") * MIX >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    bounds = np.flatnonzero(np.diff(home[order], prepend=-1, append=-1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = order[a:b]
        some = own.tolist()
        yield {"bucket": int(home[own[0]]), "payload": Records(
            ids[own], tags[own], starts[own], windows[own], sizes[own],
            b"".join(compress((pieces[i] for i in some), new[own].tolist()))).pack()}


def _runs_of(marked: np.ndarray, bases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last positions of marked runs, which end at ``bases``."""
    edge = np.zeros(len(marked) + 1, bool)
    edge[bases] = True
    before = np.concatenate([[False], marked[:-1]]) & ~edge[:-1]
    after = np.concatenate([marked[1:], [False]]) & ~edge[1:]
    return np.flatnonzero(marked & ~before), np.flatnonzero(marked & ~after) + 1


def decide(r: Records, length: int, sort_windows: Callable) -> tuple[list[np.ndarray], Records]:
    """Repeated spans (ids, tags, start, stop) of some records, and the records that still hold other windows."""
    ends = np.cumsum(r.sizes, dtype=np.int64)
    order = np.argsort(r.ids, kind="stable")
    pieces, new = _new_stretches(r.text, (ends - r.sizes)[order], ends[order], r.ids[order])
    new &= r.sizes[order] > 0
    live = Records(*(getattr(r, f.name)[order[new]] for f in fields(r)[:-1]), b"".join(compress(pieces, new.tolist())))
    known = order[~new]
    spans = [[r.ids[known], r.tags[known], r.starts[known], r.starts[known] + r.windows[known] + length - 1]]
    if len(live.ids):
        record, offset, same = sort_windows(live.text, live.sizes, live.windows)
        marked = np.zeros(int(live.windows.sum()), bool)
        base = np.cumsum(live.windows, dtype=np.int64) - live.windows
        if len(record):
            firsts, ids = np.flatnonzero(~same), live.ids[record]
            least = np.repeat(np.minimum.reduceat(ids, firsts), np.diff(np.append(firsts, len(ids))))
            late = ids > least
            marked[base[record[late]] + offset[late]] = True
        a, b = _runs_of(marked, base)
        at = np.searchsorted(base, a, "right") - 1
        spans.append([live.ids[at], live.tags[at], live.starts[at] + a - base[at],
                      live.starts[at] + b - base[at] + length - 1])
        open_ = np.add.reduceat(~marked, base) > 0
        ends = np.cumsum(live.sizes, dtype=np.int64)
        keep = zip((ends - live.sizes)[open_].tolist(), ends[open_].tolist())
        live = Records(*(getattr(live, f.name)[open_] for f in fields(r)[:-1]),
                       b"".join([live.text[i:j] for i, j in keep]))
    return [np.concatenate(x) for x in zip(*spans)], live


def _number_column(column: str) -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(int(LAST)))


def _documents(ids: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """One number for each document number and text."""
    return (ids.astype("u8") * MIX) ^ tags.astype("u8")


SPAN_TYPES = ("i8", "i8", "i4", "i4")


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, length: int, text_bytes: int,
                   to_rows: Callable, sort_windows: Callable, bucket_bytes: int, slots: int) -> DataFrame:
    """Spans of windows that a document with a smaller number has too, packed per slot of documents."""
    buckets = max(1, 3 * text_bytes // bucket_bytes)
    rows = pa.schema([("bucket", pa.int32()), ("payload", pa.binary())])
    out = pa.schema([("slot", pa.int32()), ("spans", pa.binary())])

    def to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, tags, offsets, text in slices(batches):
            found = list(to_rows(ids, tags, offsets, text, buckets))
            if found:
                yield pa.RecordBatch.from_pylist(found, rows)

    def in_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def settle():
            spans, left = decide(Records.joined(waiting), length, sort_windows)
            home = np.mod(spans[0] ^ spans[1], slots)
            order = np.argsort(home, kind="stable")
            bounds = np.flatnonzero(np.diff(home[order], prepend=-1, append=-1))
            found = [{"slot": int(home[order[a]]), "spans": _packed([x[order[a:b]] for x in spans], SPAN_TYPES)}
                     for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            return pa.RecordBatch.from_pylist(found, out), left

        limit = PORTION_BYTES
        for batch in batches:
            for payload in batch.column("payload"):
                waiting.append(Records.unpack(payload.as_py()))
                size += len(waiting[-1].text) + 20 * len(waiting[-1].ids)
                if size >= limit:
                    found, left = settle()
                    yield found
                    waiting, size = [left], len(left.text)
                    limit = max(PORTION_BYTES, 2 * size)
        if waiting:
            yield settle()[0]

    return (docs.select(F.col(id_col).cast("long"), text_col, F.xxhash64(text_col).alias("tag")).mapInArrow(to_buckets, "bucket int, payload binary")
            .groupBy("bucket").applyInArrow(in_bucket, "slot int, spans binary"))


def cut_repeats(docs: DataFrame, id_col: str, text_col: str, length: int, to_rows: Callable,
                sort_windows: Callable, cut: Callable, bucket_bytes: int = 3 << 20) -> DataFrame:
    """``docs`` with what remains of each text.

    Adds ``kept`` (binary), ``n_units``, ``n_removed`` and ``n_spans``. ``cut(texts, row, start, stop)``
    gets the texts of one slot and the spans of its rows, and returns those four as Arrow arrays.
    """
    text_bytes = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    slots = max(1, text_bytes // (3 * bucket_bytes))
    spans = stored(repeated_spans(docs, id_col, text_col, length, text_bytes, to_rows, sort_windows,
                                  bucket_bytes, slots))
    names = docs.columns
    # Positions stand for names, so that input columns may have any name.
    plain = docs.toDF(*(f"c{i}" for i in range(len(names))))
    key, text = f"c{names.index(id_col)}", f"c{names.index(text_col)}"
    added = ["kept", "n_units", "n_removed", "n_spans"]
    schema = T.StructType([*plain.schema.fields, T.StructField("kept", T.BinaryType()),
                           *(T.StructField(name, T.LongType()) for name in added[1:])])

    def cut_slot(left: pa.Table, right: pa.Table) -> pa.Table:
        left = left.combine_chunks()
        documents = _documents(left.column(key).cast(pa.int64()).fill_null(LAST).to_numpy(), left.column("tag").to_numpy())
        left = left.drop_columns(["slot", "tag"])
        texts = left.column(text).cast(pa.binary()).fill_null(b"")
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
        parts = [_unpacked(x.as_py(), SPAN_TYPES)[0] for x in right.column("spans")]
        ids, tags, start, stop = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, "i8")] * 4
        owner = _documents(ids, tags)
        sort = np.lexsort((stop, start, owner))  # repeated rows have sent the same spans: one of each is enough
        owner, start, stop = owner[sort], start[sort], stop[sort]
        new = np.ones(len(sort), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
        owner, start, stop = owner[new], start[new], stop[new]
        order = np.argsort(documents, kind="stable")
        low, high = np.searchsorted(documents[order], owner, "left"), np.searchsorted(documents[order], owner, "right")
        again = high - low  # rows of that document
        nth = np.arange(again.sum()) - np.repeat(np.cumsum(again) - again, again)
        row = order[np.repeat(low, again) + nth]
        start, stop = np.repeat(start, again).astype("i8"), np.repeat(stop, again).astype("i8")
        for name, column in zip(added, cut(texts, row, start, stop)):
            left = left.append_column(name, column)
        return left

    tag = F.xxhash64(text)
    slot = F.pmod(_number_column(key).bitwiseXOR(tag), F.lit(slots).cast("long")).cast("int")
    found = (plain.withColumns({"slot": slot, "tag": tag}).groupBy("slot")
             .cogroup(spans.groupBy("slot"))
             .applyInArrow(cut_slot, schema))
    return found.toDF(*names, *added)


def joined(row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping and touching spans of each row as one, in order."""
    order = np.lexsort((start, row))
    row, start, stop = row[order], start[order], np.maximum.accumulate(stop[order])
    first = np.concatenate([np.ones(min(1, len(row)), bool), (start[1:] > stop[:-1]) | (row[1:] != row[:-1])])
    return row[first], start[first], stop[np.append(first[1:], True)[:len(row)]]


def without(data: bytes, start: np.ndarray, stop: np.ndarray) -> bytes:
    """The data between spans that are in order and don't overlap."""
    return b"".join([data[a:b] for a, b in zip([0, *stop.tolist()], [*start.tolist(), len(data)])])


def covered(size: int, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Which of ``size`` units lie in any span."""
    steps = np.bincount(start, minlength=size + 1) - np.bincount(stop, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each two offsets."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def binary_array(data: bytes, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype("i4")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
