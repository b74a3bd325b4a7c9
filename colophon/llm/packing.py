"""Pack tokenised documents into training sequences of fixed length.

Documents are cut only where they are longer than a sequence. Pieces are packed best-fit while they
stream by: a fixed number of sequences is open, found through a bitset of their free space. A piece
goes to the fullest open sequence that holds it; if none does, a new one is opened, and beyond the
fixed number the fullest is closed first.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.llm.word_ids import read_tokenizer, shared_word_ids
from colophon.llm.words import portions

PIECES = "piece int, start long, length long, ids_crc32 long"
PACKER_BYTES = 256 << 20  # text per packing task; its open sequences are all that may end half full


class OpenBins:
    """A fixed number of open bins, keyed by free space."""

    def __init__(self, size: int, most: int):
        self.size, self.most, self.open, self.made = size, most, 0, 0
        self.spaces = 0  # bit s is set if a bin with s free places is open
        self.bins: list[list[int]] = [[] for _ in range(size + 1)]

    def _take(self, space: int) -> int:
        bin_ = self.bins[space].pop()
        if not self.bins[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return bin_

    def place(self, length: int) -> tuple[int, int]:
        """The bin and the place in it for a piece."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            bin_ = self._take(space)
        else:
            space, bin_ = self.size, self.made
            self.made += 1
            if self.open == self.most and length < self.size:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        left = space - length
        if left:
            self.bins[left].append(bin_)
            self.spaces |= 1 << left
            self.open += 1
        return bin_, self.size - space


def cut_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                  sequence: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``sequence`` tokens of every document, each document closed by ``end_id``."""
    schema = f"doc_id long, {PIECES}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = shared_word_ids(tokenizer_json), np.array([end_id], "<u4")
        for batch in portions(batches, 1):
            rows = []
            for doc, tokens in zip(batch.column(0).to_pylist(), ids.of_texts(batch.column(1))):
                tokens = np.concatenate([tokens, end])
                for piece, start in enumerate(range(0, len(tokens), sequence)):
                    part = tokens[start:start + sequence]
                    rows.append((doc, piece, start, len(part), crc32(part.tobytes())))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                   sequence: int = 2048, open_bins: int = 512) -> DataFrame:
    """Each piece of each document with its sequence and its place there.

    A null or empty text is one piece that holds only the end token. Repeated rows are packed as
    often as they occur. Sequences have no gaps; their numbers have.
    """
    text_bytes = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    pieces = cut_documents(docs, tokenizer_json, id_col, text_col, sequence)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = OpenBins(sequence, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + b for b, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])

    mixed = F.xxhash64("doc_id", "piece")  # lengths in random order, the same order if a task runs again
    return (pieces.repartition(1 + text_bytes // PACKER_BYTES, "doc_id", "piece")
            .sortWithinPartitions(mixed, *pieces.columns)
            .mapInArrow(pack, f"doc_id long, {PIECES}, sequence_id long, offset long"))


def pack_table(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Sequences of 2048 tokens from a documents table; ``tokenizer`` is a tokenizer file's path."""
    return pack_documents(docs, read_tokenizer(tokenizer, "word_bpe_49k.json"))


def best_fit_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_table(spark.read.parquet(f"{base_dir}/documents.parquet"))
