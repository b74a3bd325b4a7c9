"""Encode texts with a SentencePiece model and decode them again.

In vocabularies whose pieces hold a space only at their start, no piece reaches over the start of a
word. Giant documents are therefore cut before spaces into parts that are encoded one by one: whatever
stands before the cut, the ids after it are the same, so the parts' ids only need to be joined.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.llm.words import portions

SPACE = "▁"  # how pieces write a space


def read_model(path: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A SentencePiece model; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def open_model(model: bytes):
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    if any(SPACE in processor.id_to_piece(i).lstrip(SPACE) for i in range(processor.get_piece_size())):
        raise ValueError("the vocabulary has pieces that reach over the start of a word")
    return processor


def parts(text: str, size: int) -> list[str]:
    """The text in parts of ``size`` characters or somewhat more, cut at word starts, each without the space it starts with.

    The model puts a space before whatever it encodes, so it restores those.
    """
    found, start = [], 0
    while True:
        cut = text.find(" ", start + size)
        while cut > 0 and text[cut - 1] in (" ", SPACE):
            cut = text.find(" ", cut + 1)
        if cut < 0 or cut + 1 == len(text):
            return [*found, text[start:]]
        found.append(text[start:cut])
        start = cut + 1


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", part_size: int = 100_000) -> DataFrame:
    """``(id, ids)`` per row; a null text has null ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = open_model(model)
        for batch in portions(batches, 1, 2 << 20):
            texts = batch.column(1).to_pylist()
            ids = [t if t is None else processor.encode(t, num_threads=1) if len(t) <= part_size else
                   [i for part in parts(t, part_size) for i in processor.encode(part, num_threads=1)] for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["id", "ids"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "id long, ids array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``(id, ids, text)`` for rows of ``(id, ids)``; null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = open_model(model)
        for batch in batches:
            texts = [processor.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])

    return encoded.select("id", "ids").mapInArrow(run, "id long, ids array<int>, text string")


def piece_ids(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """The ids of every document and the text they decode to; ``model`` is a model file's path."""
    proto = read_model(model)
    found = decode(encode(spark.read.parquet(f"{base_dir}/documents.parquet"), proto), proto)
    return found.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_ids"), "ids", F.col("text").alias("decoded"))
