"""Count the word pieces of texts without building them.

Greedy longest-match word pieces are counted by one pass over a word's bytes. The vocabulary is a
trie. Where a match breaks off, a failure link leads to the node for what is left after the pieces
that are now certain, and their number is stored with the link.

Some vocabularies mark pieces that end a word. The mark is part of the word's last symbol, so those
pieces match at word ends only, and the others only before.
"""

from __future__ import annotations

import json
import unicodedata
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.llm.word_ids import read_tokenizer
from colophon.llm.words import portions, split_words, text_column

WORD_END = "</w>"
LAST = 256


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: themselves where visible, else from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def vocabulary(tokenizer_json: str) -> set[str]:
    """The pieces of a byte-level vocabulary without special tokens, one character per byte.

    A byte that ends a word is ``LAST`` higher. Where the vocabulary has no word-end marks, every piece
    is there in both forms.
    """
    content, letters = json.loads(tokenizer_json), byte_letters()
    special = {t["content"] for t in content["added_tokens"]}
    pieces = [p for p in content["model"]["vocab"] if p not in special]
    marked = any(p.endswith(WORD_END) for p in pieces)
    found = set()
    for piece in pieces:
        body = "".join(chr(letters[c]) for c in piece.removesuffix(WORD_END))
        if body and (piece.endswith(WORD_END) or not marked):
            found.add(body[:-1] + chr(ord(body[-1]) + LAST))
        if body and not piece.endswith(WORD_END):
            found.add(body)
    return found


class PieceCounter:
    """Counts greedy longest-match pieces in time linear in the word; bytes outside the vocabulary are pieces too."""

    def __init__(self, pieces: set[str]):
        self.to: dict[int, int] = {}  # node * 512 + symbol -> node
        whole = [False]
        for piece in sorted(pieces | set(map(chr, range(2 * LAST)))):
            node = 0
            for symbol in map(ord, piece):
                after = self.to.get(node << 9 | symbol)
                if after is None:
                    after = self.to[node << 9 | symbol] = len(whole)
                    whole.append(False)
                node = after
            whole[node] = True
        below: list[list[tuple[int, int]]] = [[] for _ in whole]
        for step, after in self.to.items():
            below[step >> 9].append((step & 511, after))
        self.rest, self.popped = [0] * len(whole), [0] * len(whole)
        waiting = deque([0])
        while waiting:
            node = waiting.popleft()
            for symbol, after in below[node]:
                waiting.append(after)
                if whole[after]:
                    self.popped[after] = 1
                    continue
                left, popped = self.rest[node], self.popped[node]
                while left << 9 | symbol not in self.to:
                    left, popped = self.rest[left], popped + self.popped[left]
                self.rest[after], self.popped[after] = self.to[left << 9 | symbol], popped

    def count(self, word: bytes) -> int:
        to, rest, popped = self.to, self.rest, self.popped
        node = total = 0
        for symbol in [*word[:-1], word[-1] + LAST] if word else ():
            after = to.get(node << 9 | symbol)
            while after is None:
                total += popped[node]
                node = rest[node]
                after = to.get(node << 9 | symbol)
            node = after
        while node:
            total += popped[node]
            node = rest[node]
        return total


def count_pieces(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_pieces)`` per row.

    Texts are composed (NFC) and lower-cased first. Words end at ASCII white space, and no piece spans
    two. Null and empty texts have none.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_json))  # as large as the vocabulary file

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(pieces.value)
        for batch in portions(batches, 1):
            texts = [t if t is None or t.isascii() and t.islower() else unicodedata.normalize("NFC", t).lower() for t in batch.column(1).to_pylist()]
            words = split_words(*text_column(pa.array(texts, pa.string())))
            coded = words.array().dictionary_encode()
            each = np.fromiter((counter.count(w[:-1]) for w in coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
            total = np.concatenate([[0], np.cumsum(each[coded.indices.to_numpy()])])[words.docs]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(words.docs)), pa.array(np.diff(total))],
                                             ["id", "n_words", "n_pieces"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(count, "id long, n_words long, n_pieces long")


def token_counts(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Words and greedy word pieces of every document; ``tokenizer`` is a tokenizer file's path."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return count_pieces(docs, read_tokenizer(tokenizer, "word_bpe_49k.json")).withColumnRenamed("id", "doc_id")
