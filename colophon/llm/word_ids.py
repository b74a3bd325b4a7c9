"""Token ids of texts by a public tokenizer, worked out once per distinct word.

For tokenizers that drop white space and never join two words, the ids of a text are those of its
words in a row. Each worker process keeps the ids of the words it has met.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from colophon.llm.words import split_words, text_column


LETTERS, MARKS = np.zeros(256, bool), np.zeros(256, bool)
LETTERS[list(b"abcdefghijklmnopqrstuvwxyz")] = True
MARKS[list(b".,;:!?")] = True


def read_tokenizer(path: str | None, name: str) -> str:
    """A tokenizer file's content; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _coded(data: bytes, offsets: np.ndarray) -> tuple[pa.DictionaryArray, list[int]]:
    """Words as a dictionary and codes, and the texts' bounds. Closing marks are cut off, so fewer words differ."""
    raw = np.frombuffer(data, "u1")
    cuts = np.flatnonzero(LETTERS[raw[:-1]] & MARKS[raw[1:]]) + 1 if len(raw) else None
    words = split_words(data, offsets, cuts)
    return words.array().dictionary_encode(), words.docs.tolist()


class WordIds:
    """Ids of words as little-endian unsigned 32-bit numbers.

    The tokenizer must lower-case, and must part letters from the marks ``.,;:!?`` after them.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.most_words = most_words
        self.known: dict[bytes, bytes] = {}
        self.mark, special = next(iter(self.tokenizer.get_added_tokens_decoder().items()))
        self.mark_text = special.content

    def of_texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of a column; a null has none."""
        data, offsets = text_column(column)
        if b"<" not in data:  # else it might hold special tokens, which know case
            data = data.lower()
        coded, bounds = _coded(data, offsets)
        pieces = self.of_words(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        codes = coded.indices.to_numpy()
        counts = sizes[codes]
        ends = np.cumsum(counts)
        first = np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - counts), counts)
        ids = np.frombuffer(b"".join(pieces), "<u4")[first + np.arange(len(first))]
        bounds = np.concatenate([[0], ends])[bounds].tolist()
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield ids[a:b]

    def of_words(self, words: list[bytes]) -> list[bytes]:
        new = [w for w in words if w not in self.known]
        if len(new) + len(self.known) > self.most_words:
            self.known, new = {}, words
        self._learn(new)
        return [self.known[w] for w in words]

    def _learn(self, words: list[bytes], together: int = 256) -> None:
        """Encode many words per call, with a special token between each two."""
        odd = [w for w in words if b"<" in w]  # might hold a special token themselves
        plain = [w for w in words if b"<" not in w] if odd else words
        for w, e in zip(odd, self.tokenizer.encode_batch([w.decode() for w in odd], add_special_tokens=False)):
            self.known[w] = np.array(e.ids, "<u4").tobytes()
        groups = [plain[i:i + together] for i in range(0, len(plain), together)]
        texts = [self.mark_text.join([w.decode() for w in g]) for g in groups]
        for group, e in zip(groups, self.tokenizer.encode_batch(texts, add_special_tokens=False)):
            ids = np.array(e.ids, "<u4")
            cuts = (4 * np.flatnonzero(ids == self.mark)).tolist()
            data = ids.tobytes()
            self.known.update(zip(group, [data[a:b] for a, b in zip([0, *(c + 4 for c in cuts)], [*cuts, len(data)])]))


@lru_cache(maxsize=1)
def shared_word_ids(tokenizer_json: str) -> WordIds:
    """The word ids that all tasks of a worker process share."""
    return WordIds(tokenizer_json)
