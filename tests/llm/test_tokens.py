"""Piece counts, word ids and packing against direct readings, on texts made up for the tests."""

import json
import random
import unicodedata
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from colophon.llm.packing import OpenBins, pack_documents
from colophon.llm.token_counts import PieceCounter, count_pieces, vocabulary
from colophon.llm.word_ids import WordIds, read_tokenizer

VOCABULARY = read_tokenizer(None, "word_bpe_49k.json")
ODD = ["<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "", None, " \n", "it's 12,5% off!!", "ΣΑΣ İ ﬁ é", "x" * 9000]


def made_up(n, seed=0):
    r = random.Random(seed)
    letters = "aBc'sΣς ́  é é\n\t\x0b\x1c\x85ǅ½1２3<|>endoftext.!ＡﬁİI\U0001F600"
    return ["".join(r.choice(letters) for _ in range(r.randrange(60))) for _ in range(n)]


def symbols(word):
    """The word's bytes as characters, the last one marked as such."""
    return "".join(map(chr, [*word[:-1], word[-1] + 256])) if word else ""


def greedy(word, pieces):
    n, word = 0, symbols(word)
    while word:
        size = next((k for k in range(len(word), 1, -1) if word[:k] in pieces), 1)
        word, n = word[size:], n + 1
    return n


def test_piece_counts(spark):
    small = {"ab", "abcd", "bcdeX", "cd", "cdef", "dd", symbols(b"ab"), symbols(b"cdef"), symbols(b"eX"), symbols(b"bcd")}
    counter, r = PieceCounter(small), random.Random(2)
    for _ in range(3000):
        word = bytes(r.choice(b"abcdefX") for _ in range(r.randrange(12)))
        assert counter.count(word) == greedy(word, small), word
    texts, pieces = made_up(300) + ODD, vocabulary(VOCABULARY)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in count_pieces(docs, VOCABULARY).collect():
        words = unicodedata.normalize("NFC", texts[row.id] or "").lower().encode().split()
        assert (row.n_words, row.n_pieces) == (len(words), sum(greedy(w, pieces) for w in words))


def test_pieces_that_end_words_match_there_only():
    def counter(*pieces):
        return PieceCounter(vocabulary(json.dumps({"added_tokens": [], "model": {"vocab": dict.fromkeys(pieces, 0)}})))
    marked, plain = counter("ab", "cd</w>"), counter("ab", "cd")
    assert [marked.count(w) for w in (b"abcd", b"cdab", b"abab", b"ab", b"")] == [2, 4, 3, 2, 0]
    assert [plain.count(w) for w in (b"abcd", b"cdab", b"abab", b"ab", b"")] == [2, 2, 2, 1, 0]


def test_word_ids_are_the_tokenizers():
    tokenizer, texts = Tokenizer.from_str(VOCABULARY), made_up(4000) + ODD
    for most in (700_000, 50):  # the second forgets words again and again
        got = [ids for i in range(0, len(texts), 500) for ids in WordIds(VOCABULARY, most).of_texts(pa.array(texts[i:i + 500]))]
        for text, ids in zip(texts, got):
            assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_bins_keep_their_number_and_close_the_fullest():
    bins = OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 4, 8, 9, 2)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0), (3, 0), (2, 8)]
    bins = OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 2, 3, 4)] == [(0, 0), (1, 0), (2, 0), (2, 8), (0, 6), (3, 0)]


def test_packing_loses_nothing(spark):
    texts = made_up(400, 5) + ODD + ["word " * 5000, "a b c " * 1000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no number"), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    tokenizer, want = Tokenizer.from_str(VOCABULARY), []
    for i, t in rows:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(i, k, s, len(p), crc32(p.tobytes())) for k, s in enumerate(range(0, len(ids), 2048)) for p in [ids[s:s + 2048]]]
    got = pack_documents(docs, VOCABULARY).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(want, key=str)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1 + sum(w[3] for w in want) // 2048 + 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, VOCABULARY).count() == 0 and count_pieces(docs, VOCABULARY).count() == 0
