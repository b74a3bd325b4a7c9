"""Encoding in parts against the library's encoding of whole texts, on texts made up for the tests."""

import random

from sentencepiece import SentencePieceProcessor

from colophon.llm.piece_ids import decode, encode, parts, read_model


def test_ids_and_round_trip(spark):
    r, model = random.Random(8), read_model()
    texts = [None, "", " ", "  ", "a ", " a", "\n", "x" * 500, "a  b   c    ", "<s> </s> <unk>"]
    texts += ["".join(r.choice(["the ", "of", " ", "  ", "é", "\n", "　", "日本", "\U0001F600", "x"]) for _ in range(r.randrange(200))) for _ in range(300)]
    whole = SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(2)
    for size in (7, 40, 100_000):
        rows = decode(encode(docs, model, part_size=size), model).collect()
        assert len(rows) == len(texts)
        for row in rows:
            text = texts[row.id]
            assert row.ids == (None if text is None else whole.encode(text)), repr(text)
            assert row.text == text
    assert decode(encode(docs.limit(0), model), model).count() == 0


def test_literal_space_marks_stay_whole():
    """A text's own U+2581 counts as a space to the model, so no part may end with one."""
    model = SentencePieceProcessor(model_proto=read_model())
    text = "a ▁ ▁▁ b▁ c ▁d" * 20
    assert len(parts(text, 5)) > 5
    assert [i for p in parts(text, 5) for i in model.encode(p)] == model.encode(text)
