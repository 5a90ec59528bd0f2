"""The piece transducer against the vocabulary's own encoder."""

from __future__ import annotations

import random

import pytest

from ledgerline.llm import pieces
from ledgerline.llm.queries import vocabulary_path


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary(vocabulary_path())


def test_paths_equal_the_merge_rules_encoding(vocabulary):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path())
    machine = pieces.PieceTransducer(*vocabulary)
    rng = random.Random(3)
    texts = ["", "  a   b ", " " * 70, "x\r\n\r {\r", "приве́т 世界 😀", "a" * 500, "<s>a</s><0x0A>"]
    texts += ["".join(rng.choice("abcdeft hinour\n  _.,=-012é你") for _ in range(rng.randrange(60))) for _ in range(3000)]
    for text in texts:
        ids = machine.encode(text).tolist()
        assert ids == library.encode(text)
        assert machine.decode(ids) == text


def test_many_texts_at_once_encode_as_one_by_one(vocabulary):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path())
    texts = ["", "a" * (pieces.LONGEST - 1), "ab" * pieces.LONGEST, "", "tab\there 😀 \u3000x", "the the\nend", " ", "\x00"]
    machine = pieces.PieceTransducer(*vocabulary)
    for _ in range(2):
        assert [ids.tolist() for ids in machine.encode_all(texts)] == library.encode(texts)
    assert machine.encode_all([]) == []


def test_words_that_never_return_are_let_go(vocabulary, monkeypatch):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path())
    monkeypatch.setattr(pieces, "WORDS", 100)
    machine = pieces.PieceTransducer(*vocabulary)
    for start in range(0, 2000, 40):
        texts = [f"the order number{n} 😀 was sent" for n in range(start, start + 40)]
        assert [ids.tolist() for ids in machine.encode_all(texts)] == library.encode(texts)
        assert len(machine.known) < 150
    assert f"{pieces.MARK}order" in machine.known and f"{pieces.MARK}number0" not in machine.known


def test_a_word_is_known_whatever_sign_follows(vocabulary):
    machine = pieces.PieceTransducer(*vocabulary)
    machine.encode("the order was sent")
    known = len(machine.known)
    machine.encode("the order, was sent! the order7")
    assert len(machine.known) == known + 3


def test_report_round_trips_odd_rows(spark, vocabulary):
    rows = [(1, None), (2, ""), (3, "a ▁ b"), (None, "word " * 50_000)]
    got = pieces.piece_report(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary).collect()
    assert all(r.round_trip for r in got) and [r.n_pieces for r in got[:2]] == [0, 0]
