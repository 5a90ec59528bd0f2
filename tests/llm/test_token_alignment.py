"""Token alignment against a plain count of overlapping byte ranges."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np

from ledgerline.llm import token_alignment as alignment

# Made up for the test: scripts, odd spaces, special-token text, long words.
TEXTS = [
    None, "", " ", "Hello world", "Hello  world\n\n it's 1234567", "Straße für Ärger 😀😀 漢字かな", "<|endoftext|> </s> <0x41> ▁x",
    "a" * 3000, "the cat sat on the mat " * 2000, "antidisestablishmentarianism unbelievable", "x y z\tq\r\n", "Hello world", "é‍﻿\x00",
]


def ranges(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def expected(texts: list) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # The byte-level alphabet: printable bytes stand for themselves.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}
    found, total = [], Counter()
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            ids_a, ids_b, bytes_a, bytes_b = [], [], [], []
        spans_a, spans_b, links, first = ranges(bytes_a), ranges(bytes_b), [], 0
        for i, (start, end) in zip(ids_a, spans_a):
            while first < len(spans_b) and spans_b[first][1] <= start:
                first += 1
            for j, (low, _) in zip(ids_b[first:], spans_b[first:]):
                if low >= end:
                    break
                links.append((i, j))
        total.update(links)
        both = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        held = [([], []) for _ in both]
        for k, (ids, spans) in enumerate(((ids_a, spans_a), (ids_b, spans_b))):
            for i, (_, end) in zip(ids, spans):
                held[np.searchsorted(both, end)][k].append(str(i))
        found.append((len(ids_a), len(ids_b), len(both), links, ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in held)))
    top = {j: max(n for (_, k), n in total.items() if k == j) for j in {j for _, j in total}}
    return [
        (n_a, n_b, groups, len(links), sum(total[link] == top[link[1]] for link in links), sum(total[link] for link in links),
         hashlib.sha256(text.encode()).hexdigest() if text else "")
        for n_a, n_b, groups, links, text in found
    ]


def test_alignment_matches_overlapping_ranges(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = alignment.Tokenizers.load(*(os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")))
    want = expected(TEXTS)
    # Equal rows stay apart; other columns may have clashing names.
    rows = [(i, text, 1) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int")
    got = {r[0]: tuple(r[1:]) for r in alignment.alignment_report(docs, tokenizers).collect()}
    assert got == dict(enumerate(want))
    split = alignment.align_documents(docs, tokenizers, table_pairs=100).collect()
    assert {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in split} == {i: w[3:6] for i, w in enumerate(want)}
    twice = alignment.align_documents(docs.unionAll(docs), tokenizers, table_pairs=100).collect()
    assert len(twice) == 2 * len(rows) and {r.doc_id: r.count_sum for r in twice} == {i: 2 * w[5] for i, w in enumerate(want)}
    assert alignment.alignment_report(docs.limit(0), tokenizers).count() == 0


def test_pair_numbers_are_gapless_and_know_their_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 48, 50_000))
    numbers = alignment.PairNumbers.of(keys[::2])
    assert sorted(numbers(keys[::2])) == list(range(len(keys[::2])))
    assert (numbers(keys[1::2]) == -1).all()
