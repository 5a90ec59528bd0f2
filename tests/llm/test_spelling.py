"""Spelling variants against brute force over all pairs, on words made up here."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from ledgerline.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one added, lacking or other code point tells two words apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected_forms(counts: dict[str, int]) -> dict[str, tuple]:
    found = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        frequent = best is not None and counts[best] >= 5 * n
        found[word] = (n, len(others), best if frequent else None, counts[best] if frequent else None)
    return found


def root_of(word: str, found: dict[str, tuple]) -> str:
    while found[word][2]:
        word = found[word][2]
    return word


def test_near_words_and_roots_match_all_pairs(spark):
    random.seed(5)
    # Few letters, so that many words are near and runs of one letter occur.
    words = {"".join(random.choices("abé", k=random.randint(6, 9))) for _ in range(400)} | {"a" * 3000, "a" * 3001, "zzzzzz"}
    counts = {w: random.choice([5, 7, 30, 200, 1000, 1000, 6000]) for w in sorted(words)}
    want = expected_forms(counts)
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    for size in (10**6, 50):
        rows = spelling.with_roots(spelling.with_forms(table, size=size)).collect()
        assert {r.word: (r.n, r.n_near, r.form, r.form_n) for r in rows} == want
        assert all(r.root == root_of(r.word, want) for r in rows) and len(rows) == len(want)


def test_words_of_texts_are_counted_with_slips(spark):
    random.seed(6)
    stock = ["Receive", "recEive", "reciéve", "Ärgerlich", "ärgerlich", "seperate", "separate", "short", "abcdef"]
    texts = [(i, " ".join(random.choices(stock, k=60)) + "\n1x") for i in range(200)]
    texts += [(900, None), (901, ""), (902, "separate," * 4000), (902, "separate," * 4000)]
    counts: Counter = Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda c: c[0].lower(), run)
            draw = zlib.crc32(f"{doc_id}:{word}".encode())
            if draw % 199 == 0:
                word = word[: draw % len(word)] + word[draw % len(word) + 1 :]
            counts[word] += 1
    want = expected_forms({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    docs = spark.createDataFrame([(*row, 1, "clash") for row in texts], "doc_id long, text string, n int, word string")
    rows = spelling.spelling_variants(docs).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n) for r in rows} == want and len(rows) == len(want)
    assert all(r.root == root_of(r.word, want) for r in rows)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
