"""Spelling variants: rare words that are one edit away from a frequent one.

Words one edit apart agree in their first or in their second half.  An
FM-index of the delimited vocabulary, written in each direction, finds them: a
search matches one half exactly from the word's end inwards, then extends over
the other half with one error allowed, narrowing a range of suffix ranks at
every step.  As each half has three letters at least, words only need
comparing with those that share their first or last three; these ends deal the
vocabulary out to indexes of bounded size.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage
from ledgerline.llm.text import ascii_lower, present

# Letters of the Latin scripts that a word may hold.
LETTERS = r"[A-Za-zÀ-ÿ]"
# Shorter words have too many neighbours, rarer ones are mostly noise.
LEAST_CHARS = 6
LEAST_COUNT = 5
# A variant's form is at least this many times as frequent.
RATIO = 5
# One in so many occurrences loses a letter, as typing errors do.
SLIP = 199
# Letters at either end that words one edit apart share.
END = LEAST_CHARS // 2
# Words in one index.
INDEX_WORDS = 20_000
# Searches that advance together.
TOGETHER = 20_000

FOUND = "word string, n long, n_near long, form string, form_n long"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and where each word starts and the last ends."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.append(0, np.cumsum(sizes))


class WordIndex:
    """FM-index of distinct words in code-point order, each ended by a delimiter.

    ``steps`` holds the letters that precede the sorted suffixes, as letter
    times length plus rank.  Sorted itself, it turns the range of ranks that a
    pattern has into the range of the pattern with one more letter in front.
    Delimiters rank below letters and in the order of their words, so the range
    of a whole word is its place in the vocabulary.
    """

    def __init__(self, words: list[str]):
        letters, starts = _letters(words)
        self.count, self.size = len(words), len(letters) + len(words)
        self.alphabet = np.unique(letters)
        ends = starts[1:] + np.arange(self.count)
        text = np.zeros(self.size, np.int64)
        text[np.setdiff1d(np.arange(self.size), ends, assume_unique=True)] = np.searchsorted(self.alphabet, letters) + 1
        rank = text + self.count - 1
        rank[ends] = np.arange(self.count)
        order, reach = np.argsort(rank, kind="stable"), 1
        while True:
            # Suffixes ordered by ``reach`` letters give the order by twice as many.
            after = np.zeros(self.size, np.int64)
            after[:-reach] = rank[reach:] + 1
            pair = rank * (self.size + self.count + 1) + after
            order = np.argsort(pair, kind="stable")
            rank[order] = np.cumsum(np.append(0, np.diff(pair[order]) != 0))
            reach *= 2
            if rank[order[-1]] == self.size - 1 or reach >= self.size:
                break
        self.steps = np.sort(text[order - 1] * self.size + np.arange(self.size))

    def encode(self, letters: np.ndarray) -> np.ndarray:
        """Letters as places in the alphabet from 1; one past the last if absent."""
        place = np.searchsorted(self.alphabet, letters)
        known = self.alphabet[np.minimum(place, len(self.alphabet) - 1)] == letters
        return np.where(known, place, len(self.alphabet)) + 1

    def step(self, letter, low, high):
        """Ranges of patterns that have ``letter`` in front of those given."""
        return np.searchsorted(self.steps, letter * self.size + low), np.searchsorted(self.steps, letter * self.size + high)


def one_edit_matches(index: WordIndex, words: list[str], exact: np.ndarray, own: np.ndarray):
    """Indexed words that are one edit away from ``words``, within their front part.

    The last ``exact`` letters of each word must agree, and one letter before
    them is added, lacking or other.  ``own`` marks words that the index holds
    itself.  Returns pairs (place in ``words``, place in the index), each once:
    of equal letters in a row, only the first counts as added or lacking.
    """
    letters, starts = _letters(words)
    codes = index.encode(letters)
    sizes = np.diff(starts)
    who, low = np.arange(len(words)), np.zeros(len(words), np.int64)
    high = np.full(len(words), index.count)

    def narrowed(who, left, low, high):
        """Take the next letter; ``left`` counts letters that are still to match."""
        low, high = index.step(codes[starts[who] + left - 1], low, high)
        return who, low, high

    fixed = []
    for done in range(exact.max(initial=0)):
        stop = exact[who] == done
        fixed.append((who[stop], low[stop], high[stop]))
        who, low, high = narrowed(who[~stop], sizes[who[~stop]] - done, low[~stop], high[~stop])
        # An indexed word always finds itself; alone, it has no neighbour.
        more = high - low > own[who]
        who, low, high = who[more], low[more], high[more]
    fixed.append((who, low, high))
    who, low, high = map(np.concatenate, zip(*fixed))

    alphabet = np.arange(1, len(index.alphabet) + 1)
    waiting = sizes[who] - exact[who]
    same = [np.empty(0, np.int64)] * 3
    other = [np.empty(0, np.int64)] * 3
    for left in range(waiting.max(initial=-1), -1, -1):
        # ``same`` matched without an error so far, ``other`` with one.
        enter = waiting == left
        same = [np.concatenate([a, b[enter]]) for a, b in zip(same, (who, low, high))]
        one, start, stop = same
        expected = codes[starts[one] + left - 1] if left else np.zeros(len(one), np.int64)
        first, last = index.step(alphabet, start[:, None], stop[:, None])
        at, letter = np.nonzero((last > first) & (alphabet != expected[:, None]))
        wrong = (one[at], first[at, letter], last[at, letter])
        other = [np.concatenate(both) for both in zip(other, wrong)]
        if not left:
            break
        # A lacking letter takes no step in the index.
        before = codes[starts[one] + left - 2] if left > 1 else np.zeros(len(one), np.int64)
        lacking = [x[before != expected] for x in same]
        other = [np.concatenate(parts) for parts in zip(narrowed(other[0], left, *other[1:]), wrong, lacking)]
        other = [x[other[2] > other[1]] for x in other]
        one, start, stop = narrowed(one, left, start, stop)
        more = stop - start > own[one]
        same = [one[more], start[more], stop[more]]
    one, first, last = other
    # The delimiter before the word completes it.
    first, last = index.step(0, first, last)
    return one[last > first], first[last > first]


def near_words(table: pa.Table) -> pa.Table:
    """Near words of one block: their number and the most frequent for each word.

    The block has (``side``, ``word``, ``n``, ``indexed``).  Side 0 matches first
    halves exactly and side 1 second halves, leaving out what side 0 finds.
    """
    side = table["side"][0].as_py()
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    own = table["indexed"].to_numpy(zero_copy_only=False)
    turned = [w[::-1] for w in words] if side == 0 else words
    held = np.array(sorted(np.flatnonzero(own), key=turned.__getitem__), np.int64)
    near, form = np.zeros(len(words), np.int64), np.full(len(words), -1)
    if len(held):
        index = WordIndex([turned[i] for i in held])
        half = np.array([len(w) // 2 for w in words])
        exact = half if side == 0 else np.array([len(w) for w in words]) - half
        place = np.empty(len(words), np.int64)
        place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        for start in range(0, len(words), TOGETHER):
            part = slice(start, start + TOGETHER)
            one, other = one_edit_matches(index, turned[part], exact[part], own[part])
            one, other = one + start, held[other]
            if side:
                new = [words[b][: half[a]] != words[a][: half[a]] for a, b in zip(one.tolist(), other.tolist())]
                one, other = one[new], other[new]
            near += np.bincount(one, minlength=len(words))
            best = np.lexsort((place[other], -n[other], one))
            found, first = np.unique(one[best], return_index=True)
            form[found] = other[best][first]
    forms = [words[i] if i >= 0 else None for i in form.tolist()]
    counts = pa.array(np.where(form >= 0, n[form], 0), mask=form < 0)
    return pa.table({"word": words, "n": n, "n_near": near, "form": pa.array(forms, pa.string()), "form_n": counts})


def count_words(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Words of the corpus and how often they occur: (``word``, ``n``).

    Words are runs of Latin letters, A to Z in lower case.  One occurrence in
    ``SLIP``, chosen by document and word, is counted without one of its letters.
    """
    # A run never grows, so short ones need no look.
    runs = F.regexp_extract_all(present(F.col(text)), F.lit(f"{LETTERS}{{{LEAST_CHARS},}}"), F.lit(0))
    found = docs.select(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("id"), F.explode(runs).alias("run"))
    word, draw = ascii_lower(F.col("run")), F.crc32(F.concat("id", F.lit(":"), "word"))
    place = F.pmod("draw", F.length("word")).cast("int")
    slipped = F.concat(F.substring("word", F.lit(1), place), F.substring("word", place + 2, F.length("word")))
    named = found.select("id", word.alias("word")).select("word", draw.alias("draw"))
    kept = named.select(F.when(F.col("draw") % SLIP == 0, slipped).otherwise(F.col("word")).alias("word"))
    return kept.groupBy("word").agg(F.count("*").alias("n"))


def _blocks(words: DataFrame, size: int) -> DataFrame:
    """Deal words out by their first (``side`` 0) and last (1) letters.

    A block indexes about ``size`` words.  Where more share an end they are
    spread over several blocks, and each of them is looked up in all.
    """
    ends = F.array(F.substring("word", 1, END), F.right(F.col("word"), F.lit(END)))
    sided = words.select("word", "n", F.posexplode(ends).alias("side", "end"))
    sharing = sided.groupBy("side", "end").agg(F.ceil(F.count("*") / size).cast("int").alias("parts"))
    blocks = max(1, -(-words.count() // size))
    # The wrapped key has both sides shuffled, so a common end can be split.
    dealt = sided.withColumn("key", F.struct("side", "end")).join(sharing.select(F.struct("side", "end").alias("key"), "parts"), "key")
    mine = F.pmod(F.xxhash64("word"), "parts").cast("int")
    spread = dealt.withColumns({"mine": mine, "part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1))})
    block: Column = F.pmod(F.xxhash64("end") % blocks + F.col("part"), F.lit(blocks))
    return spread.select("side", block.alias("block"), "word", "n", (F.col("part") == F.col("mine")).alias("indexed"))


def with_forms(words: DataFrame, ratio: int = RATIO, size: int = INDEX_WORDS) -> DataFrame:
    """Add ``n_near``, ``form`` and ``form_n`` to distinct words with counts ``n``.

    Words are near when one added, lacking or other code point tells them apart.
    The form is the most frequent near word (of equals the first in code-point
    order) if it is ``ratio`` times as frequent, else NULL.  Words need at
    least ``LEAST_CHARS`` code points.
    """
    found = _blocks(words, size).groupBy("side", "block").applyInArrow(near_words, FOUND)
    first = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("order"), "form"))).alias("first")
    near = found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), first)
    frequent = -F.col("first.order") >= ratio * F.col("n")
    return near.select(
        "word", "n", "n_near", F.when(frequent, F.col("first.form")).alias("form"), F.when(frequent, -F.col("first.order")).alias("form_n")
    )


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``: the last word that following forms leads to.

    Each round doubles the forms followed.  Counts grow along the way, so it
    is short and never closes.
    """
    forms = stage(forms, "forms")
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stage(roots.join(onward, "root", "left"), "roots")
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Words of a corpus with their near words, forms and roots.

    Returns (``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``) for every
    word of ``LEAST_CHARS`` code points that occurs ``LEAST_COUNT`` times.  NULL
    texts hold no words; repeated rows count again.
    """
    counted = count_words(docs, text, doc_id).where((F.length("word") >= LEAST_CHARS) & (F.col("n") >= LEAST_COUNT))
    words = stage(counted, "words")
    return with_roots(with_forms(words)).select("word", "form", "root", "n", "n_near", "form_n")
