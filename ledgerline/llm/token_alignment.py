"""How the tokens of two vocabularies correspond, over a whole corpus.

Both tokenizers cut the same bytes.  Two tokens are linked where their byte
ranges overlap, and where both end the text falls into groups that translate
into each other.  A first pass finds the distinct linked pairs; a minimal
perfect hash numbers them, so every task can count into a dense vector, and the
vectors are summed as a tree.  A second pass aligns the documents again and
looks up how common each link is.  Both tokenizers cut text between words, so a
word is aligned once for all its occurrences in a piece of the corpus.
"""

from __future__ import annotations

import base64
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage
from ledgerline.llm.text import present

# How byte-level vocabularies of rank files cut text before merging.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Neither tokenizer joins text over a single space between other characters.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
# Bytes of text aligned at a time, to bound memory.
CHUNK = 1 << 23
# Distinct pairs a task holds before it passes their counts on.
HELD_PAIRS = 1 << 20
# Pairs in one lookup table, which takes about 16 bytes for each.
TABLE_PAIRS = 1 << 22

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Tokenizers:
    """File contents of two vocabularies: byte ranks (A) and sentence pieces (B)."""

    ranks: bytes
    pieces: bytes

    @classmethod
    def load(cls, ranks_path: str, pieces_path: str) -> Tokenizers:
        with open(ranks_path, "rb") as ranks, open(pieces_path, "rb") as pieces:
            return cls(ranks.read(), pieces.read())

    def open(self) -> tuple[Vocabulary, Vocabulary]:
        """Both vocabularies, ready to encode."""
        import sentencepiece
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}
        a = tiktoken.Encoding("ranks", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={})
        b = sentencepiece.SentencePieceProcessor(model_proto=self.pieces)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token

        def piece(i: int) -> bytes:
            return bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

        # The pieces' model adds the leading space by itself.
        return (
            Vocabulary(lambda words: [a.encode_ordinary(" " + word) for word in words], tokens),
            Vocabulary(lambda words: b.encode(words, num_threads=1), [piece(i) for i in range(len(b))]),
        )


class Vocabulary:
    """A tokenizer with the bytes of its tokens by id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)

    def spells(self, ids: list[list[int]], words: list[bytes]) -> list[bool]:
        """Which words their tokens spell back; nearly always all of them."""
        if b"".join(map(self.tokens.__getitem__, chain.from_iterable(ids))) == b"".join(words):
            return [True] * len(words)
        return [b"".join(map(self.tokens.__getitem__, found)) == word for found, word in zip(ids, words)]


class Aligned:
    """Links and groups of distinct words, whose tokens lie end to end.

    A word that a tokenizer does not spell back has no tokens and is not
    ``spelled``.
    """

    def __init__(self, words: list[str], a: Vocabulary, b: Vocabulary):
        whole, both = [(" " + word).encode("utf-8", "surrogatepass") for word in words], [a.encode(words), b.encode(words)]
        self.spelled = np.array(a.spells(both[0], whole), bool) & np.array(b.spells(both[1], whole), bool)
        if not self.spelled.all():
            both = [[found if right else [] for found, right in zip(ids, self.spelled)] for ids in both]
        self.n_a, self.n_b = (np.fromiter(map(len, ids), np.int64, len(words)) for ids in both)
        self.a, self.b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in both)
        self.ends_a, self.ends_b = np.cumsum(a.sizes[self.a]), np.cumsum(b.sizes[self.b])
        self.group_ends = np.intersect1d(self.ends_a, self.ends_b, assume_unique=True)
        # Between two neighbouring ends lies one A and one B token: one link.
        self.cuts = np.union1d(self.ends_a, self.ends_b)
        place_a, place_b = (np.searchsorted(ends, self.cuts) for ends in (self.ends_a, self.ends_b))
        self.pairs = self.a[place_a] << 32 | self.b[place_b]
        self.word_ends = np.append(0, self.ends_a)[np.cumsum(self.n_a)]

    def per_word(self, ends: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Sums by word of what stands at ``ends``: a count, or integer weights."""
        sums = np.append(0, np.cumsum(np.ones(len(ends), np.int64) if weights is None else weights))
        return np.diff(np.append(0, sums[np.searchsorted(ends, self.word_ends, "right")]))

    def groups(self) -> list[str]:
        """Each word's groups as ``a1,a2|b1;a3|b2``, ids in decimal."""
        group_a, group_b = (np.searchsorted(self.group_ends, ends) for ends in (self.ends_a, self.ends_b))
        parts = np.empty(len(self.a) + len(self.b), object)
        # A token follows all of its own kind and the other kind's earlier groups.
        for ids, ends, group, place, mark in (
            (self.a, self.ends_a, group_a, np.searchsorted(group_b, group_a), "|"),
            (self.b, self.ends_b, group_b, np.searchsorted(group_a, group_b, "right"), ";"),
        ):
            last = self.group_ends[group] == ends
            known, which = np.unique(ids * 2 + last, return_inverse=True)
            written = np.array([f"{i >> 1}{mark if i & 1 else ','}" for i in known.tolist()], object)
            parts[np.arange(len(ids)) + place] = written[which] if len(ids) else []
        stops = np.cumsum(self.n_a + self.n_b).tolist()
        return ["".join(parts[start:stop])[:-1] for start, stop in zip([0, *stops], stops)]


class AlignedTexts:
    """Texts as sequences of their distinct words, each aligned once.

    Texts that are NULL or empty, or hold a word that is not spelled back, have
    no words.
    """

    def __init__(self, texts: list[str | None], a: Vocabulary, b: Vocabulary):
        held = [BETWEEN_WORDS.split(text) if text else [] for text in texts]
        known: dict[str, int] = {}
        codes = np.fromiter((known.setdefault(word, len(known)) for word in chain.from_iterable(held)), np.int64)
        self.words = Aligned(list(known), a, b)
        sizes = np.array([len(words) for words in held], np.int64)
        wrong = np.append(0, np.cumsum(~self.words.spelled[codes]))
        ends = np.cumsum(sizes)
        good = wrong[ends] == wrong[ends - sizes]
        self.codes = codes[np.repeat(good, sizes)]
        self.ends = np.append(0, np.cumsum(np.where(good, sizes, 0)))

    def sums(self, by_word: np.ndarray) -> np.ndarray:
        """Sums by text of a number that every distinct word has."""
        return np.diff(np.append(0, np.cumsum(by_word[self.codes]))[self.ends])

    def pair_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct linked pairs and how often they occur."""
        repeats = np.bincount(self.codes, minlength=len(self.words.n_a))
        times = np.repeat(repeats, self.words.per_word(self.words.cuts))
        pairs, place = np.unique(self.words.pairs[times > 0], return_inverse=True)
        return pairs, np.bincount(place, times[times > 0], len(pairs)).astype(np.int64)

    def groups(self) -> list[str]:
        written = np.array(self.words.groups(), object)[self.codes].tolist()
        ends = self.ends.tolist()
        return [";".join(written[start:end]) for start, end in zip(ends, ends[1:])]


def _chunks(texts: pa.Array) -> Iterator[slice]:
    """Runs of rows with about ``CHUNK`` bytes of text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + CHUNK, "right")))
        yield slice(start, stop)
        start = stop


def _mixed(keys: np.ndarray, level: int, slots: int) -> np.ndarray:
    """Spread keys over slots, differently at every level."""
    mixed = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(slots)).astype(np.int64)


@dataclass(frozen=True)
class PairNumbers:
    """Minimal perfect hash: numbers distinct integers from 0 without gaps.

    A key that is alone in its slot of a level sets the slot's bit, and its
    number is the count of bits before; the others go on to the next level.
    ``keys`` holds the keys by number, to tell others from them.
    """

    levels: list[tuple[int, np.ndarray, np.ndarray]]
    keys: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PairNumbers:
        numbers, start, left = cls([], np.empty(len(keys), np.int64)), 0, keys
        while len(left):
            slots = 64 * (len(left) // 32 + 1)
            place = _mixed(left, len(numbers.levels), slots)
            alone = np.bincount(place, minlength=slots) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            before = start + np.cumsum(np.append(0, np.bitwise_count(words[:-1]).astype(np.int64)))
            numbers.levels.append((slots, words, before))
            start += int(alone.sum())
            left = left[~alone[place]]
        numbers.keys[numbers._number(keys)] = keys
        return numbers

    def _number(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, (slots, words, before) in enumerate(self.levels):
            place = _mixed(keys[left], level, slots)
            word, bit = words[place >> 6], np.uint64(1) << (place & 63).astype(np.uint64)
            here = (word & bit) != 0
            found[left[here]] = (before[place >> 6] + np.bitwise_count(word & (bit - np.uint64(1))))[here]
            left = left[~here]
        return found

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; -1 for keys that are not among those numbered."""
        found = self._number(keys)
        return np.where((found >= 0) & (self.keys[found] == keys), found, -1) if len(self.keys) else found


def linked_pairs(docs: DataFrame, tokenizers: Tokenizers, text: str = "text") -> DataFrame:
    """Linked pairs (``pair``, A id times 2**32 plus B id) with partial counts ``n``."""
    held = docs.sparkSession.sparkContext.broadcast((tokenizers.ranks, tokenizers.pieces))

    def count(batches):
        vocabularies = Tokenizers(*held.value).open()
        pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for part in _chunks(batch.column(0)):
                new, n = AlignedTexts(batch.column(0)[part].to_pylist(), *vocabularies).pair_counts()
                pairs, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
                if len(pairs) > HELD_PAIRS:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                    pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    return docs.select(text).mapInArrow(count, "pair long, n long")


def count_pairs(partial: DataFrame, numbers: PairNumbers) -> tuple[np.ndarray, np.ndarray]:
    """Sum the pairs' partial counts in dense vectors, as a tree.

    Returns counts by number, and whether a pair is its B token's most common.
    Both end with an entry for unknown pairs, whose number is -1.
    """
    held = partial.sparkSession.sparkContext.broadcast((numbers.levels, numbers.keys))

    def dense(batches):
        known = PairNumbers(*held.value)
        counts = np.zeros(len(known.keys), np.int64)
        for batch in batches:
            at = known(batch.column(0).to_numpy())
            np.add.at(counts, at[at >= 0], batch.column(1).to_numpy()[at >= 0])
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])

    vectors = partial.mapInArrow(dense, "counts binary").rdd.map(lambda row: np.frombuffer(row[0], np.int64))
    counts = vectors.treeAggregate(np.zeros(len(numbers.keys), np.int64), np.add, np.add)
    held.unpersist()
    tokens, which = np.unique(numbers.keys & 0xFFFFFFFF, return_inverse=True)
    top = np.zeros(len(tokens), np.int64)
    np.maximum.at(top, which, counts)
    return np.append(counts, 0), np.append(counts == top[which], False)


def align_documents(
    docs: DataFrame, tokenizers: Tokenizers, text: str = "text", doc_id: str = "doc_id", table_pairs: int = TABLE_PAIRS
) -> DataFrame:
    """Align every document's tokens, in the columns ``ALIGNED``.

    ``groups`` lists the groups as ``a1,a2|b1;a3|b2``.  ``n_best`` counts links
    that are the most common ones of their B token in the corpus, and
    ``count_sum`` adds up all links' counts.  Documents that are NULL or empty,
    or that a tokenizer does not spell back exactly, have no tokens.  Repeated
    rows count again.

    Where the corpus has more than ``table_pairs`` distinct pairs, they are split
    by B token over several tables of bounded size, and each is looked up in a
    pass of its own.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), present(F.col(text)).alias("text"))
    partial = stage(linked_pairs(named, tokenizers), "pairs")
    distinct = stage(partial.select("pair").distinct(), "distinct_pairs")
    tables = max(1, -(-distinct.count() // table_pairs))
    table_of = F.pmod(F.xxhash64(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))), F.lit(tables))
    held = spark.sparkContext.broadcast((tokenizers.ranks, tokenizers.pieces))

    def look_up(table):
        def rows(batches):
            vocabularies = Tokenizers(*held.value).open()
            levels, keys, counts, best = table.value
            known = PairNumbers(levels, keys)
            for batch in batches:
                for part in _chunks(batch.column(1)):
                    found = AlignedTexts(batch.column(1)[part].to_pylist(), *vocabularies)
                    words = found.words
                    at = known(words.pairs)
                    by_word = (
                        words.n_a, words.n_b, words.per_word(words.group_ends), words.per_word(words.cuts),
                        words.per_word(words.cuts, best[at]), words.per_word(words.cuts, counts[at]),
                    )
                    names = [c.split()[0] for c in ALIGNED.split(", ")]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[part], *(pa.array(found.sums(n)) for n in by_word), pa.array(found.groups(), pa.string())], names
                    )

        return rows

    passes = None
    for number in range(tables):
        numbers = PairNumbers.of(distinct.where(table_of == number).toArrow()["pair"].to_numpy())
        counted = count_pairs(partial.where(table_of == number), numbers)
        table = spark.sparkContext.broadcast((numbers.levels, numbers.keys, *counted))
        looked_up = named.mapInArrow(look_up(table), ALIGNED)
        if tables == 1:
            return looked_up
        # A pass is written before the next table is made.
        looked_up = stage(looked_up, "aligned")
        table.unpersist()
        passes = looked_up if passes is None else passes.unionByName(looked_up)
    # Links are split over the passes; rows repeated in the input stay repeated.
    whole = [c.split()[0] for c in ALIGNED.split(", ")]
    sums = [F.sum(c).alias(c) for c in ("n_best", "count_sum")]
    summed = passes.groupBy(*[c for c in whole if c not in ("n_best", "count_sum")]).agg(*sums, (F.count("*") / tables).cast("int").alias("rows"))
    each = [(F.col(c) / F.col("rows")).cast("long").alias(c) if c in ("n_best", "count_sum") else F.col(c) for c in whole]
    return summed.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(*each)


def alignment_report(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Every document's counts and a digest of its groups ('' without tokens)."""
    aligned = align_documents(docs, tokenizers)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
