"""Sentence pieces as the shortest path through a finite-state transducer.

Text becomes a chain of characters after the normaliser (a leading space, and
spaces written as a visible mark).  The vocabulary adds an arc for every piece
that spells out characters there, and byte arcs for characters that no piece
has.  Weights are tropical: a path's weight is the sum of its arcs', and the
lightest path wins.  An arc is free if the vocabulary's merge rules leave it
standing beside the arc before it, and infinitely heavy if they would join the
two differently; one path of finite weight remains, and it is the encoding the
vocabulary's models expect.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import repeat
from math import inf

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import present

MARK = "▁"  # stands for a space inside pieces
# Pairs of pieces and heads a task remembers before it starts afresh.
REMEMBERED = 1 << 19
# Words a task remembers before it lets go of those it met only once.
WORDS = 1 << 17
# Characters by which the lengths of possible pieces are looked up.
HEAD = 4
# Letters that most vocabularies never join with other characters.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
# Longest words whose paths are found many at a time.
LONGEST = 48
# Characters of text a task encodes at a time, to bound memory.
CHARACTERS = 1 << 18
# Slots of the tables that are looked up many keys at a time.
SLOT_BITS = 20

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def load_vocabulary(path: str) -> tuple[list[str], list[float]]:
    """Pieces and merge scores by id, from a model file with byte fallback.

    Control pieces are left out by an empty text.  Only models that change
    nothing but spaces are supported.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if model.normalize("ﬁ  A ") != f"{MARK}ﬁ{MARK}{MARK}A{MARK}":
        raise ValueError("the model's normaliser changes more than spaces")
    ids = range(len(model))
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
    return ["" if special[i] else model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids]


def _slots(keys: np.ndarray, level: int = 0) -> np.ndarray:
    """A slot for each key, spread by a multiplication that wraps around."""
    factor = np.uint64(pow(0x9E3779B97F4A7C15, level + 1, 1 << 64))
    return (keys.view(np.uint64) * factor >> np.uint64(64 - SLOT_BITS)).view(np.int64)


class KeyTable:
    """Finds many whole numbers at a time among a fixed set of them."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.levels = np.append(keys, -1), []
        left = np.arange(len(keys))
        # A key whose slot another one took goes to the next level.
        while len(left):
            level = np.full(1 << SLOT_BITS, -1, np.int32)
            slots = _slots(keys[left], len(self.levels))
            level[slots] = left
            self.levels.append(level)
            left = left[level[slots] != left]

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Each wanted key's place in the set, or -1."""
        found = np.full(len(wanted), -1, np.int64)
        open_ = np.arange(len(wanted))
        for number, level in enumerate(self.levels):
            place = level[_slots(wanted[open_], number)]
            hit = self.keys[place] == wanted[open_]
            found[open_[hit]] = place[hit]
            # An empty slot ends the search: no key was ever turned away there.
            open_ = open_[~hit & (place >= 0)]
        return found


class PathFinder:
    """Shortest paths of many words at a time.

    The pieces form a tree of characters.  All words walk it from all their
    characters at once, which gives every arc; then the free arc into each
    place is picked, place by place from the left, in all words together.
    """

    def __init__(self, ids: dict[str, int], stands: Callable[[str, str], bool]):
        self.stands, self.names = stands, {i: p for p, i in ids.items()} | {-1: ""}
        nodes, steps = {"": 0}, []
        for piece in ids:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    nodes[piece[:end]] = len(nodes)
                    steps.append(nodes[piece[: end - 1]] << 21 | ord(piece[end - 1]))
        # Step i leads to node i + 1.
        self.steps = KeyTable(np.array(steps, np.int64))
        self.piece = np.array([ids.get(prefix, -1) for prefix in nodes], np.int64)
        self.joints = np.full(1 << SLOT_BITS, -1, np.int64)
        self.free = np.zeros(1 << SLOT_BITS, bool)

    def _arcs(self, chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece in the words: its first character, its last, its id."""
        start, node, found = np.arange(len(chars)), np.zeros(len(chars), np.int64), []
        at = start
        while len(at):
            node = self.steps.find(node << 21 | chars[at]) + 1
            alive = node > 0
            start, at, node = start[alive], at[alive], node[alive]
            piece = self.piece[node]
            full = piece >= 0
            found.append((start[full], at[full], piece[full]))
            inside = at + 1 < ends[start]
            start, at, node = start[inside], at[inside] + 1, node[inside]
        return tuple(map(np.concatenate, zip(*found)))

    def _joined(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each piece is free after the one before it (-1 at the start).

        Answers are remembered, the latest one in each slot.
        """
        keys = (before + 1) << 32 | piece
        slots = _slots(keys)
        free, new = self.free[slots], np.flatnonzero(self.joints[slots] != keys)
        if len(new):
            pairs, which = np.unique(keys[new], return_inverse=True)
            names = self.names
            told = np.array([self.stands(names[(k >> 32) - 1], names[k & 0xFFFFFFFF]) for k in pairs.tolist()])
            free[new] = told[which]
            slots = _slots(pairs)
            self.joints[slots] = pairs
            # Of pairs in one slot, the answer must be that of the pair kept.
            kept = self.joints[slots] == pairs
            self.free[slots[kept]] = told[kept]
        return free

    def paths(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words' piece ids in a row, and how many each word has.

        Each character must be a piece.
        """
        if not words:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        size = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(size)
        first = np.repeat(ends - size, size)
        start, last, piece = self._arcs(chars, np.repeat(ends, size))
        place = (last - first[last]).astype(np.int16)
        order = np.argsort(place, kind="stable")
        start, last, piece = start[order], last[order], piece[order]
        # The piece that ends at each character on the free path to it, and
        # the character before that piece.
        chosen, back = np.full(len(chars), -1), np.full(len(chars), -1)
        for arcs in np.split(np.arange(len(order)), np.cumsum(np.bincount(place))[:-1]):
            begin, end, ids = start[arcs], last[arcs], piece[arcs]
            before = np.where(begin == first[begin], -1, chosen[begin - 1])
            free = self._joined(before, ids)
            chosen[end[free]], back[end[free]] = ids[free], begin[free] - 1
        used, at, begins = np.zeros(len(chars), bool), ends - 1, ends - size
        while len(at):
            used[at] = True
            at = back[at]
            inside = at >= begins
            at, begins = at[inside], begins[inside]
        return chosen[used], np.add.reduceat(used, ends - size, dtype=np.int64)


class PieceTransducer:
    """Encodes and decodes text with one vocabulary."""

    def __init__(self, pieces: Sequence[str], scores: Sequence[float]):
        named = {p: i for i, p in enumerate(pieces) if p}
        self.bytes = [named.get(f"<0x{b:02X}>") for b in range(256)]
        if None in self.bytes:
            raise ValueError("the vocabulary has no byte pieces")
        self.byte_of = {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.ids = {p: i for p, i in named.items() if i not in self.byte_of}
        self.score = {p: scores[i] for p, i in self.ids.items()}
        self.spelled = [self.byte_of.get(i) or p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        # Lengths of the longer pieces by their first HEAD characters.
        self.longer: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > HEAD:
                self.longer.setdefault(piece[:HEAD], set()).add(len(piece))
        self.lengths: dict[str, list[int]] = {}
        # No piece crosses from a word into the next space or over a line
        # end, so the chain can be cut there; else a text is one word.
        self.free = not any(re.search(f"[^{MARK}]{MARK}|\n", p) for p in self.ids)
        self.words = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n" if self.free else "(?s:.+)")
        # Nor may a piece join letters with digits or signs; then a word is cut
        # there too, so it is found once whatever stands around it.
        other = f"[^{LETTERS}{MARK}\n]"
        if self.free and not any(re.search(f"[{LETTERS}]{other}|{other}[{LETTERS}]", p) for p in self.ids):
            self.words = re.compile(f"{MARK}*(?:[{LETTERS}]+|{other}+)|{MARK}+|\n")
        self._forget()
        self.joints: dict[tuple[str, str], bool] = {}
        self.built: dict[str, list[tuple[float, str, str]] | None] = {}
        self.finder = PathFinder(self.ids, self.stands)
        self.plain = re.compile(f"[{re.escape(''.join(p for p in self.ids if len(p) == 1))}]{{1,{LONGEST}}}")

    def merges(self, piece: str) -> list[tuple[float, str, str]] | None:
        """How the merge rules build a piece from characters, step by step.

        Best score first, then leftmost.  Each step has the score of the merge
        to come and the outermost parts so far; the last one's is minus
        infinity.  None if the rules never build the piece.
        """
        parts, steps = list(piece), []
        while len(parts) > 1:
            pairs = [(-self.score[p], i) for i, p in enumerate(map("".join, zip(parts, parts[1:]))) if p in self.score]
            if not pairs:
                return None
            cost, at = min(pairs)
            steps.append((-cost, parts[0], parts[-1]))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [*steps, (-inf, piece, piece)]

    def stands(self, before: str, piece: str) -> bool:
        """Whether the arc ``piece`` is free after ``before`` ("" at the start).

        Both pieces grow side by side in the order of their merges; the arc is
        not free if a merge across the joint comes first at some point.
        """
        if piece not in self.built:
            self.built[piece] = self.merges(piece)
        left, right = self.built[before] if before else [], self.built[piece]
        if not left or right is None:
            return right is not None
        i = j = 0
        while True:
            (ours, _, edge), (theirs, start, _) = left[i], right[j]
            across = self.score.get(edge + start, -inf)
            if across > ours and across >= theirs:
                return False
            if ours == theirs == -inf:
                return True
            if ours >= theirs:
                i += 1
            else:
                j += 1

    def joined(self, before: str, piece: str) -> bool:
        """:meth:`stands`, remembered."""
        if len(self.joints) >= 2 * REMEMBERED:
            self.joints.clear()
        free = self.joints[before, piece] = self.stands(before, piece)
        return free

    def arcs(self, head: str) -> list[int]:
        """Lengths that an arc can have where ``head`` comes next, longest first.

        Below ``HEAD`` characters, ``head`` is all that is left of the word.  A
        single character always has an arc, by its bytes if need be.
        """
        if len(self.lengths) >= REMEMBERED:
            self.lengths.clear()
        short = [n for n in range(len(head), 0, -1) if n == 1 or head[:n] in self.ids]
        found = self.lengths[head] = sorted(self.longer.get(head, ()), reverse=True) + short
        return found

    def shortest_path(self, word: str) -> list[str]:
        """The pieces on the lightest path through the word.

        Free arcs are followed depth first, longest first, so the first path
        to reach the end weighs nothing.  Each beginning of the word has one
        free path at most; a place that leads nowhere is not entered again.
        """
        path, at, size, before = [], 0, len(word), ""
        closed: set[int] = set()
        ids, joints, joined, lengths = self.ids, self.joints, self.joined, self.lengths
        while at < size:
            head = word[at : at + HEAD]
            for length in lengths.get(head) or self.arcs(head):
                end = at + length
                piece = word[at:end]
                if length > HEAD and (end > size or piece not in ids) or end in closed:
                    continue
                free = joints.get((before, piece))
                if free or free is None and joined(before, piece):
                    path.append(piece)
                    at, before = end, piece
                    break
            else:
                closed.add(at)
                at -= len(path.pop())
                before = path[-1] if path else ""
        return path

    def _forget(self) -> None:
        """Start with no word known."""
        # Known words by number; word n has the ids from stops[n] to stops[n + 1].
        self.known: dict[str, int] = {}
        self.pool, self.stops = np.empty(0, np.int32), np.zeros(1, np.int64)
        # Whether each word was met again after the texts that brought it.
        self.again = np.zeros(0, bool)

    def _spell(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words in a row, and where each word's begin and end."""
        begin = self.stops[numbers]
        size = self.stops[numbers + 1] - begin
        ends = np.cumsum(np.append(0, size))
        return self.pool[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])], ends

    def _let_go(self) -> None:
        """Keep only words that were met again; none if these are too many.

        Most words of a large corpus are numbers, names and misspellings that
        never return, so the common ones stay known in little memory.
        """
        kept = np.flatnonzero(self.again)
        if len(kept) > WORDS // 2:
            return self._forget()
        words = list(self.known)
        self.pool, self.stops = self._spell(kept)
        self.known = {words[i]: number for number, i in enumerate(kept.tolist())}
        self.again = np.zeros(len(kept), bool)

    def _word_ids(self, word: str) -> list[int]:
        ids: list[int] = []
        for piece in self.shortest_path(word):
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")]
        return ids

    def _learn(self, words: Iterable[str]) -> None:
        """Find and remember the ids of new words."""
        plain, other = [], []
        for word in words:
            (plain if self.plain.fullmatch(word) else other).append(word)
        ids, sizes = self.finder.paths(plain)
        single = [self._word_ids(word) for word in other]
        self.pool = np.concatenate([self.pool, ids, *single]).astype(np.int32)
        sizes = np.concatenate([sizes, [len(found) for found in single]]).astype(np.int64)
        self.stops = np.concatenate([self.stops, self.stops[-1] + np.cumsum(sizes)])
        self.known.update(zip(plain + other, range(len(self.known), len(self.stops))))
        self.again = np.append(self.again, np.zeros(len(sizes), bool))

    def _words(self, text: str) -> list[str]:
        """The parts of the normalised text that no piece reaches across."""
        if not text:
            return []
        return self.words.findall(MARK + text.replace(" ", MARK))

    def encode_all(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Piece ids of each text; none for an empty one."""
        words, counts = [], [0]
        for text in texts:
            words += self._words(text)
            counts.append(len(words))
        if len(self.known) >= WORDS:
            self._let_go()
        numbers = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        self.again[numbers[numbers >= 0]] = True
        new = np.flatnonzero(numbers < 0)
        if len(new):
            unknown = [words[i] for i in new.tolist()]
            self._learn(dict.fromkeys(unknown))
            numbers[new] = [self.known[word] for word in unknown]
        ids, ends = self._spell(numbers)
        return np.split(ids, ends[counts[1:-1]])[: len(texts)]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of one text."""
        return self.encode_all([text])[0]

    def decode(self, ids: Sequence[int]) -> str:
        """The text of piece ids, without the normaliser's leading space."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def _shared(docs: DataFrame, vocabulary: tuple[list[str], list[float]]) -> Callable[[], PieceTransducer]:
    """Send the vocabulary to each executor once; tasks build the machine from it.

    A Python worker keeps a broadcast value between tasks, so words
    that one task has encoded are known to the next.
    """
    held = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})

    def machine() -> PieceTransducer:
        if "machine" not in held.value:
            held.value["machine"] = PieceTransducer(*held.value["vocabulary"])
        return held.value["machine"]

    return machine


def _portions(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in order, some at a time, by their characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= CHARACTERS:
            yield held
            held, size = [], 0
    yield held


def encode_documents(docs: DataFrame, vocabulary: tuple[list[str], list[float]], text: str = "text") -> DataFrame:
    """Add ``piece_ids``, the whole text's pieces; NULL counts as empty."""
    machine = _shared(docs, vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = []
        for some in _portions(t.as_py() or "" for t in texts):
            found += machine().encode_all(some)
        offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *found])))

    return docs.withColumn("piece_ids", encode(F.col(text)))


def decode_documents(docs: DataFrame, vocabulary: tuple[list[str], list[float]], text: str = "decoded") -> DataFrame:
    """Add the text that ``piece_ids`` spell; NULL ids give the empty text."""
    machine = _shared(docs, vocabulary)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([machine().decode(row.values.to_numpy().tolist()) if row.is_valid else "" for row in ids], pa.string())

    return docs.withColumn(text, decode("piece_ids"))


def piece_report(docs: DataFrame, vocabulary: tuple[list[str], list[float]]) -> DataFrame:
    """Every document's pieces, and whether decoding them gives its text back.

    The mark that stands for a space decodes to a space.
    """
    coded = decode_documents(encode_documents(docs.select("doc_id", "text"), vocabulary), vocabulary)
    same = F.col("decoded") == F.translate(present(F.col("text")), MARK, " ")
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", same.alias("round_trip"))
