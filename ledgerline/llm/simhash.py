"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the document's shingle
hashes, so copies with small edits differ in few bits.  Finding all pairs
within a few bits works on an embedding: the fingerprint is cut into two-bit
segments and each segment replaced by its number of set bits.  The Manhattan
distance of two such vectors never exceeds the number of differing bits, so
a range join on a grid of the vectors finds every pair, and the fingerprints
themselves are then compared exactly.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.graph import connected_components
from ledgerline.llm.staging import first_of_each, stage

SEED = 42
FIELDS = 0x55555555  # the low bit of each two-bit segment of half a fingerprint
# Most fingerprints one comparison task takes from a grid cell at a time.
CELL_BLOCK = 4096
# Shingle hashes whose bits are counted at a time, to bound memory.
HASHES = 1 << 16

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fingerprint(text: str | None, words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of one text.

    Shingles are runs of ``words`` white-space separated words, repeats
    included; a shorter text is one shingle, a text without words gives 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    size = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(size + 1) - 1
    n = max(len(tokens) - words + 1, 1)
    starts, ends = (ends - size)[:n], ends[-n:]
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, HASHES):
        spans = zip(starts[at : at + HASHES].tolist(), ends[at : at + HASHES].tolist())
        hashes = np.array([digest(joined[i:j], SEED) for i, j in spans], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str = "text", words: int = 3) -> DataFrame:
    """Add ``simhash``, the fingerprint's 64 bits as a signed long.

    A NULL text counts as empty.  An existing ``simhash`` column is replaced.
    """

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((fingerprint(t.as_py(), words) for t in texts), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return docs.withColumn("simhash", of_texts(F.col(text)))


def _cells(prints: DataFrame, radius: int) -> DataFrame:
    """Place each fingerprint in the grid cells where its partners can be.

    With ``radius`` up to 3, one half of the two vectors is at most 1 apart.
    A half is one grid point of 16 coordinates.  Points 1 apart have sums of
    opposite parity, so only points of odd sum also visit their neighbours.
    """
    if not 0 <= radius <= 3:
        raise ValueError("the grid join covers 0 to 3 differing bits")
    halves = []
    for half, bits in enumerate((F.shiftrightunsigned("simhash", 32), F.col("simhash").bitwiseAND(0xFFFFFFFF))):
        point = bits.bitwiseAND(FIELDS) + F.shiftright(bits, 1).bitwiseAND(FIELDS)
        neighbours = []
        for segment in range(16):
            step = 1 << (2 * segment)
            count = F.shiftright(point, 2 * segment).bitwiseAND(3)
            neighbours += [F.when(count < 2, point + step), F.when(count > 0, point - step)]
        visits = F.when(F.bit_count(bits) % 2 == 1, F.array_compact(F.array(point, *neighbours))).otherwise(F.array(point))
        halves.append(F.transform(visits, lambda cell: cell * 2 + half))
    return prints.select("simhash", F.explode(F.concat(*halves)).alias("cell"))


def _spread(cells: DataFrame) -> DataFrame:
    """Split cells with very many fingerprints over several tasks.

    Such a cell's fingerprints are dealt into blocks, and each pair of blocks
    becomes a group of its own, so every pair still meets once.
    """
    crowded = cells.groupBy("cell").count().where(F.col("count") > CELL_BLOCK)
    crowded = crowded.select("cell", F.ceil(F.col("count") / CELL_BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("simhash"), F.col("blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.least(block, other) * F.col("blocks") + F.greatest(block, other),
    )
    placed = cells.join(crowded, "cell", "left")
    pair = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs))
    return placed.select("cell", "simhash", pair.alias("pair"))


def _forest(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect a group's fingerprints as all its close pairs do.

    Compares all pairs but returns fewer links than fingerprints: each
    member of a linked set points at the set's first member.
    """
    root = np.arange(len(prints))
    for at in range(0, len(prints), 256):
        near = np.bitwise_count(prints[at : at + 256, None] ^ prints[None, :]) <= radius
        for row in np.flatnonzero(near.sum(axis=1) > 1):
            met = np.unique(root[near[row]])
            if len(met) > 1:
                root[np.isin(root, met[1:])] = met[0]
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def _links(batches, radius: int):
    """Compare the fingerprints of each group; groups arrive in order."""
    held = np.empty((3, 0), np.int64)
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(rows: np.ndarray) -> pa.RecordBatch:
        change = np.flatnonzero(np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)) + 1
        starts = np.concatenate([[0], change])
        sizes = np.diff(np.append(starts, rows.shape[1]))
        prints, found = rows[2].view(np.uint64), [(np.empty(0, np.uint64),) * 2]
        small = np.repeat(np.where(sizes <= 16, sizes, 0), sizes)
        place = np.arange(rows.shape[1]) - np.repeat(starts, sizes)
        for step in range(1, 16):
            first = np.flatnonzero(place + step < small)
            close = first[np.bitwise_count(prints[first] ^ prints[first + step]) <= radius]
            found.append((prints[close], prints[close + step]))
        found += [_forest(prints[s : s + n], radius) for s, n in zip(starts, sizes) if n > 16]
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=schema)

    for batch in batches:
        rows = np.concatenate([held, np.stack([batch.column(i).to_numpy() for i in range(3)])], axis=1)
        if not rows.shape[1]:
            continue
        last = np.flatnonzero(np.any(rows[:2] != rows[:2, -1:], axis=0))
        cut = last[-1] + 1 if len(last) else 0
        held = rows[:, cut:]
        if cut:
            yield compare(rows[:, :cut])
    if held.shape[1]:
        yield compare(held)


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``radius`` bits.

    ``prints`` has one row per distinct ``simhash``.  Not every close pair is
    listed, but two fingerprints are connected by links exactly when a chain
    of close pairs connects them.
    """
    groups = _spread(_cells(prints, radius))
    dealt = groups.repartition("cell", "pair").sortWithinPartitions("cell", "pair")
    return dealt.select("cell", "pair", "simhash").mapInArrow(lambda b: _links(b, radius), "a long, b long")


def fingerprint_groups(docs: DataFrame, radius: int = 3, doc_id: str = "doc_id") -> DataFrame:
    """The near-duplicate group of every fingerprint in ``docs``, written and reread.

    Returns ``simhash``, ``component_key``, ``component_id`` and ``members``, the
    number of rows in the group.
    """
    counted = docs.groupBy("simhash").agg(F.min(doc_id).alias("least"), F.count("*").alias("rows"))
    prints = stage(counted, "fingerprints")
    linked = connected_components(fingerprint_links(prints.select("simhash"), radius))
    keyed = prints.join(linked, prints.simhash == linked.node, "left").select(
        "simhash", "least", "rows", F.coalesce("component", "simhash").alias("component_key")
    )
    ids = keyed.groupBy("component_key").agg(F.min("least").alias("component_id"), F.sum("rows").alias("members"))
    return stage(keyed.join(ids, "component_key").select("simhash", "component_key", "component_id", "members"), "groups")


def group_near_duplicates(docs: DataFrame, radius: int = 3, doc_id: str = "doc_id") -> DataFrame:
    """Give every document the group of near copies it belongs to.

    ``docs`` carries ``simhash`` from :func:`with_fingerprint` and should be
    a written table, since it is read twice.  Adds ``component_id``, the
    smallest document id reachable over links of at most ``radius`` differing
    bits, and ``component_key``, the group's smallest fingerprint.  Equal
    texts, repeated rows and texts without words link like any others; a
    group whose ids are all NULL has a NULL ``component_id``.
    """
    groups = fingerprint_groups(docs, radius, doc_id).drop("members")
    return docs.drop("component_key", "component_id").join(groups, "simhash")


def drop_near_duplicates(docs: DataFrame, radius: int = 3, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Leave one document of every near-duplicate group, with the input's columns.

    The one with the smallest id stays; where that id stands in several rows
    of the group, or no row has one, any one of them.  Only documents with near
    copies are compared; all others pass through where they are, or are shuffled
    once where the near copies are too many to broadcast their fingerprints.
    """
    row = F.struct(*docs.columns).alias("_row")
    marked = stage(with_fingerprint(docs.select(row, F.col(text).alias("_text")), "_text").drop("_text"), "simhash")
    marked = marked.where("simhash IS NOT NULL")
    groups = fingerprint_groups(marked.select("simhash", F.col("_row")[doc_id].alias("_id")), radius, "_id")
    crowded = stage(groups.where("members > 1").select("simhash", "component_key"), "crowded")
    alone = marked.join(crowded, "simhash", "left_anti").select("_row.*")
    near = marked.join(crowded, "simhash").select("component_key", "_row")
    first = first_of_each(near, F.col("component_key"), F.col("_row")[doc_id])
    return alone.unionByName(first.select("_row.*"))


def as_hex(bits: Column) -> Column:
    """A signed long's 64 bits as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Fingerprint and group of each document: doc_id, fingerprint, component_id."""
    prints = stage(with_fingerprint(docs.select("doc_id", "text")).drop("text"), "simhash")
    return group_near_duplicates(prints).select("doc_id", as_hex(F.col("simhash")).alias("fingerprint"), "component_id")
