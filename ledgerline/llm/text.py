"""Text rules the operators share, as column expressions.

White space is the six ASCII characters from tab to carriage return and the
space; letter case is folded for A to Z only, so every other code point is
compared as it is.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
# Prefix sums work in blocks of this many elements.
BLOCK = 256


def present(text: Column) -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """The text with A to Z in lower case and all else unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def without_spaces(text: Column) -> Column:
    """The text with every ASCII white-space character deleted."""
    return F.translate(text, SPACES, "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once however often it is used."""
    return F.get(F.transform(F.array(value), body), 0)


def _running(values: Column) -> Column:
    """Running sums of a short array of longs."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<long>").alias("sums"))

    def add(state: Column, value: Column) -> Column:
        total = state["total"] + value
        return F.struct(total.alias("total"), F.concat(state["sums"], F.array(total)).alias("sums"))

    return F.aggregate(values, start, add, lambda state: state["sums"])


def prefix_sums(values: Column) -> Column:
    """Running sums of an array of longs of any length.

    Appending to an array copies it, so one fold over n elements would cost
    n squared; folding blocks and then the blocks' totals keeps a document
    with a hundred thousand matches cheap.
    """
    zero = F.lit(0).cast("long")

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.coalesce(F.get(b, F.size(b) - 1), zero))
        before = F.concat(F.array(zero), _running(totals))
        return F.flatten(
            F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), lambda b, add: F.transform(b, lambda v: v + add))
        )

    def blocks(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda start: _running(F.slice(whole, start, F.lit(BLOCK))))

    return let(let(values, blocks), joined)


def matches(text: Column, pattern: str | Column, context: int = 0) -> Column:
    """All leftmost non-overlapping matches with their places.

    Returns an array of (start, end, hit, before) in text order; places count
    code points from 0, the end is exclusive, and ``before`` holds the last
    ``context`` characters before this match, with each earlier match written
    as ``#``, so the word before a list holds for all of it.  The pieces
    between matches give the places, so ``pattern`` must not match the empty
    text.
    """
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern

    def joined(ends: Column) -> Column:
        def until(end: Column, at: Column) -> Column:
            # Every earlier match adds a character, so ``context`` pieces suffice.
            first = F.greatest(at + 2 - context, F.lit(1))
            return F.right(F.array_join(F.slice(ends, first, at + 2 - first), "#"), F.lit(context))

        return F.transform(ends, until)

    def placed(found: Column) -> Column:
        gaps, hits = F.slice(found["pieces"], 1, F.size(found["hits"])), found["hits"]
        steps = F.zip_with(gaps, hits, lambda gap, hit: (F.length(gap) + F.length(hit)).cast("long"))
        before = let(F.transform(gaps, lambda gap: F.right(gap, F.lit(context))), joined) if context else F.transform(gaps, lambda _: F.lit(""))
        return F.transform(
            F.arrays_zip(prefix_sums(steps).alias("end"), hits.alias("hit"), before.alias("before")),
            lambda m: F.struct((m["end"] - F.length(m["hit"])).alias("start"), m["end"], m["hit"], m["before"]),
        )

    found = F.struct(F.split(text, regex, -1).alias("pieces"), F.regexp_extract_all(text, regex, F.lit(0)).alias("hits"))
    return let(found, placed)
