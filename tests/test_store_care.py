"""Jobs over whole stores and comparisons of deliveries, by hand and against SQL."""

from __future__ import annotations

import random
from collections import Counter
from statistics import median

import pytest
from ledgerline.operators import deliveries as D
from ledgerline.operators import loading as L
from ledgerline.plans.loads import new_store
from ledgerline.sources.tables import clean_history, reject_history


def as_counts(*tables) -> Counter:
    return Counter(repr(tuple(r)) for df in tables for r in df.collect())


def opened(spark, folder) -> L.Store:
    return L.open_store(spark, new_store(spark, "care"), clean_history(spark, folder), reject_history(spark, folder))


def test_overlaps_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    files = {f: {(f"t{draw.randrange(12 if f % 3 else 40)}", 1.0) for _ in range(draw.randrange(1, 14))} | {("0", 0.0)} for f in range(40)}
    rows = [(f, f // 2, t, a, "EUR") for f, held in files.items() for t, a in held]
    clean = spark.createDataFrame(rows, "file_id long, received_at long, transaction_id string, amount double, currency string")
    expected = {
        (f, e, len(files[f] & files[e])) for f in files for e in range(f) if len(files[f] & files[e]) / len(files[f]) >= 0.5
    }
    assert {tuple(r)[:3] for r in D.overlapping_files(clean).collect()} == expected


def test_medians_are_exact(spark):
    draw = random.Random(7)
    groups = {k: [round(draw.gauss(0, 50), draw.randrange(3)) for _ in range(n)] for k, n in enumerate([*range(1, 30), 999, 5000])}
    groups[99] = [3.0] * 700 + [9.0] * 700
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k long, v double")
    got = {r.k: (r.row_count, r.median) for r in D.exact_medians(rows, ("k",), "v").collect()}
    assert got == {k: (len(v), pytest.approx(median(v))) for k, v in groups.items()}
