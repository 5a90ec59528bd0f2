"""Feed profiles on a few rows with results worked out by hand."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import profiles as P
from ledgerline.operators import validation as V

HEADER = ["transaction_id", "amount", "currency"]
FILES = "file_id long, source_system string, run_id string, business_date date, received_at timestamp_ntz, header_names array<string>"
LINES = "file_id long, line_no long, transaction_id string, amount string, currency string"


@pytest.fixture(scope="module")
def files(spark):
    rows = [
        (1, "shop", "r1", date(2026, 3, 1), datetime(2026, 3, 1, 23), HEADER),  # a Sunday
        (2, "shop", "r2", date(2026, 3, 2), datetime(2026, 3, 2, 1), ["amount"]),
        (3, "shop", "r3", date(2026, 3, 4), datetime(2026, 3, 17, 9), HEADER),
        (4, "bank", "r4", date(2026, 3, 9), datetime(2026, 3, 9, 9), HEADER),
        (5, "bank", "r5", None, datetime(2026, 3, 9, 9), HEADER),
    ]
    return spark.createDataFrame(rows, FILES)


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (1, 1, "a", "10", "EUR"),
        (1, 2, " a ", " 10.0 ", "USD"),
        (1, 3, "b", "nan", "EUR"),
        (1, 4, "b", "NaN", "EUR"),
        (1, 5, "", "1", "EUR"),
        (1, 6, "c", "x", "EUR"),
        (2, 1, "a", "1", "EUR"),
        (2, 2, "a", "2", "EUR"),
        (3, 1, "a", "7", "EUR"),
        (3, 2, "a", "5", "EUR"),
        (3, 3, "a", "7.0", "EUR"),
        (3, 4, "A", "9", "EUR"),
        (4, 1, "a", "x", "EUR"),
    ]
    return spark.createDataFrame(rows, LINES)


def test_days_without_a_usable_file_form_one_gap(files):
    got = [tuple(r) for r in P.missing_business_days(files).collect()]
    assert got == [("shop", date(2026, 3, 2), date(2026, 3, 3), 2)]


def test_amounts_conflict_by_value_within_a_file(files, lines):
    got = [tuple(r) for r in P.duplicate_amount_conflicts(files, lines).collect()]
    assert got == [(3, "a", 3, 7.0, 2, 1)]


def test_reason_shares_are_compared_with_the_last_week_with_rejects(files, lines):
    got = sorted(tuple(r) for r in P.reject_reason_shift(files, lines).collect())
    weeks = ("shop", date(2026, 3, 16), date(2026, 2, 23))
    assert got == [
        (*weeks, "duplicate_transaction_id", 1.0, 0.5, 0.5),
        (*weeks, "invalid_amount", 0.0, 0.25, -0.25),
        (*weeks, "invalid_transaction_id", 0.0, 0.25, -0.25),
    ]


def test_stored_rows_count_in_the_month_of_the_first_start(spark, files):
    stored = spark.createDataFrame([("r1",), ("r1",), ("r4",), ("old",), ("lost",)], "run_id string")
    starts = [("old", datetime(2026, 1, 31, 23, 59)), ("old", datetime(2026, 3, 1)), ("r4", datetime(2026, 1, 5))]
    log = spark.createDataFrame(starts, "run_id string, started_at timestamp_ntz")
    got = {tuple(r) for r in P.store_growth_by_month(stored, stored.where("run_id = 'r1'"), files, log).collect()}
    assert got == {(date(2026, 1, 1), 2, 0), (date(2026, 3, 1), 2, 2), (None, 1, 0)}


def test_ids_are_dealt_out_in_proportion_to_the_lines(spark, monkeypatch):
    header = ["transaction_id", "amount", "currency"]
    files = spark.createDataFrame([(1, "r", header)], "file_id long, run_id string, header_names array<string>").withColumn(
        "received_at", F.lit("2026-03-01 08:00:00").cast("timestamp_ntz")
    )
    lines = spark.range(100).select(
        (F.col("id") % 1 + 1).alias("file_id"), F.col("id").alias("line_no"),
        F.when(F.col("id") == 99, "T5").otherwise(F.concat(F.lit("t"), "id")).alias("transaction_id"),
        F.lit("1").alias("amount"), F.lit("usd").alias("currency"),
    )
    monkeypatch.setattr(V, "LINES_PER_PART", 5)
    assert V.parts_for(lines) == 20
    ids = V.clean_ids(files, lines, 20, folded=True)
    plan = ids._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(file_id#\d+L, id_folded#\d+, 20\)", plan), plan
    found = P.id_variant_collisions(ids)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(r.id_folded, r.variants, r.lines) for r in found.collect()] == [("t5", 2, 2)]
