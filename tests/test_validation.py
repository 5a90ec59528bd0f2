"""Line verdicts, header checks and run ids on small hand-built files."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from ledgerline.operators import validation as V

FILE_DDL = (
    "file_id BIGINT, file_name STRING, source_system STRING, run_id STRING, "
    "business_date DATE, received_at TIMESTAMP_NTZ, header_names ARRAY<STRING>"
)
LINE_DDL = "file_id BIGINT, line_no BIGINT, transaction_id STRING, amount STRING, currency STRING, note STRING"
HEADER = ["transaction_id", "amount", "currency"]
T0 = dt.datetime(2026, 3, 1, 8, 30, 5)


def _files(spark, rows):
    return spark.createDataFrame(rows, FILE_DDL)


def _file(file_id, run_id="run_001", header=HEADER, received=T0):
    return (file_id, f"in/{file_id}.csv", "pos", run_id, dt.date(2026, 3, 1), received, header)


def _verdicts(spark, files, lines):
    judged = V.judged_file_lines(_files(spark, files), spark.createDataFrame(lines, LINE_DDL))
    return {(r.file_id, r.line_no): r.error_reason for r in V.verdicts(judged).collect()}


def test_sample_file_traced_by_hand(spark):
    lines = [
        (1, 1, "t1", "10", "gbp", None),
        (1, 2, "t2", "7", "jpy", None),
        (1, 3, "t2", "7", "jpy", None),
        (1, 4, "", "5", "usd", None),
        (1, 5, "t3", "12x", "eur", None),
    ]
    got = _verdicts(spark, [_file(1)], lines)
    assert got == {
        (1, 1): None,
        (1, 2): None,
        (1, 3): "duplicate_transaction_id",
        (1, 4): "invalid_transaction_id",
        (1, 5): "invalid_amount",
    }


def test_first_failure_wins_and_invalid_rows_never_claim_ids(spark):
    lines = [
        (1, 1, "", "x", "x", None),
        (1, 2, "t1", "x", "x", None),
        (1, 3, "t1", "1", "usd", None),
        (1, 4, "t1", "x", "usd", None),
        (1, 5, "t1", "2", "usd", None),
    ]
    got = _verdicts(spark, [_file(1)], lines)
    assert got == {
        (1, 1): "invalid_transaction_id",
        (1, 2): "invalid_amount",
        (1, 3): None,
        (1, 4): "invalid_amount",
        (1, 5): "duplicate_transaction_id",
    }


def test_ids_compare_stripped_and_case_sensitive(spark):
    lines = [(1, 1, "t1", "1", "usd", None), (1, 2, " t1 ", "1", "usd", None), (1, 3, "T1", "1", "usd", None)]
    got = _verdicts(spark, [_file(1)], lines)
    assert got == {(1, 1): None, (1, 2): "duplicate_transaction_id", (1, 3): None}


def test_files_sharing_a_run_dedupe_per_file_and_failing_files_give_nothing(spark):
    files = [_file(1), _file(2), _file(3, header=["transaction_id", "amount", "Currency"])]
    lines = [(1, 1, "a", "1", "usd", None), (2, 1, "a", "1", "usd", None), (3, 1, "a", "1", None, None)]
    got = _verdicts(spark, files, lines)
    assert got == {(1, 1): None, (2, 1): None}


def test_duplicate_flags_hold_when_one_id_fills_a_file(spark):
    # A placeholder id repeated on most lines, with blanks mixed in.
    lines = [(1, n, "OFFLINE-0" if n % 7 else "", "1", "usd", None) for n in range(1, 3001)]
    got = _verdicts(spark, [_file(1)], lines)
    firsts = [k for k, v in got.items() if v is None]
    assert firsts == [(1, 1)]
    assert sum(v == "duplicate_transaction_id" for v in got.values()) == 3000 - 3000 // 7 - 1
    assert sum(v == "invalid_transaction_id" for v in got.values()) == 3000 // 7


def test_header_status_message(spark):
    files = _files(
        spark,
        [
            _file(1, header=["transaction_id", "amount"]),
            _file(2, header=[]),
            _file(3, header=["amount", " amount", "currency", "transaction_id", "amount"]),
        ],
    )
    rows = {r.file_id: r for r in V.header_status(files).collect()}
    assert rows[1].message == "Missing required CSV headers: ['currency'] (found: ['amount', 'transaction_id'])"
    assert rows[2].missing == ["amount", "currency", "transaction_id"]
    assert rows[2].message.endswith("(found: [])")
    assert rows[3].header_ok and rows[3].message is None


def test_stamp_run_defaults_to_arrival_time(spark):
    files = _files(spark, [_file(1, run_id=None), _file(2, run_id=""), _file(3, run_id=" r ")])
    got = {r.file_id: r.run_id for r in V.stamp_run(files).collect()}
    assert got == {1: "2026-03-01T08:30:05", 2: "2026-03-01T08:30:05", 3: " r "}


def test_rejected_rows_keep_raw_text_and_counts_add_up(spark):
    files = [_file(1), _file(2)]
    lines = [(1, 1, "\tt1 ", "1", None, "note"), (1, 2, "t2", "2", "eur", None)]
    judged = V.judged_file_lines(_files(spark, files), spark.createDataFrame(lines, LINE_DDL))
    rejected = V.rejected_rows(judged).collect()
    assert [(r.transaction_id, r.amount, r.currency, r.error_reason) for r in rejected] == [
        ("\tt1 ", "1", "", "invalid_currency")
    ]
    counts = {r.file_id: (r.input_rows, r.clean_rows, r.rejected_rows) for r in V.line_counts_by_file(
        _files(spark, files), spark.createDataFrame(lines, LINE_DDL)).collect()}
    assert counts == {1: (2, 1, 1), 2: (0, 0, 0)}


def test_hot_id_lines_are_split_over_tasks(spark):
    # Made-up lines: in each of two files, three lines in four carry one id.
    n = 600_000
    lines = spark.range(n).select(
        (F.col("id") % 2 + 1).alias("file_id"),
        (F.col("id") + 1).alias("line_no"),
        F.when(F.col("id") % 4 < 3, F.lit("HOT")).otherwise(F.concat(F.lit("t"), F.col("id").cast("string"))).alias(
            "transaction_id"
        ),
        F.lit("1.0").alias("amount"),
        F.lit("USD").alias("currency"),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        judged = V.judge_lines(lines)
        flags = {r.is_duplicate: r["count"] for r in judged.groupBy("is_duplicate").count().collect()}
        judged._jdf.queryExecution().executedPlan().executeCollect()
        final = judged._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in final, "\n".join(l for l in final.splitlines() if "Join" in l or "AQEShuffleRead" in l)
    assert flags == {False: n // 4 + 2, True: n - n // 4 - 2}


def test_lines_never_move_to_meet_their_file(spark):
    lines = spark.createDataFrame([(1, 1, "a", "1", "usd", None)], LINE_DDL)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        judged = V.judged_file_lines(_files(spark, [_file(1)]), lines)
        plan = judged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # The lines once; the first line of each id when grouped and when joined.
    assert len(moved) == 3 and not re.search(r"hashpartitioning\(file_id#\d+L, \d+\)", plan), plan


def test_only_repeated_ids_are_compared_with_the_lines(spark):
    texts = [(1, 1, "a", "1", "usd"), (1, 2, "b", "1", "usd"), (1, 3, "b ", "1", "usd"), (2, 1, "a", "1", "usd"), (1, 4, "c", "x", "usd")]
    lines = spark.createDataFrame(texts, "file_id long, line_no long, transaction_id string, amount string, currency string")
    repeated = V.repeated_ids(V.with_field_verdicts(lines)).collect()
    assert [(r.file_id, r._dup_key, r._first_line) for r in repeated if r._dup_key] == [(1, "b", 2)]
    judged = {(r.file_id, r.line_no): r.error_reason for r in V.judge_lines(lines).collect()}
    assert {k: v for k, v in judged.items() if v} == {(1, 3): "duplicate_transaction_id", (1, 4): "invalid_amount"}
