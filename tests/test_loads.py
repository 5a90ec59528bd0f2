"""Insert-if-absent loads, replays, resumes and the stored-table layout."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline import schema as S
from ledgerline import session
from ledgerline.operators import loading as L
from ledgerline.plans import loads
from ledgerline.sources.tables import delivered_files, raw_lines
from tests.conftest import rows_equal

T = dt.datetime(2026, 1, 1)
BATCH_CLEAN = "file_id BIGINT, line_no BIGINT, received_at TIMESTAMP_NTZ, " + S.CLEAN_DDL
BATCH_REJECT = "file_id BIGINT, line_no BIGINT, received_at TIMESTAMP_NTZ, " + S.REJECT_DDL


@pytest.fixture()
def store(spark, tmp_path):
    s = L.Store(database=f"t_{uuid.uuid4().hex[:10]}", location=str(tmp_path / "store"))
    empty_c = spark.createDataFrame([], S.CLEAN_DDL)
    empty_r = spark.createDataFrame([], S.REJECT_DDL)
    return L.open_store(spark, s, empty_c, empty_r)


def _clean_table(spark, store):
    return sorted(tuple(r) for r in L.stored_clean(spark, store).collect())


def test_first_write_wins_and_replay_adds_nothing(spark, store):
    first = spark.createDataFrame([(1, 1, T, "t1", 1.0, "USD", "r1")], BATCH_CLEAN)
    L.append_clean(spark, store, first)
    second = spark.createDataFrame(
        [(2, 1, T, "t1", 2.0, "USD", "r1"), (2, 2, T, "t2", 3.0, "USD", "r1"), (2, 3, T, "t1", 9.0, "USD", "r2")],
        BATCH_CLEAN,
    )
    L.append_clean(spark, store, second)
    L.append_clean(spark, store, second)
    assert _clean_table(spark, store) == [("t1", 1.0, "USD", "r1"), ("t1", 9.0, "USD", "r2"), ("t2", 3.0, "USD", "r1")]


def test_a_new_store_gets_one_file_per_bucket(spark, tmp_path):
    s = L.Store(database=f"t_{uuid.uuid4().hex[:10]}", location=str(tmp_path / "seeded"))
    history = spark.range(0, 4000, 1, 16).selectExpr("CAST(id AS string) transaction_id", "1.0D amount", "'USD' currency", "'r' run_id")
    L.open_store(spark, s, history, spark.createDataFrame([], S.REJECT_DDL))
    assert L.stored_clean(spark, s).count() == 4000
    assert len(list((tmp_path / "seeded" / S.CLEAN_TABLE).glob("part-*"))) == s.buckets


def test_batch_order_decides_within_one_load(spark, store):
    later = dt.datetime(2026, 2, 1)
    batch = spark.createDataFrame(
        [(5, 1, later, "k", 5.0, "EUR", "r"), (9, 7, T, "k", 7.0, "EUR", "r"), (9, 8, T, "k", 8.0, "EUR", "r")],
        BATCH_CLEAN,
    )
    L.append_clean(spark, store, batch)
    assert _clean_table(spark, store) == [("k", 7.0, "EUR", "r")]


def test_rows_with_null_fields_are_skipped(spark, store):
    batch = spark.createDataFrame([(1, 1, T, "t1", None, "USD", "r1"), (1, 2, T, "t2", float("nan"), "USD", "r1")],
                                  BATCH_CLEAN)
    appended = L.append_clean(spark, store, batch)
    assert appended.count() == 1
    assert [r.transaction_id for r in L.stored_clean(spark, store).collect()] == ["t2"]


def test_reject_keys_collapse_but_null_ids_never_conflict(spark, store):
    batch = spark.createDataFrame(
        [
            (1, 1, T, "", "1", "usd", "invalid_transaction_id", "r"),
            (1, 2, T, "", "2", "usd", "invalid_transaction_id", "r"),
            (1, 3, T, " t1 ", "x", "usd", "invalid_amount", "r"),
            (1, 4, T, "t1", "x", "usd", "invalid_amount", "r"),
            (1, 5, T, None, "x", "usd", "invalid_transaction_id", "r"),
        ],
        BATCH_REJECT,
    )
    L.append_rejected(spark, store, batch)
    L.append_rejected(spark, store, batch.where("transaction_id IS NULL"))
    got = sorted(
        ("<null>" if r.transaction_id is None else r.transaction_id, r.amount)
        for r in L.stored_rejected(spark, store).collect()
    )
    assert got == [("", "1"), (" t1 ", "x"), ("<null>", "x"), ("<null>", "x"), ("t1", "x")]


def test_run_ids_stay_text(spark, store):
    batch = spark.createDataFrame(
        [(1, 1, T, "a", 1.0, "USD", "007"), (1, 2, T, "a", 1.0, "USD", "2025-08-01T10:00:00")], BATCH_CLEAN
    )
    L.append_clean(spark, store, batch)
    assert sorted(r.run_id for r in L.stored_clean(spark, store).collect()) == ["007", "2025-08-01T10:00:00"]
    assert L.create_tables(spark, store) == []


def test_stored_tables_are_bucketed_on_their_keys(spark, store):
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {store.clean_table}").collect()
    info = {r.col_name: r.data_type for r in detail}
    assert info.get("Bucket Columns") == "[`transaction_id`, `run_id`]"


def test_anti_join_reads_stored_side_without_a_shuffle(spark, store):
    batch = spark.createDataFrame([(1, 1, T, "t1", 1.0, "USD", "r1")], BATCH_CLEAN)
    plan = L.insert_if_absent(batch, L.stored_clean(spark, store), S.CLEAN_KEY, S.CLEAN_FIELDS, S.CLEAN_FIELDS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in text
    scan_lines = [line for line in text.splitlines() if "FileScan parquet" in line and "clean_transactions" in line]
    assert scan_lines and all("SelectedBucketsCount" in line for line in scan_lines)


def test_store_buckets_follow_the_shuffle_width(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        store = loads.new_store(spark, "bucket_width")
        L.open_store(spark, store, spark.createDataFrame([], S.CLEAN_DDL), spark.createDataFrame([], S.REJECT_DDL))
        batch = spark.createDataFrame([(1, 1, T, "t1", 1.0, "USD", "r1")], BATCH_CLEAN)
        plan = L.insert_if_absent(batch, L.stored_clean(spark, store), S.CLEAN_KEY, S.CLEAN_FIELDS, S.CLEAN_FIELDS)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        text = plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert store.buckets == 5
    # Only the batch is shuffled (once, for its grouping); the stored side is read by bucket.
    assert text.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" in text


def test_resume_after_any_stop_matches_one_load(spark, data_root):
    folder = f"{data_root}/sf0.001"
    one = [tuple(r) for r in loads.load_clean(spark, folder).collect()]
    files = spark.read.parquet(f"{folder}/txn_files.parquet")
    times = sorted(r.received_at for r in files.select("received_at").collect())
    for stop in (times[1], times[len(times) // 2]):
        for between in (True, False):
            resumed = loads.resume_interrupted_load(spark, folder, stop_before=stop, stop_between_loads=between)
            rows_equal([tuple(r) for r in resumed.collect()], one)


def test_incremental_runs_process_each_file_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    log = loads.incremental_new_files(spark, folder)
    assert log.count() == log.select("file_id").distinct().count() == spark.read.parquet(
        f"{folder}/txn_files.parquet").count()
    per_file = {r.file_id: (r.clean_inserted, r.rejected_inserted) for r in log.collect()}
    once = {r.file_id: (r.clean_inserted, r.rejected_inserted) for r in loads.validate_and_load(spark, folder).collect()}
    assert per_file == once
    assert log.where(F.col("processed_in") == 3).count() == 0


def test_staged_verdicts_last_until_both_loads_are_done(spark, store, data_root, monkeypatch, tmp_path):
    folder = f"{data_root}/sf0.001"
    files, lines = delivered_files(spark, folder), raw_lines(spark, folder)
    monkeypatch.setattr(session, "work_dir", lambda spark, label: str(tmp_path / label))
    staged = tmp_path / "staged_verdicts"

    def fail(*_):
        raise RuntimeError("stopped between the loads")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError, match="between the loads"):
        broken.setattr(L, "append_rejected", fail)
        loads.validate_and_load_files(spark, files, lines, store)
    assert (staged / "_SUCCESS").exists()
    run = loads.validate_and_load_files(spark, files, lines, store)
    assert not staged.exists() and run.verdicts is None
    assert run.clean_appended.count() == 0 and run.rejected_appended.count() == L.stored_rejected(spark, store).count() > 0


def test_new_rows_are_appended_from_where_they_were_written(spark, store):
    batch = spark.range(400).selectExpr("id file_id", "id line_no", "TIMESTAMP_NTZ'2026-01-01' received_at", "CAST(id AS string) transaction_id", "1.0D amount", "'USD' currency", "'r' run_id")
    appended = L.append_clean(spark, store, batch)
    assert appended.inputFiles() and appended.count() == L.stored_clean(spark, store).count() == 400
    assert len(L.stored_clean(spark, store).inputFiles()) <= store.buckets
