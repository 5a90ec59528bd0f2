"""Streaming duplicate flags against a plain-Python reading of the same lines.

The lines are made up for the test: one hot id fills most of a file, the
rows of each piece arrive shuffled, and Arrow chunks hold three rows, so a
group's lines reach the flagging function over many chunks and two batches.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from ledgerline.streaming import duplicates

DDL = (
    "file_id BIGINT, line_no BIGINT, arrived_at TIMESTAMP, transaction_id STRING, "
    "amount STRING, currency STRING"
)


def _lines():
    rng = random.Random(7)
    rows = []
    for file_id, n in ((1, 40), (2, 12)):
        for line in range(1, n + 1):
            tid = "H" if rng.random() < 0.7 else rng.choice(["a", "b", " a ", "B", ""])
            amount = "x" if line % 9 == 0 else "1.5"
            rows.append((file_id, line, tid, amount, "usd"))
    return rows


def _brute_force(rows):
    seen, out = set(), {}
    for file_id, line, tid, amount, _ in sorted(rows):
        norm = tid.strip()
        if not norm or amount == "x":
            continue
        out[(file_id, line)] = (norm, (file_id, norm) in seen)
        seen.add((file_id, norm))
    return out


def _kept(spark, checkpoint):
    """The (file, bucket) keys that the stream still holds state of."""
    return spark.read.format("statestore").load(checkpoint).select("key.*").collect()


def test_stream_flags_match_brute_force_across_chunks_and_batches(spark, tmp_path):
    rows = _lines()
    inbound, out, checkpoint = (str(tmp_path / d) for d in ("inbound", "out", "checkpoint"))
    # The second file is complete, and marked so, in the first piece.
    ends = [(2, None, None, None, None)], [(1, None, None, None, None)]
    pieces = [[r for r in rows if r[1] <= 20] + ends[0], [r for r in rows if r[1] > 20] + ends[1]]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        def land(piece, hours):
            arrived = (F.current_timestamp() + F.expr(f"INTERVAL {hours} HOURS")).alias("arrived_at")
            random.Random(len(piece)).shuffle(piece)
            df = spark.createDataFrame(piece, "file_id BIGINT, line_no BIGINT, transaction_id STRING, amount STRING, currency STRING")
            df.select("file_id", "line_no", arrived, "transaction_id", "amount", "currency").coalesce(1).write.mode("append").parquet(inbound)

        land(pieces[0], 9)
        query = duplicates.start_flag_duplicates(spark.readStream.schema(DDL).parquet(inbound), out, checkpoint)
        query.processAllAvailable()
        query.stop()
        assert {r.file_id for r in _kept(spark, checkpoint)} == {1}
        query = duplicates.start_flag_duplicates(spark.readStream.schema(DDL).parquet(inbound), out, checkpoint)
        land(pieces[1], 0)  # stamped long before the first piece, and still judged against it
        query.processAllAvailable()
        query.stop()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = {(r.file_id, r.line_no): (r.transaction_id, r.is_duplicate) for r in spark.read.parquet(out).collect()}
    assert spark.read.parquet(out).count() == len(got)
    assert got == _brute_force(rows)
    assert _kept(spark, checkpoint) == []


class _State:
    """Stands in for a bucket's stored state; the ids are made up for the test."""

    exists, value = False, None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.exists, self.value = True, value


def test_a_small_bucket_gives_one_table_of_flags_per_batch():
    state = _State()

    def flags(*lines):
        pdf = pd.DataFrame({"line_no": [n for n, _ in lines], "transaction_id": [i for _, i in lines], "is_end": False})
        (table,) = duplicates._flag_bucket((1, 0), [pdf], state)
        return sorted(zip(table["line_no"], table["transaction_id"], table["is_duplicate"]))

    assert flags((2, "a"), (1, "a"), (3, "b")) == [(1, "a", False), (2, "a", True), (3, "b", False)]
    assert flags((6, "c"), (4, "a"), (5, "c")) == [(4, "a", True), (5, "c", False), (6, "c", True)]
