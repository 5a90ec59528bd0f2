"""Files that arrive unlisted, unnamed or without a complete header; all made up for the test."""

from __future__ import annotations

from ledgerline.streaming import csv_inbound

GOOD = "transaction_id,amount,currency\nt1,1,usd\nt1,2,usd\n"


def test_every_landed_file_is_counted_or_set_aside(spark, tmp_path):
    inbound, out = tmp_path / "inbound", str(tmp_path / "out")
    inbound.mkdir()
    texts = {"blob_id=1": GOOD, "blob_id=2": GOOD, "blob_id=3": "amount\n5\n", "notes": GOOD}
    for name, text in texts.items():
        (inbound / f"{name}.csv").write_text(text)
    manifest = spark.createDataFrame([(1, "r1", None)], "blob_id BIGINT, run_id STRING, received_at TIMESTAMP_NTZ")
    stream = csv_inbound.read_inbound(spark, str(inbound))
    query = csv_inbound.start_csv_validation(stream, manifest, out, str(tmp_path / "checkpoint"))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    counts = {r.blob_id: r for r in csv_inbound.csv_counts(spark, out).collect()}
    assert {i: (r.header_ok, r.clean_rows, r.rejected_rows) for i, r in counts.items()} == {
        1: (True, 1, 1), 2: (True, 1, 1), 3: (False, None, None)}
    assert counts[1].run_id == "r1" and counts[2].run_id
    assert [tuple(r) for r in csv_inbound.failing_files(spark, out).collect()] == [(3, texts["blob_id=3"])]
    assert [r.path.rsplit("/", 1)[1] for r in csv_inbound.unnamed_files(spark, out).collect()] == ["notes.csv"]
