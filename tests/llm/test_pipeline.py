"""The corpus pipeline on small tables made up here, odd rows included."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from ledgerline.llm import pieces
from ledgerline.llm.queries import vocabulary_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tokens long"
# Invented texts: NULL, empty and very long ones, copies with other white space.
TEXTS = [None, "", "word " * 40_000] + [f"A note {i} on harbour number {i * 7919} and its {i * i} boats" for i in range(12)]
TEXTS += ["A  note 3 on harbour number 23757 and its 9 boats\n"] * 2


@pytest.fixture()
def folder(spark, tmp_path):
    rows = [(i, t, "en" if i % 3 else None, "a" if i % 2 else None, len(t or ""), -1) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_no_document_is_lost_for_want_of_labels(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns and kept.count() == len(TEXTS)


def test_stages_run_one_after_another_on_odd_rows(spark, folder):
    got = {r.doc_id: r.piece_ids for r in corpus_pipeline.run(spark, folder).collect()}
    copies = {3 + 3, len(TEXTS) - 2, len(TEXTS) - 1}
    assert len(got.keys() & copies) <= 1 and len(got) >= 10
    coder = pieces.load_vocabulary(vocabulary_path())
    texts = spark.createDataFrame([(i, TEXTS[i]) for i in got], "doc_id long, text string")
    assert got == {r.doc_id: r.piece_ids for r in pieces.encode_documents(texts, coder).collect()}


def test_empty_tables_pass_through(spark, folder, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "none" / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
