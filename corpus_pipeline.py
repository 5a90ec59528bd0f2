"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, folder)`` and returns what it kept, with the
columns of ``docs``; the last returns token ids.  A stage's result is written
as Parquet and read again as the next one's input, so a lost executor never
costs more than one stage.  An empty table, NULL texts and extra columns pass
through like others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import exact_dedup, mixing, pieces, simhash, toxicity
from ledgerline.llm.queries import vocabulary_path
from ledgerline.llm.staging import stage
from ledgerline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are toxic rather than not; without labels, none are."""
    model = toxicity.train_on_labels(docs, read_table(spark, folder, "labels"))
    return toxicity.with_toxicity(docs, model).where("toxic_probability <= 0.5").select(*docs.columns)


def drop_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that differs in white space at most."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their shares."""
    return mixing.sample_mixture(docs).where("sampled").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document left: doc_id, source, lang, piece_ids."""
    coded = pieces.encode_documents(docs, pieces.load_vocabulary(vocabulary_path()))
    return coded.select("doc_id", "source", "lang", "piece_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_equal),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name)
    return docs
