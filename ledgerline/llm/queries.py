"""The operators applied to whole tables of a folder, with usual settings.

Every function takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import exact_dedup, licenses, line_quality, main_text, mixing, pieces, pii, sharding, simhash, spelling, token_alignment, warc
from ledgerline.llm import toxicity as classifier
from ledgerline.sources.tables import read_table


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_report(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.personal_data_report(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition and shared-line rules for every document."""
    return line_quality.quality_report(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of each set of equal documents stays."""
    return exact_dedup.exact_duplicate_report(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, in 16 shards."""
    return sharding.shard_report(read_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records that the pages' web archives hold once written and read back."""
    return warc.archive_round_trip(read_table(spark, folder, "pages"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and labels of every document."""
    return licenses.license_report(read_table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a chain trained on the labels."""
    return classifier.toxicity_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability of every document under flattened shares."""
    return mixing.mixing_report(read_table(spark, folder, "documents"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of every document, with the vocabulary in ``TOKENIZER_DIR``."""
    return pieces.piece_report(read_table(spark, folder, "documents"), pieces.load_vocabulary(vocabulary_path()))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents with their near words, forms and roots."""
    return spelling.spelling_variants(read_table(spark, folder, "documents"))


def token_alignment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies in ``TOKENIZER_DIR`` correspond in every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokenizers = token_alignment.Tokenizers.load(ranks, vocabulary_path())
    return token_alignment.alignment_report(read_table(spark, folder, "documents"), tokenizers)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.with_main_text(read_table(spark, folder, "pages"))


def vocabulary_path() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
