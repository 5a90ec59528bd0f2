"""Readers for the delivered and stored tables kept as Parquet.

Each table sits in a folder as ``<name>.parquet``.  The readers name only
the columns downstream code uses, so the scan reads just those columns and
filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FILE_COLUMNS = (
    "file_id",
    "file_name",
    "source_system",
    "run_id",
    "business_date",
    "received_at",
    "header_names",
)
LINE_COLUMNS = ("file_id", "line_no", "transaction_id", "amount", "currency", "note")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered file: ids, sender, run id, dates and header."""
    return read_table(spark, folder, "txn_files").select(*FILE_COLUMNS)


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data line of a delivered file, fields as raw text."""
    return read_table(spark, folder, "txn_raw").select(*LINE_COLUMNS)


def clean_history(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows stored by earlier runs."""
    return read_table(spark, folder, "clean_store").select(
        "transaction_id", "amount", "currency", "run_id"
    )


def reject_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows stored by earlier runs."""
    return read_table(spark, folder, "reject_store").select(
        "transaction_id", "amount", "currency", "error_reason", "run_id"
    )


def csv_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """Whole CSV files as received, one row per file."""
    return read_table(spark, folder, "csv_blobs").select(
        "blob_id", "file_name", "run_id", "received_at", "body"
    )
