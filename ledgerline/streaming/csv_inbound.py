"""Validate CSV files as they land in an inbound folder.

Files are read whole (``wholetext``), one row per file, and each file is
processed once: the stream's checkpoint records which files were taken, so
a restart neither skips nor repeats one.  A file's name carries its id;
the run id and arrival time come from a manifest table joined per batch.  A
file the manifest lacks is validated all the same, as arrived when it was
written; a file without an id in its name, or whose header lacks a required
name, is set aside whole.
Outputs per batch - clean and rejected CSVs per run, and the per-file
counts - are written under the batch id, so a replay replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans.csv_jobs import validate_texts
from ledgerline.streaming.feeds import read_batches, write_batch

COUNTS_DDL = (
    "blob_id BIGINT, run_id STRING, header_ok BOOLEAN, input_rows BIGINT, "
    "clean_rows BIGINT, rejected_rows BIGINT"
)


def read_inbound(spark: SparkSession, path: str, id_pattern: str = r"blob_id=(\d+)") -> DataFrame:
    """Stream of whole files under ``path`` with the id parsed from the path."""
    return (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(
            F.regexp_extract(F.col("_metadata.file_path"), id_pattern, 1).try_cast("bigint").alias("blob_id"),
            F.col("value").alias("body"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        )
    )


def start_csv_validation(
    files: DataFrame, manifest: DataFrame, out: str, checkpoint: str
) -> StreamingQuery:
    """Validate each landed CSV file as csv_validate does in batch.

    ``manifest`` gives ``blob_id, run_id, received_at`` per expected file.
    Files without an id are kept under ``unnamed`` (:func:`unnamed_files`).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("blob_id IS NULL").select("path", "body"), f"{out}/unnamed", batch_id)
        listed = manifest.select("blob_id", "run_id", "received_at")
        texts = batch.where("blob_id IS NOT NULL").join(listed, "blob_id", "left")
        texts = texts.withColumn("received_at", F.coalesce("received_at", "landed_at")).drop("path", "landed_at")
        counts = validate_texts(texts, f"{out}/batches/{batch_id}")
        write_batch(counts, f"{out}/counts", batch_id)
        failing = counts.where(~F.col("header_ok")).select("blob_id")
        write_batch(texts.join(failing, "blob_id", "left_semi").select("blob_id", "body"), f"{out}/failing", batch_id)

    return (
        files.writeStream.queryName("csv_inbound")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .start()
    )


def csv_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per-file results of every processed batch."""
    return read_batches(spark, f"{out}/counts", COUNTS_DDL)


def failing_files(spark: SparkSession, out: str) -> DataFrame:
    """Files set aside because their header lacks a name: id and text."""
    return read_batches(spark, f"{out}/failing", "blob_id BIGINT, body STRING")


def unnamed_files(spark: SparkSession, out: str) -> DataFrame:
    """Files set aside because their name carries no id: path and text."""
    return read_batches(spark, f"{out}/unnamed", "path STRING, body STRING")
