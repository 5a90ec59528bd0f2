"""Validation queries over a folder holding ``txn_files`` and ``txn_raw``.

Each function takes a session and the folder and returns a DataFrame; the
DataFrame operators they compose live in :mod:`ledgerline.operators`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import AMOUNT_PATTERN, WHITESPACE, _decimal_digit_map
from ledgerline.operators import validation as V
from ledgerline.session import work_dir
from ledgerline.sources.tables import delivered_files, raw_lines

log = logging.getLogger(__name__)


def normalize_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw id stripped of Unicode whitespace; blank or missing is NULL."""
    return raw_lines(spark, folder).select(
        "file_id", "line_no", V.normalize_id("transaction_id").alias("transaction_id")
    )


def parse_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw amount parsed to a double; NULL when it is not a number."""
    return raw_lines(spark, folder).select("file_id", "line_no", V.parse_amount("amount").alias("amount"))


def normalize_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw currency upper-cased and kept when it is three letters."""
    return raw_lines(spark, folder).select(
        "file_id", "line_no", V.normalize_currency("currency").alias("currency")
    )


def classify_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw line's first field error, or NULL when all fields are valid."""
    return V.with_field_verdicts(raw_lines(spark, folder)).select("file_id", "line_no", "field_error")


def flag_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines flagged when an earlier valid line of the file has the id."""
    flagged = V.with_duplicate_flags(V.with_field_verdicts(raw_lines(spark, folder)))
    return flagged.where(F.col("field_error").isNull()).select(
        "file_id", "line_no", F.col("norm_id").alias("transaction_id"), "is_duplicate"
    )


def stamp_run(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered file's resolved run id."""
    return V.stamp_run(delivered_files(spark, folder)).select("file_id", "run_id")


def judged(spark: SparkSession, folder: str) -> DataFrame:
    """Judged lines of every file passing the header check."""
    return V.judged_file_lines(delivered_files(spark, folder), raw_lines(spark, folder))


def validate_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for each line of every file passing the header check."""
    return V.verdicts(judged(spark, folder))


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised clean lines of every passing file, stamped with the run."""
    return V.clean_rows(judged(spark, folder))


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines of every passing file, raw text kept, with the reason."""
    return V.rejected_rows(judged(spark, folder))


def log_counts(counts: DataFrame) -> None:
    """Log a job's totals over all its files; files without counts are left out."""
    sums = [F.coalesce(F.sum(c), F.lit(0)) for c in ("input_rows", "clean_rows", "rejected_rows")]
    log.info("%d files: %d lines read, %d accepted, %d refused", *counts.agg(F.count("input_rows"), *sums).first())


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Input, clean and rejected line counts of each passing file; logs the totals."""
    out = work_dir(spark, "run_counts")
    V.line_counts_by_file(delivered_files(spark, folder), raw_lines(spark, folder)).write.parquet(out)
    counts = spark.read.parquet(out)
    log_counts(counts)
    return counts


def set_failing_aside(files: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Keep files that fail the header check, and their lines, for review.

    Writes ``lines`` and ``files`` below ``out_dir``.  Returns one row per
    failing file: ``file_id, missing, found, message, line_count``.
    """
    spark = files.sparkSession
    failing = V.header_status(files).where(~F.col("header_ok"))
    lines.join(failing, "file_id", "left_semi").write.parquet(f"{out_dir}/lines")
    kept = spark.read.schema(lines.schema).parquet(f"{out_dir}/lines")
    counts = kept.groupBy("file_id").agg(F.count(F.lit(1)).alias("line_count"))
    failing.join(counts, "file_id", "left").select(
        "file_id",
        "missing",
        "found",
        "message",
        F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"),
    ).write.parquet(f"{out_dir}/files")
    return spark.read.parquet(f"{out_dir}/files")


def quarantine_bad_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Set files failing the header check aside; what each misses, and its line count."""
    return set_failing_aside(delivered_files(spark, folder), raw_lines(spark, folder), work_dir(spark, "quarantine"))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the tables registered as views under their names;
# they state each validation query's result independently of Spark and are
# what the tests compare against.  DuckDB upper-cases 'ß' to 'ẞ' where
# Python and Java give 'SS', so the currency rule maps it first.

_SQL_WS = WHITESPACE.replace("'", "''")
_SQL_DIGITS_FROM, _SQL_DIGITS_TO = _decimal_digit_map()
# The SQL engine has no possessive repeats; plain ones match the same texts.
_SQL_AMOUNT = AMOUNT_PATTERN.replace(r"\A", "").replace(r"\z", "").replace("++", "+").replace("*+", "*")

JUDGED_LINES_SQL_CTES = (
    """
files AS (
    SELECT *,
           CASE WHEN run_id IS NULL OR run_id = '' THEN strftime(received_at, '%Y-%m-%dT%H:%M:%S')
                ELSE run_id END AS run,
           list_contains(header_names, 'transaction_id') AND list_contains(header_names, 'amount')
               AND list_contains(header_names, 'currency') AS ok
    FROM txn_files
),
texts AS (
    SELECT file_id, line_no, transaction_id, amount, currency,
           nullif(trim(coalesce(transaction_id, ''), '@WS@'), '') AS norm_id,
           translate(trim(coalesce(amount, ''), '@WS@'), '@DFROM@', '@DTO@') AS amount_text,
           upper(replace(trim(coalesce(currency, ''), '@WS@'), 'ß', 'ss')) AS currency_text
    FROM txn_raw
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(amount_text, '@AMOUNT@') THEN
                CASE WHEN regexp_full_match(amount_text, '(?i)[+-]?nan') THEN CAST('NaN' AS DOUBLE)
                     ELSE TRY_CAST(replace(amount_text, '_', '') AS DOUBLE) END
           END AS norm_amount,
           CASE WHEN regexp_full_match(currency_text, '\\p{L}{3}') THEN currency_text END AS norm_currency
    FROM texts
),
classified AS (
    SELECT *,
           CASE WHEN norm_id IS NULL THEN 'invalid_transaction_id'
                WHEN norm_amount IS NULL THEN 'invalid_amount'
                WHEN norm_currency IS NULL THEN 'invalid_currency' END AS field_error
    FROM parsed
),
flagged AS (
    SELECT *,
           CASE WHEN field_error IS NULL THEN line_no > min(CASE WHEN field_error IS NULL THEN line_no END)
                OVER (PARTITION BY file_id, norm_id) END AS is_duplicate
    FROM classified
),
judged AS (
    SELECT l.*, f.run AS run_id, f.received_at, f.business_date, f.source_system,
           coalesce(l.field_error, CASE WHEN l.is_duplicate THEN 'duplicate_transaction_id' END) AS error_reason
    FROM flagged AS l JOIN files AS f ON l.file_id = f.file_id
    WHERE f.ok
)"""
    .replace("@WS@", _SQL_WS)
    .replace("@DFROM@", _SQL_DIGITS_FROM)
    .replace("@DTO@", _SQL_DIGITS_TO)
    .replace("@AMOUNT@", _SQL_AMOUNT)
)

NORMALIZE_IDS_SQL = f"WITH {JUDGED_LINES_SQL_CTES} SELECT file_id, line_no, norm_id AS transaction_id FROM texts"
PARSE_AMOUNTS_SQL = f"WITH {JUDGED_LINES_SQL_CTES} SELECT file_id, line_no, norm_amount AS amount FROM parsed"
NORMALIZE_CURRENCIES_SQL = (
    f"WITH {JUDGED_LINES_SQL_CTES} SELECT file_id, line_no, norm_currency AS currency FROM parsed"
)
CLASSIFY_ROWS_SQL = f"WITH {JUDGED_LINES_SQL_CTES} SELECT file_id, line_no, field_error FROM classified"
FLAG_DUPLICATES_SQL = f"""WITH {JUDGED_LINES_SQL_CTES}
SELECT file_id, line_no, norm_id AS transaction_id, is_duplicate FROM flagged WHERE field_error IS NULL"""
FLAG_DUPLICATES_OF_PASSING_FILES_SQL = f"""WITH {JUDGED_LINES_SQL_CTES}
SELECT file_id, line_no, norm_id AS transaction_id, is_duplicate FROM judged WHERE field_error IS NULL"""
STAMP_RUN_SQL = f"WITH {JUDGED_LINES_SQL_CTES} SELECT file_id, run AS run_id FROM files"
VALIDATE_ALL_FILES_SQL = f"WITH {JUDGED_LINES_SQL_CTES} SELECT file_id, line_no, run_id, error_reason FROM judged"
CLEAN_ROWS_SQL = f"""WITH {JUDGED_LINES_SQL_CTES}
SELECT file_id, line_no, norm_id AS transaction_id, norm_amount AS amount, norm_currency AS currency, run_id
FROM judged WHERE error_reason IS NULL"""
REJECTED_ROWS_SQL = f"""WITH {JUDGED_LINES_SQL_CTES}
SELECT file_id, line_no, coalesce(transaction_id, '') AS transaction_id, coalesce(amount, '') AS amount,
       coalesce(currency, '') AS currency, error_reason, run_id
FROM judged WHERE error_reason IS NOT NULL"""
RUN_COUNTS_SQL = f"""WITH {JUDGED_LINES_SQL_CTES}
SELECT f.file_id, f.run AS run_id,
       count(j.line_no) AS input_rows,
       count(j.line_no) FILTER (WHERE j.error_reason IS NULL) AS clean_rows,
       count(j.line_no) FILTER (WHERE j.error_reason IS NOT NULL) AS rejected_rows
FROM files AS f LEFT JOIN judged AS j ON j.file_id = f.file_id
WHERE f.ok GROUP BY f.file_id, f.run"""
RUN_COUNTS_BY_RUN_SQL = f"""WITH {JUDGED_LINES_SQL_CTES}
SELECT f.run AS run_id,
       count(j.line_no) AS input_rows,
       count(j.line_no) FILTER (WHERE j.error_reason IS NULL) AS clean_rows,
       count(j.line_no) FILTER (WHERE j.error_reason IS NOT NULL) AS rejected_rows
FROM files AS f LEFT JOIN judged AS j ON j.file_id = f.file_id
WHERE f.ok GROUP BY f.run"""
REASON_COUNTS_SQL = f"""WITH {JUDGED_LINES_SQL_CTES}
SELECT run_id, error_reason, count(*) AS line_count FROM judged
WHERE error_reason IS NOT NULL GROUP BY run_id, error_reason"""
QUARANTINE_BAD_HEADERS_SQL = """
WITH checked AS (
    SELECT file_id,
           list_filter(['amount', 'currency', 'transaction_id'],
                       lambda x: NOT list_contains(coalesce(header_names, []), x)) AS missing,
           list_sort(list_distinct(coalesce(header_names, []))) AS found
    FROM txn_files
)
SELECT c.file_id, c.missing, c.found,
       'Missing required CSV headers: [' || array_to_string(list_transform(c.missing, lambda x: '''' || x || ''''), ', ')
       || '] (found: [' || array_to_string(list_transform(c.found, lambda x: '''' || x || ''''), ', ') || '])' AS message,
       (SELECT count(*) FROM txn_raw AS r WHERE r.file_id = c.file_id) AS line_count
FROM checked AS c WHERE len(c.missing) > 0"""
