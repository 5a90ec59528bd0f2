"""Feed profiles over a folder holding ``txn_files`` and ``txn_raw``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import profiles as P
from ledgerline.operators import validation as V
from ledgerline.plans.validation import _SQL_WS
from ledgerline.plans.validation import JUDGED_LINES_SQL_CTES as _J
from ledgerline.sources.tables import delivered_files, raw_lines


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    judged = V.judged_file_lines(delivered_files(spark, folder), raw_lines(spark, folder))
    return judged.where(F.col("error_reason").isNull()).select(
        "file_id",
        "line_no",
        "run_id",
        "received_at",
        "business_date",
        F.col("norm_id").alias("transaction_id"),
        F.col("norm_amount").alias("amount"),
        F.col("norm_currency").alias("currency"),
    )


def cross_run_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    lines = raw_lines(spark, folder)
    parts = V.parts_for(lines)
    ids = V.clean_ids(delivered_files(spark, folder), lines, parts)
    return P.cross_run_duplicate_ids(ids.repartition(parts, "transaction_id"))


def id_variant_collisions(spark: SparkSession, folder: str) -> DataFrame:
    lines = raw_lines(spark, folder)
    return P.id_variant_collisions(V.clean_ids(delivered_files(spark, folder), lines, V.parts_for(lines), folded=True))


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    return P.late_files(delivered_files(spark, folder))


def field_error_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.field_error_profile(raw_lines(spark, folder))


def reject_rate_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return P.reject_rate_by_source(delivered_files(spark, folder), raw_lines(spark, folder))


def reject_rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    return P.reject_rate_trend(delivered_files(spark, folder), raw_lines(spark, folder))


def run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return P.run_manifest(delivered_files(spark, folder), raw_lines(spark, folder))


def shared_run_ids(spark: SparkSession, folder: str) -> DataFrame:
    return P.shared_run_ids(delivered_files(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return P.redelivered_files(delivered_files(spark, folder), raw_lines(spark, folder))


def daily_currency_totals(spark: SparkSession, folder: str) -> DataFrame:
    return P.daily_currency_totals(_clean(spark, folder))


def heavy_hitter_ids(spark: SparkSession, folder: str) -> DataFrame:
    return P.heavy_hitter_ids(raw_lines(spark, folder))


def missing_business_days(spark: SparkSession, folder: str) -> DataFrame:
    return P.missing_business_days(delivered_files(spark, folder))


def duplicate_amount_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return P.duplicate_amount_conflicts(delivered_files(spark, folder), raw_lines(spark, folder))


def reject_reason_shift(spark: SparkSession, folder: str) -> DataFrame:
    return P.reject_reason_shift(delivered_files(spark, folder), raw_lines(spark, folder))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements stating each profile's result; they reuse the judged
# lines defined beside the validation queries.

_FINITE_SUM = "coalesce(sum(CASE WHEN isfinite(norm_amount) THEN norm_amount END), 0.0)"
_CLEAN = "(SELECT * FROM judged WHERE error_reason IS NULL)"

LATE_FILES_SQL = """SELECT file_id, source_system, business_date, received_at,
       CAST(date_diff('day', business_date, CAST(received_at AS DATE)) AS INTEGER) AS lag_days
FROM txn_files WHERE date_diff('day', business_date, CAST(received_at AS DATE)) > 1"""
SHARED_RUN_IDS_SQL = f"""WITH {_J}
SELECT run AS run_id, list_sort(list_distinct(list(file_name))) AS file_names, count(*) AS file_count
FROM files GROUP BY run HAVING count(DISTINCT file_name) >= 2"""
RUN_MANIFEST_SQL = f"""WITH {_J}
SELECT f.run AS run_id, count(*) AS file_count, count(*) FILTER (WHERE NOT f.ok) AS failed_files,
       list_sort(list_distinct(list(f.source_system))) AS source_systems,
       min(f.received_at) AS first_received_at, max(f.received_at) AS last_received_at,
       coalesce(sum(n.lines), 0) AS line_count
FROM files AS f LEFT JOIN (SELECT file_id, count(*) AS lines FROM txn_raw GROUP BY file_id) AS n
  ON n.file_id = f.file_id
GROUP BY f.run"""
REDELIVERED_FILES_SQL = """WITH ordered AS (
    SELECT file_id, file_name,
           first_value(file_id) OVER (PARTITION BY file_name ORDER BY received_at, file_id) AS first_file_id
    FROM txn_files
), repeats AS (SELECT * FROM ordered WHERE file_id <> first_file_id),
mine AS (
    SELECT p.file_id, r.line_no, r.transaction_id, r.amount, r.currency, r.note
    FROM repeats AS p JOIN txn_raw AS r ON r.file_id = p.file_id
), theirs AS (
    SELECT p.file_id, r.line_no, r.transaction_id, r.amount, r.currency, r.note
    FROM repeats AS p JOIN txn_raw AS r ON r.file_id = p.first_file_id
), differing AS (
    SELECT file_id FROM (
        (SELECT * FROM mine EXCEPT ALL SELECT * FROM theirs)
        UNION ALL
        (SELECT * FROM theirs EXCEPT ALL SELECT * FROM mine)
    ) GROUP BY file_id
)
SELECT file_id, file_name, first_file_id, file_id NOT IN (SELECT file_id FROM differing) AS same_lines
FROM repeats"""
DAILY_CURRENCY_TOTALS_SQL = f"""WITH {_J}
SELECT business_date, norm_currency AS currency, count(*) AS row_count, {_FINITE_SUM} AS total_amount
FROM {_CLEAN} GROUP BY business_date, norm_currency"""
REJECT_RATE_BY_SOURCE_SQL = f"""WITH {_J},
per_source AS (
    SELECT source_system, count(*) AS files, count(*) FILTER (WHERE NOT ok) AS failed_files
    FROM files GROUP BY source_system
), lines AS (
    SELECT source_system, count(*) AS input_rows, count(*) FILTER (WHERE error_reason IS NOT NULL) AS rejected_rows
    FROM judged GROUP BY source_system
)
SELECT s.source_system, s.files, s.failed_files, coalesce(l.input_rows, 0) AS input_rows,
       coalesce(l.rejected_rows, 0) AS rejected_rows,
       CASE WHEN coalesce(l.input_rows, 0) > 0 THEN l.rejected_rows / l.input_rows END AS reject_rate
FROM per_source AS s LEFT JOIN lines AS l ON l.source_system = s.source_system"""
REJECT_RATE_TREND_SQL = f"""WITH {_J},
per_day AS (SELECT CAST(received_at AS DATE) AS d, count(*) AS files FROM files WHERE ok GROUP BY 1),
lines AS (
    SELECT CAST(received_at AS DATE) AS d, count(*) AS input_rows,
           count(*) FILTER (WHERE error_reason IS NOT NULL) AS rejected_rows
    FROM judged GROUP BY 1
)
SELECT p.d AS received_date, p.files, coalesce(l.input_rows, 0) AS input_rows,
       coalesce(l.rejected_rows, 0) AS rejected_rows,
       CASE WHEN coalesce(l.input_rows, 0) > 0 THEN l.rejected_rows / l.input_rows END AS reject_rate
FROM per_day AS p LEFT JOIN lines AS l ON l.d = p.d"""
FIELD_ERROR_PROFILE_SQL = f"""WITH {_J}
SELECT 'transaction_id' AS field,
       count(*) FILTER (WHERE transaction_id IS NULL) AS missing,
       count(*) FILTER (WHERE transaction_id IS NOT NULL AND norm_id IS NULL) AS blank,
       0 AS invalid,
       count(*) FILTER (WHERE norm_id IS NOT NULL) AS valid
FROM parsed
UNION ALL
SELECT 'amount',
       count(*) FILTER (WHERE amount IS NULL),
       count(*) FILTER (WHERE amount IS NOT NULL AND trim(amount, '{_SQL_WS}') = ''),
       count(*) FILTER (WHERE amount IS NOT NULL AND trim(amount, '{_SQL_WS}') <> '' AND norm_amount IS NULL),
       count(*) FILTER (WHERE norm_amount IS NOT NULL)
FROM parsed
UNION ALL
SELECT 'currency',
       count(*) FILTER (WHERE currency IS NULL),
       count(*) FILTER (WHERE currency IS NOT NULL AND trim(currency, '{_SQL_WS}') = ''),
       count(*) FILTER (WHERE currency IS NOT NULL AND trim(currency, '{_SQL_WS}') <> '' AND norm_currency IS NULL),
       count(*) FILTER (WHERE norm_currency IS NOT NULL)
FROM parsed"""
CROSS_RUN_DUPLICATE_IDS_SQL = f"""WITH {_J}
SELECT norm_id AS transaction_id, count(DISTINCT run_id) AS run_count, count(DISTINCT file_id) AS file_count,
       first(run_id ORDER BY received_at, file_id) AS first_run_id
FROM {_CLEAN} GROUP BY norm_id HAVING count(DISTINCT run_id) >= 2"""
ID_VARIANT_COLLISIONS_SQL = f"""WITH {_J}
SELECT file_id, lower(norm_id) AS id_folded, count(DISTINCT norm_id) AS variants, count(*) AS lines
FROM {_CLEAN} GROUP BY file_id, lower(norm_id) HAVING count(DISTINCT norm_id) >= 2"""
HEAVY_HITTER_IDS_SQL = f"""WITH {_J}
SELECT norm_id AS transaction_id, count(*) AS line_estimate FROM texts WHERE norm_id IS NOT NULL
GROUP BY norm_id HAVING count(*) >= 0.005 * (SELECT count(*) FROM txn_raw)"""
MISSING_BUSINESS_DAYS_SQL = f"""WITH {_J},
days AS (
    SELECT s.source_system, CAST(unnest(generate_series(s.low, s.high, INTERVAL 1 DAY)) AS DATE) AS d
    FROM (SELECT source_system, min(business_date) AS low, max(business_date) AS high
          FROM files WHERE ok GROUP BY source_system) AS s
), uncovered AS (
    SELECT d.source_system, d.d, row_number() OVER (PARTITION BY d.source_system ORDER BY d.d) AS place
    FROM days AS d WHERE NOT EXISTS (
        SELECT 1 FROM files AS f
        WHERE f.ok AND f.source_system IS NOT DISTINCT FROM d.source_system AND f.business_date = d.d)
)
SELECT source_system, min(d) AS gap_start, max(d) AS gap_end, CAST(count(*) AS INTEGER) AS gap_days
FROM uncovered GROUP BY source_system, d - CAST(place AS INTEGER)"""
DUPLICATE_AMOUNT_CONFLICTS_SQL = f"""WITH {_J},
valid AS (
    SELECT file_id, norm_id, norm_amount + 0.0 AS amount,
           first_value(norm_amount + 0.0) OVER (PARTITION BY file_id, norm_id ORDER BY line_no, norm_amount) AS kept
    FROM classified WHERE field_error IS NULL AND file_id IN (SELECT file_id FROM files WHERE ok)
)
SELECT file_id, norm_id AS transaction_id, count(*) AS line_count, any_value(kept) AS kept_amount,
       count(DISTINCT amount) AS distinct_amounts, count(*) FILTER (WHERE amount <> kept) AS conflicting_lines
FROM valid GROUP BY file_id, norm_id HAVING count(DISTINCT amount) > 1"""
REJECT_REASON_SHIFT_SQL = f"""WITH {_J},
counts AS (
    SELECT source_system AS s, CAST(date_trunc('week', received_at) AS DATE) AS w, error_reason AS e, count(*) AS n
    FROM judged WHERE error_reason IS NOT NULL AND received_at IS NOT NULL GROUP BY ALL
), weeks AS (
    SELECT s, w, sum(n) AS total, lag(w) OVER (PARTITION BY s ORDER BY w) AS before,
           lag(sum(n)) OVER (PARTITION BY s ORDER BY w) AS total_before
    FROM counts GROUP BY s, w
), shares AS (
    SELECT k.s, k.w, k.before, r.e, coalesce(a.n, 0) / k.total AS share, coalesce(b.n, 0) / k.total_before AS was
    FROM weeks AS k CROSS JOIN (SELECT DISTINCT e FROM counts) AS r
    LEFT JOIN counts AS a ON a.s IS NOT DISTINCT FROM k.s AND a.w = k.w AND a.e = r.e
    LEFT JOIN counts AS b ON b.s IS NOT DISTINCT FROM k.s AND b.w = k.before AND b.e = r.e
    WHERE k.before IS NOT NULL AND (a.n > 0 OR b.n > 0)
)
SELECT s AS source_system, w AS week_start, before AS previous_week_start, e AS error_reason,
       share, was AS previous_share, share - was AS share_change FROM shares"""
