"""Reports over the stored tables kept in a folder as ``clean_store`` and
``reject_store``.  Parameters take the defaults of the standard report pack;
call the operators in :mod:`ledgerline.operators.reports` for others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import reports as R
from ledgerline.sources.tables import clean_history, reject_history


def total_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.total_rows(clean_history(spark, folder))


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.sample_rows(clean_history(spark, folder))


def sample_run_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.sample_run_rows(clean_history(spark, folder))


def count_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    return R.count_by_currency(clean_history(spark, folder))


def amount_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    return R.amount_by_currency(clean_history(spark, folder))


def totals_by_run(spark: SparkSession, folder: str) -> DataFrame:
    return R.totals_by_run(clean_history(spark, folder))


def clean_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return R.clean_key_audit(clean_history(spark, folder))


def count_one_currency(spark: SparkSession, folder: str) -> DataFrame:
    return R.count_one_currency(clean_history(spark, folder))


def currencies_min_count(spark: SparkSession, folder: str) -> DataFrame:
    return R.currencies_min_count(clean_history(spark, folder))


def totals_over_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return R.totals_over_threshold(clean_history(spark, folder))


def counted_totals_over_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return R.counted_totals_over_threshold(clean_history(spark, folder))


def amount_bands(spark: SparkSession, folder: str) -> DataFrame:
    return R.amount_bands(clean_history(spark, folder))


def counted_amount_bands(spark: SparkSession, folder: str) -> DataFrame:
    return R.counted_amount_bands(clean_history(spark, folder))


def counted_amount_bands_subquery(spark: SparkSession, folder: str) -> DataFrame:
    return R.counted_amount_bands_subquery(clean_history(spark, folder))


def rejects_by_run(spark: SparkSession, folder: str) -> DataFrame:
    return R.rejects_by_run(reject_history(spark, folder))


def reject_reasons_by_run(spark: SparkSession, folder: str) -> DataFrame:
    return R.reject_reasons_by_run(reject_history(spark, folder))


def rejected_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return R.rejected_key_audit(reject_history(spark, folder))


def reconcile_runs(spark: SparkSession, folder: str) -> DataFrame:
    return R.reconcile_runs(clean_history(spark, folder), reject_history(spark, folder))


def load_totals(spark: SparkSession, folder: str) -> DataFrame:
    return R.load_totals(clean_history(spark, folder), reject_history(spark, folder))


def top_currencies_by_total(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_currencies_by_total(clean_history(spark, folder))


def approx_distinct_ids_by_run(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_distinct_ids_by_run(clean_history(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_amount_quantiles(clean_history(spark, folder))


def sample_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return R.sample_rejects_by_reason(reject_history(spark, folder))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over clean_store and reject_store stating each report's
# result with the default parameters; the tests compare against them.

_FINITE_SUM = "coalesce(sum(CASE WHEN isfinite(amount) THEN amount END), 0.0)"

TOTAL_ROWS_SQL = "SELECT count(*) AS total_rows FROM clean_store"
COUNT_BY_CURRENCY_SQL = "SELECT currency, count(*) AS row_count FROM clean_store GROUP BY currency"
AMOUNT_BY_CURRENCY_SQL = f"SELECT currency, {_FINITE_SUM} AS total_amount FROM clean_store GROUP BY currency"
TOTALS_BY_RUN_SQL = (
    f"SELECT run_id, count(*) AS row_count, {_FINITE_SUM} AS total_amount FROM clean_store GROUP BY run_id"
)
CLEAN_KEY_AUDIT_SQL = """SELECT transaction_id, run_id, count(*) AS duplicate_count
FROM clean_store GROUP BY transaction_id, run_id HAVING count(*) > 1"""
COUNT_ONE_CURRENCY_SQL = """SELECT currency, count(*) AS row_count
FROM clean_store WHERE currency = 'GBP' GROUP BY currency"""
CURRENCIES_MIN_COUNT_SQL = """SELECT currency, count(*) AS row_count
FROM clean_store GROUP BY currency HAVING count(*) >= 1"""
LOAD_TOTALS_SQL = """SELECT (SELECT count(*) FROM clean_store) AS clean_total_rows,
       (SELECT count(*) FROM reject_store) AS rejected_total_rows"""
_RUN_TOTALS = f"""SELECT currency, count(*) AS row_count, {_FINITE_SUM} AS total_amount
FROM clean_store WHERE run_id = 'run_001' GROUP BY currency"""
TOTALS_OVER_THRESHOLD_SQL = f"SELECT currency, total_amount FROM ({_RUN_TOTALS}) WHERE total_amount > 50"
COUNTED_TOTALS_OVER_THRESHOLD_SQL = (
    f"SELECT currency, row_count, total_amount FROM ({_RUN_TOTALS}) WHERE total_amount > 50"
)
AMOUNT_BANDS_SQL = f"""SELECT currency, total_amount,
       CASE WHEN total_amount > 50 THEN 'high' ELSE 'low' END AS amount_band FROM ({_RUN_TOTALS})"""
COUNTED_AMOUNT_BANDS_SQL = f"""SELECT currency, row_count, total_amount,
       CASE WHEN total_amount > 50 THEN 'high' ELSE 'low' END AS amount_band FROM ({_RUN_TOTALS})"""
REJECTS_BY_RUN_SQL = "SELECT run_id, count(*) AS rejected_row_count FROM reject_store GROUP BY run_id"
REJECT_REASONS_BY_RUN_SQL = """SELECT run_id, error_reason, count(*) AS rejected_reason_count
FROM reject_store GROUP BY run_id, error_reason"""
REJECTED_KEY_AUDIT_SQL = """SELECT transaction_id, error_reason, run_id, count(*) AS duplicate_count
FROM reject_store GROUP BY transaction_id, error_reason, run_id HAVING count(*) > 1"""
RECONCILE_RUNS_SQL = """SELECT c.run_id, c.n AS clean_row_count, coalesce(r.n, 0) AS rejected_row_count
FROM (SELECT run_id, count(*) AS n FROM clean_store GROUP BY run_id) AS c
LEFT JOIN (SELECT run_id, count(*) AS n FROM reject_store GROUP BY run_id) AS r ON c.run_id = r.run_id"""
TOP_CURRENCIES_BY_TOTAL_SQL = f"""SELECT run_id, currency, total_amount, rank FROM (
    SELECT run_id, currency, total_amount,
           row_number() OVER (PARTITION BY run_id ORDER BY total_amount DESC, currency) AS rank
    FROM (SELECT run_id, currency, {_FINITE_SUM} AS total_amount FROM clean_store GROUP BY run_id, currency)
) WHERE rank <= 3"""
