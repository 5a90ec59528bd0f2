"""Each query against the DuckDB statement that states its result.

Runs over the smallest scale and over the copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from ledgerline.plans import analytics, loads, store_reports, validation
from tests.conftest import duck_for, rows_equal

CASES = [
    (store_reports.total_rows, store_reports.TOTAL_ROWS_SQL),
    (store_reports.count_by_currency, store_reports.COUNT_BY_CURRENCY_SQL),
    (store_reports.amount_by_currency, store_reports.AMOUNT_BY_CURRENCY_SQL),
    (store_reports.totals_by_run, store_reports.TOTALS_BY_RUN_SQL),
    (store_reports.clean_key_audit, store_reports.CLEAN_KEY_AUDIT_SQL),
    (store_reports.count_one_currency, store_reports.COUNT_ONE_CURRENCY_SQL),
    (store_reports.currencies_min_count, store_reports.CURRENCIES_MIN_COUNT_SQL),
    (store_reports.load_totals, store_reports.LOAD_TOTALS_SQL),
    (store_reports.totals_over_threshold, store_reports.TOTALS_OVER_THRESHOLD_SQL),
    (store_reports.counted_totals_over_threshold, store_reports.COUNTED_TOTALS_OVER_THRESHOLD_SQL),
    (store_reports.amount_bands, store_reports.AMOUNT_BANDS_SQL),
    (store_reports.counted_amount_bands, store_reports.COUNTED_AMOUNT_BANDS_SQL),
    (store_reports.counted_amount_bands_subquery, store_reports.COUNTED_AMOUNT_BANDS_SQL),
    (store_reports.rejects_by_run, store_reports.REJECTS_BY_RUN_SQL),
    (store_reports.reject_reasons_by_run, store_reports.REJECT_REASONS_BY_RUN_SQL),
    (store_reports.rejected_key_audit, store_reports.REJECTED_KEY_AUDIT_SQL),
    (store_reports.reconcile_runs, store_reports.RECONCILE_RUNS_SQL),
    (store_reports.top_currencies_by_total, store_reports.TOP_CURRENCIES_BY_TOTAL_SQL),
    (validation.stamp_run, validation.STAMP_RUN_SQL),
    (validation.quarantine_bad_headers, validation.QUARANTINE_BAD_HEADERS_SQL),
    (validation.normalize_ids, validation.NORMALIZE_IDS_SQL),
    (validation.parse_amounts, validation.PARSE_AMOUNTS_SQL),
    (validation.normalize_currencies, validation.NORMALIZE_CURRENCIES_SQL),
    (validation.classify_rows, validation.CLASSIFY_ROWS_SQL),
    (validation.flag_duplicates, validation.FLAG_DUPLICATES_SQL),
    (validation.validate_all_files, validation.VALIDATE_ALL_FILES_SQL),
    (validation.clean_rows, validation.CLEAN_ROWS_SQL),
    (validation.rejected_rows, validation.REJECTED_ROWS_SQL),
    (validation.run_counts, validation.RUN_COUNTS_SQL),
    (analytics.late_files, analytics.LATE_FILES_SQL),
    (analytics.shared_run_ids, analytics.SHARED_RUN_IDS_SQL),
    (analytics.run_manifest, analytics.RUN_MANIFEST_SQL),
    (analytics.redelivered_files, analytics.REDELIVERED_FILES_SQL),
    (analytics.daily_currency_totals, analytics.DAILY_CURRENCY_TOTALS_SQL),
    (analytics.reject_rate_by_source, analytics.REJECT_RATE_BY_SOURCE_SQL),
    (analytics.reject_rate_trend, analytics.REJECT_RATE_TREND_SQL),
    (analytics.field_error_profile, analytics.FIELD_ERROR_PROFILE_SQL),
    (analytics.cross_run_duplicate_ids, analytics.CROSS_RUN_DUPLICATE_IDS_SQL),
    (analytics.id_variant_collisions, analytics.ID_VARIANT_COLLISIONS_SQL),
    (analytics.heavy_hitter_ids, analytics.HEAVY_HITTER_IDS_SQL),
    (analytics.missing_business_days, analytics.MISSING_BUSINESS_DAYS_SQL),
    (analytics.duplicate_amount_conflicts, analytics.DUPLICATE_AMOUNT_CONFLICTS_SQL),
    (analytics.reject_reason_shift, analytics.REJECT_REASON_SHIFT_SQL),
    (loads.store_growth_by_month, loads.STORE_GROWTH_BY_MONTH_SQL),
    (loads.create_tables, loads.CREATE_TABLES_SQL),
    (loads.load_clean, loads.LOAD_CLEAN_SQL),
    (loads.load_rejected, loads.LOAD_REJECTED_SQL),
    (loads.resume_interrupted_load, loads.LOAD_CLEAN_SQL),
    (loads.load_job, loads.LOAD_JOB_TOTALS_SQL),
    (loads.validate_and_load, loads.VALIDATE_AND_LOAD_SQL),
    (loads.incremental_new_files, loads.INCREMENTAL_NEW_FILES_SQL),
    (loads.reject_collapse_on_load, loads.REJECT_COLLAPSE_ON_LOAD_SQL),
    (loads.reconcile_run_totals, loads.RECONCILE_RUN_TOTALS_SQL),
    (loads.reconcile_source_counts, loads.RECONCILE_SOURCE_COUNTS_SQL),
    (loads.store_vs_batch_diff, loads.STORE_VS_BATCH_DIFF_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, scale, query, sql):
    folder = f"{data_root}/{scale}"
    actual = query(spark, folder).collect()
    expected = duck_for(folder).execute(sql).fetchall()
    rows_equal([tuple(r) for r in actual], expected)
