"""Validate-and-load jobs and the reconciliations that follow a load.

A job validates the delivered files, writes the verdicts once as a staged
Parquet set (the clean and rejected outputs are projections of it), and
appends both sets to the stored tables insert-if-absent.  Staging cuts the
lineage: the loads and every count read the written verdicts, so a lost
executor costs a re-read, not a re-validation, and both loads see the same
rows.

Stored tables live in a fresh catalog database under the session's
checkpoint folder; a new job run starts from the stored history as given.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schema as S
from ledgerline.functions import finite_sum
from ledgerline.operators import loading as L
from ledgerline.operators import profiles as P
from ledgerline.operators import reports as R
from ledgerline.operators import validation as V
from ledgerline.plans.validation import JUDGED_LINES_SQL_CTES
from ledgerline.session import staging_folder, work_dir
from ledgerline.sources.tables import (
    clean_history,
    delivered_files,
    raw_lines,
    read_table,
    reject_history,
)


def _zero():
    return F.lit(0).cast("bigint")


@dataclass(frozen=True)
class LoadRun:
    """What one validate-and-load run produced, all read from written data.

    ``verdicts`` is None where the run removed what it had staged.
    """

    verdicts: DataFrame | None
    clean_appended: DataFrame
    rejected_appended: DataFrame


def new_store(spark: SparkSession, label: str) -> L.Store:
    """A store location and database unique to one job run.

    The tables get as many buckets as the session has shuffle partitions,
    so a load's batch, grouped on the key, lines up with the stored buckets
    and the anti-join reads the stored side without a shuffle.
    """
    location = work_dir(spark, label)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return L.Store(database=f"ledgerline_{uuid.uuid4().hex[:12]}", location=location, buckets=buckets)


def stage_verdicts(files: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Validate and write every judged line of passing files to ``path``.

    Clean lines keep their normalised values and rejected lines their raw text,
    which is all that the outputs use of either.
    """
    judged = V.judged_file_lines(files, lines)
    spark = files.sparkSession
    clean = F.col("error_reason").isNull()
    judged.select(
        "file_id",
        "line_no",
        "run_id",
        "received_at",
        "business_date",
        *[F.when(~clean, F.col(c)).alias(c) for c in ("transaction_id", "amount", "currency")],
        *[F.when(clean, F.col(c)).alias(c) for c in ("norm_id", "norm_amount", "norm_currency")],
        "error_reason",
    ).write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def load_batches(verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean and rejected load batches, each with its load-order columns."""
    clean = verdicts.where(F.col("error_reason").isNull()).select(
        "file_id",
        "line_no",
        "received_at",
        F.col("norm_id").alias("transaction_id"),
        F.col("norm_amount").alias("amount"),
        F.col("norm_currency").alias("currency"),
        "run_id",
    )
    rejected = verdicts.where(F.col("error_reason").isNotNull()).select(
        "file_id",
        "line_no",
        "received_at",
        F.coalesce("transaction_id", F.lit("")).alias("transaction_id"),
        F.coalesce("amount", F.lit("")).alias("amount"),
        F.coalesce("currency", F.lit("")).alias("currency"),
        "error_reason",
        "run_id",
    )
    return clean, rejected


def validate_and_load_files(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    store: L.Store,
    load_rejected: bool = True,
    keep_verdicts: bool = False,
) -> LoadRun:
    """Validate files, stage the verdicts, and load both sets into ``store``.

    The staged verdicts are removed after both loads, unless ``keep_verdicts``;
    a run that fails before leaves them.  ``load_rejected=False`` stops after
    the clean load, as a run cut short between its two appends would.
    """
    keep = keep_verdicts or not load_rejected
    with staging_folder(spark, "staged_verdicts", keep) as path:
        staged = stage_verdicts(files, lines, path)
        clean, rejected = load_batches(staged)
        clean_appended = L.append_clean(spark, store, clean)
        if load_rejected:
            rejected_appended = L.append_rejected(spark, store, rejected)
        else:
            rejected_appended = rejected.limit(0)
    return LoadRun(staged if keep else None, clean_appended, rejected_appended)


def per_file_inserts(files: DataFrame, run: LoadRun) -> DataFrame:
    """Rows each file added to the stores; failing files add 0."""
    c = run.clean_appended.groupBy("file_id").agg(F.count(F.lit(1)).alias("clean_inserted"))
    r = run.rejected_appended.groupBy("file_id").agg(F.count(F.lit(1)).alias("rejected_inserted"))
    status = V.stamp_run(V.header_status(files)).select("file_id", "run_id", "header_ok")
    return (
        status.join(c, "file_id", "left")
        .join(r, "file_id", "left")
        .select(
            "file_id",
            "run_id",
            "header_ok",
            F.coalesce("clean_inserted", _zero()).alias("clean_inserted"),
            F.coalesce("rejected_inserted", _zero()).alias("rejected_inserted"),
        )
    )


# ------------------------------------------------------------ folder queries


def _inputs(spark: SparkSession, folder: str):
    return (
        delivered_files(spark, folder),
        raw_lines(spark, folder),
        clean_history(spark, folder),
        reject_history(spark, folder),
    )


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create both stored tables twice over the stored history; row counts.

    The second creation finds both tables and changes nothing.
    """
    _, _, clean, rejected = _inputs(spark, folder)
    store = L.open_store(spark, new_store(spark, "create_tables"), clean, rejected)
    L.create_tables(spark, store)
    c = L.stored_clean(spark, store).agg(F.count(F.lit(1)).alias("row_count"))
    r = L.stored_rejected(spark, store).agg(F.count(F.lit(1)).alias("row_count"))
    return c.select(F.lit(S.CLEAN_TABLE).alias("table_name"), "row_count").unionByName(
        r.select(F.lit(S.REJECT_TABLE).alias("table_name"), "row_count")
    )


def load_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The stored clean table after loading every passing file's clean rows."""
    files, lines, clean, rejected = _inputs(spark, folder)
    store = L.open_store(spark, new_store(spark, "load_clean"), clean, rejected)
    with staging_folder(spark, "staged_verdicts") as path:
        L.append_clean(spark, store, load_batches(stage_verdicts(files, lines, path))[0])
    return L.stored_clean(spark, store)


def load_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rejected table after loading every passing file's rejects."""
    files, lines, clean, rejected = _inputs(spark, folder)
    store = L.open_store(spark, new_store(spark, "load_rejected"), clean, rejected)
    with staging_folder(spark, "staged_verdicts") as path:
        L.append_rejected(spark, store, load_batches(stage_verdicts(files, lines, path))[1])
    return L.stored_rejected(spark, store)


def load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load all delivered files, then print and return total stored rows over all runs."""
    files, lines, clean, rejected = _inputs(spark, folder)
    store = L.open_store(spark, new_store(spark, "load_job"), clean, rejected)
    validate_and_load_files(spark, files, lines, store)
    totals = R.load_totals(L.stored_clean(spark, store), L.stored_rejected(spark, store))
    counted = totals.first()
    print(f"stored rows: {counted.clean_total_rows} clean, {counted.rejected_total_rows} rejected")
    return totals


def store_growth_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows both stores hold after a load, by the month their runs first started."""
    files, lines, clean, rejected = _inputs(spark, folder)
    store = L.open_store(spark, new_store(spark, "store_growth"), clean, rejected)
    validate_and_load_files(spark, files, lines, store)
    starts = read_table(spark, folder, "run_log")
    return P.store_growth_by_month(L.stored_clean(spark, store), L.stored_rejected(spark, store), files, starts)


def validate_and_load(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and load every file; rows each file added to the stores."""
    files, lines, clean, rejected = _inputs(spark, folder)
    store = L.open_store(spark, new_store(spark, "validate_and_load"), clean, rejected)
    run = validate_and_load_files(spark, files, lines, store)
    return per_file_inserts(files, run)


def resume_interrupted_load(
    spark: SparkSession, folder: str, stop_before=None, stop_between_loads: bool = True
) -> DataFrame:
    """Stored clean table after a load that stopped part way and was rerun.

    The first attempt loads the files received before ``stop_before``
    (default: the median arrival time) and, with ``stop_between_loads``,
    stops after their clean append, before the rejected one.  The restart
    runs the whole batch again; insert-if-absent skips everything already
    appended, so the stores end as after one uninterrupted load.
    """
    files, lines, clean, rejected = _inputs(spark, folder)
    store = L.open_store(spark, new_store(spark, "resume"), clean, rejected)
    if stop_before is None:
        stop_before = files.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    first = files.where(F.col("received_at") < F.lit(stop_before))
    validate_and_load_files(spark, first, lines, store, load_rejected=not stop_between_loads)
    validate_and_load_files(spark, files, lines, store)
    return L.stored_clean(spark, store)


def processed_log_path(store: L.Store) -> str:
    return f"{store.location}/processed_files"


PROCESSED_DDL = "file_id BIGINT, processed_in INT, clean_inserted BIGINT, rejected_inserted BIGINT"


def load_new_files(
    spark: SparkSession, files: DataFrame, lines: DataFrame, store: L.Store, run_no: int
) -> DataFrame:
    """Validate and load only files absent from the job's processed log.

    The log is a Parquet folder beside the stored tables.  New files are
    appended to it after their loads commit; if a run stops in between, the
    next run loads them again and insert-if-absent adds nothing twice.
    """
    log_path = processed_log_path(store)
    log = spark.read.schema(PROCESSED_DDL).parquet(log_path)
    new = files.join(log.select("file_id"), "file_id", "left_anti")
    if new.isEmpty():
        return log
    run = validate_and_load_files(spark, new, lines, store)
    record = per_file_inserts(new, run).select(
        "file_id",
        F.lit(run_no).cast("int").alias("processed_in"),
        "clean_inserted",
        "rejected_inserted",
    )
    record.write.mode("append").parquet(log_path)
    return spark.read.schema(PROCESSED_DDL).parquet(log_path)


def incremental_new_files(spark: SparkSession, folder: str, cutoff: str = "2026-07-01 00:00:00") -> DataFrame:
    """Three scheduled runs: files before ``cutoff``, then all, then all again.

    Each file is validated and loaded exactly once; the third run finds
    nothing new and changes no table.
    """
    files, lines, clean, rejected = _inputs(spark, folder)
    store = L.open_store(spark, new_store(spark, "incremental"), clean, rejected)
    spark.createDataFrame([], PROCESSED_DDL).write.mode("overwrite").parquet(processed_log_path(store))
    early = files.where(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz"))
    load_new_files(spark, early, lines, store, 1)
    load_new_files(spark, files, lines, store, 2)
    return load_new_files(spark, files, lines, store, 3)


def reconcile_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: source lines, validated, appended and stored clean and rejects."""
    files, lines, clean, rejected = _inputs(spark, folder)
    store = L.open_store(spark, new_store(spark, "reconcile_source"), clean, rejected)
    run = validate_and_load_files(spark, files, lines, store, keep_verdicts=True)
    validated = run.verdicts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if(F.col("error_reason").isNull()).alias("clean_rows"),
        F.count_if(F.col("error_reason").isNotNull()).alias("rejected_rows"),
    )
    runs = V.passing_files(files).select("run_id").distinct()
    appended_c = run.clean_appended.groupBy("run_id").agg(F.count(F.lit(1)).alias("clean_appended"))
    appended_r = run.rejected_appended.groupBy("run_id").agg(F.count(F.lit(1)).alias("rejected_appended"))
    stored_c = L.stored_clean(spark, store).groupBy("run_id").agg(F.count(F.lit(1)).alias("stored_clean"))
    stored_r = L.stored_rejected(spark, store).groupBy("run_id").agg(F.count(F.lit(1)).alias("stored_rejected"))
    out = runs
    for part in (validated, appended_c, appended_r, stored_c, stored_r):
        out = out.join(part, "run_id", "left")
    cols = [
        "source_rows",
        "clean_rows",
        "rejected_rows",
        "clean_appended",
        "rejected_appended",
        "stored_clean",
        "stored_rejected",
    ]
    return out.select("run_id", *[F.coalesce(c, _zero()).alias(c) for c in cols])


def reconcile_run_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per run of the clean set: batch rows and total against stored ones."""
    files, lines, clean, rejected = _inputs(spark, folder)
    store = L.open_store(spark, new_store(spark, "reconcile_totals"), clean, rejected)
    staged = stage_verdicts(files, lines, f"{store.location}/staged")
    batch = load_batches(staged)[0]
    L.append_clean(spark, store, batch)
    b = batch.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("batch_rows"), finite_sum("amount").alias("batch_total")
    )
    s = L.stored_clean(spark, store).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("stored_rows"), finite_sum("amount").alias("stored_total")
    )
    return b.join(s, "run_id", "left").select(
        "run_id",
        "batch_rows",
        "batch_total",
        F.coalesce("stored_rows", _zero()).alias("stored_rows"),
        F.coalesce("stored_total", F.lit(0.0)).alias("stored_total"),
    )


def reject_collapse_on_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and reason: validated rejects, how many the load appended,
    and how many collapsed onto a key already taken."""
    files, lines, clean, rejected = _inputs(spark, folder)
    store = L.open_store(spark, new_store(spark, "reject_collapse"), clean, rejected)
    staged = stage_verdicts(files, lines, f"{store.location}/staged")
    batch = load_batches(staged)[1]
    appended = L.append_rejected(spark, store, batch)
    keys = ["run_id", "error_reason"]
    b = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("batch_rows"))
    a = appended.groupBy(*keys).agg(F.count(F.lit(1)).alias("appended"))
    return (
        b.join(a, keys, "left")
        .withColumn("appended", F.coalesce("appended", _zero()))
        .withColumn("collapsed", F.col("batch_rows") - F.col("appended"))
        .select("run_id", "error_reason", "batch_rows", "appended", "collapsed")
    )


def store_vs_batch_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Validated clean rows whose key is stored with a different amount.

    Both sides are large, so this is a sort-merge join on the key; per
    file a key is clean at most once, so the join cannot fan out beyond
    the files sharing a run.  Spark compares NaN equal to NaN; a NULL
    stored amount differs from every batch amount.
    """
    files, lines, clean, _ = _inputs(spark, folder)
    batch = V.clean_rows(V.judged_file_lines(files, lines))
    stored = clean.select(
        "transaction_id", "run_id", F.col("amount").alias("stored_amount")
    )
    return (
        batch.join(stored, ["transaction_id", "run_id"])
        .where(~F.col("stored_amount").eqNullSafe(F.col("amount")))
        .select(
            "run_id",
            "transaction_id",
            "stored_amount",
            F.col("amount").alias("batch_amount"),
            "file_id",
            "line_no",
        )
    )


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements stating each load's result: the first batch row per key
# in load order wins, and it is appended only when the stored history lacks
# its key (a NULL stored id matches nothing).

_LOAD_CTES = (
    JUDGED_LINES_SQL_CTES
    + """,
clean_batch AS (
    SELECT file_id, line_no, received_at, norm_id AS transaction_id, norm_amount AS amount,
           norm_currency AS currency, run_id
    FROM judged WHERE error_reason IS NULL
),
clean_new AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id, run_id
                                     ORDER BY received_at, file_id, line_no) AS pick
        FROM clean_batch
    ) AS b
    WHERE pick = 1 AND NOT EXISTS (
        SELECT 1 FROM clean_store AS s WHERE s.transaction_id = b.transaction_id AND s.run_id = b.run_id)
),
reject_batch AS (
    SELECT file_id, line_no, received_at, coalesce(transaction_id, '') AS transaction_id,
           coalesce(amount, '') AS amount, coalesce(currency, '') AS currency, error_reason, run_id
    FROM judged WHERE error_reason IS NOT NULL
),
reject_new AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id, error_reason, run_id
                                     ORDER BY received_at, file_id, line_no) AS pick
        FROM reject_batch
    ) AS b
    WHERE pick = 1 AND NOT EXISTS (
        SELECT 1 FROM reject_store AS s
        WHERE s.transaction_id = b.transaction_id AND s.error_reason = b.error_reason AND s.run_id = b.run_id)
),
clean_after AS (
    SELECT transaction_id, amount, currency, run_id FROM clean_store
    UNION ALL SELECT transaction_id, amount, currency, run_id FROM clean_new
),
reject_after AS (
    SELECT transaction_id, amount, currency, error_reason, run_id FROM reject_store
    UNION ALL SELECT transaction_id, amount, currency, error_reason, run_id FROM reject_new
)"""
)

_FINITE = "coalesce(sum(CASE WHEN isfinite(amount) THEN amount END), 0.0)"

CREATE_TABLES_SQL = """SELECT 'clean_transactions' AS table_name, count(*) AS row_count FROM clean_store
UNION ALL SELECT 'rejected_transactions', count(*) FROM reject_store"""
LOAD_CLEAN_SQL = f"WITH {_LOAD_CTES} SELECT * FROM clean_after"
LOAD_REJECTED_SQL = f"WITH {_LOAD_CTES} SELECT * FROM reject_after"
LOAD_JOB_TOTALS_SQL = f"""WITH {_LOAD_CTES}
SELECT (SELECT count(*) FROM clean_after) AS clean_total_rows,
       (SELECT count(*) FROM reject_after) AS rejected_total_rows"""
STORE_GROWTH_BY_MONTH_SQL = f"""WITH {_LOAD_CTES},
starts AS (
    SELECT run_id, min(started_at) AS started_at
    FROM (SELECT run_id, started_at FROM run_log UNION ALL SELECT run, received_at FROM files) GROUP BY run_id
), stored AS (
    SELECT run_id, 1 AS c, 0 AS r FROM clean_after UNION ALL SELECT run_id, 0, 1 FROM reject_after
)
SELECT CAST(date_trunc('month', s.started_at) AS DATE) AS month, sum(t.c) AS clean_rows, sum(t.r) AS rejected_rows
FROM stored AS t LEFT JOIN starts AS s ON s.run_id = t.run_id GROUP BY 1"""
VALIDATE_AND_LOAD_SQL = f"""WITH {_LOAD_CTES}
SELECT f.file_id, f.run AS run_id, f.ok AS header_ok,
       (SELECT count(*) FROM clean_new AS c WHERE c.file_id = f.file_id) AS clean_inserted,
       (SELECT count(*) FROM reject_new AS r WHERE r.file_id = f.file_id) AS rejected_inserted
FROM files AS f"""
INCREMENTAL_NEW_FILES_SQL = f"""WITH {_LOAD_CTES}
SELECT f.file_id,
       CAST(CASE WHEN f.received_at < TIMESTAMP '2026-07-01 00:00:00' THEN 1 ELSE 2 END AS INTEGER) AS processed_in,
       (SELECT count(*) FROM clean_new AS c WHERE c.file_id = f.file_id) AS clean_inserted,
       (SELECT count(*) FROM reject_new AS r WHERE r.file_id = f.file_id) AS rejected_inserted
FROM files AS f"""
REJECT_COLLAPSE_ON_LOAD_SQL = f"""WITH {_LOAD_CTES}
SELECT b.run_id, b.error_reason, count(*) AS batch_rows,
       count(*) FILTER (WHERE n.file_id IS NOT NULL) AS appended,
       count(*) FILTER (WHERE n.file_id IS NULL) AS collapsed
FROM reject_batch AS b
LEFT JOIN reject_new AS n ON n.file_id = b.file_id AND n.line_no = b.line_no
GROUP BY b.run_id, b.error_reason"""
RECONCILE_RUN_TOTALS_SQL = f"""WITH {_LOAD_CTES}
SELECT b.run_id, b.batch_rows, b.batch_total, coalesce(s.stored_rows, 0) AS stored_rows,
       coalesce(s.stored_total, 0.0) AS stored_total
FROM (SELECT run_id, count(*) AS batch_rows, {_FINITE} AS batch_total FROM clean_batch GROUP BY run_id) AS b
LEFT JOIN (SELECT run_id, count(*) AS stored_rows, {_FINITE} AS stored_total FROM clean_after GROUP BY run_id) AS s
  ON s.run_id = b.run_id"""
RECONCILE_SOURCE_COUNTS_SQL = f"""WITH {_LOAD_CTES}
SELECT r.run_id,
       (SELECT count(*) FROM judged AS j WHERE j.run_id = r.run_id) AS source_rows,
       (SELECT count(*) FROM clean_batch AS c WHERE c.run_id = r.run_id) AS clean_rows,
       (SELECT count(*) FROM reject_batch AS x WHERE x.run_id = r.run_id) AS rejected_rows,
       (SELECT count(*) FROM clean_new AS c WHERE c.run_id = r.run_id) AS clean_appended,
       (SELECT count(*) FROM reject_new AS x WHERE x.run_id = r.run_id) AS rejected_appended,
       (SELECT count(*) FROM clean_after AS c WHERE c.run_id = r.run_id) AS stored_clean,
       (SELECT count(*) FROM reject_after AS x WHERE x.run_id = r.run_id) AS stored_rejected
FROM (SELECT DISTINCT run AS run_id FROM files WHERE ok) AS r"""
STORE_VS_BATCH_DIFF_SQL = f"""WITH {_LOAD_CTES}
SELECT b.run_id, b.transaction_id, s.amount AS stored_amount, b.amount AS batch_amount, b.file_id, b.line_no
FROM clean_batch AS b JOIN clean_store AS s ON s.transaction_id = b.transaction_id AND s.run_id = b.run_id
WHERE s.amount IS DISTINCT FROM b.amount"""
