"""Stored tables and the insert-if-absent load.

The stored clean and rejected tables are Parquet catalog tables, bucketed
on their unique key and sorted by run inside each bucket.  Loading appends
only rows whose key is neither stored nor taken by an earlier batch row,
so the first write wins and a replay adds nothing.

Plan shape.  The batch winner per key is a partial ``min`` over a struct
that leads with the load order, so hot keys combine map-side.  The winners
are anti-joined against the stored table on the bucket key: the stored side
is read bucket by bucket without a shuffle, and only the batch moves.
Winners are written as Parquet before the append, which cuts the lineage (the
appended rows no longer depend on the table being written) and gives the
per-file insert counts from the same written rows.  They are written as they
were grouped, key by key, so the append finds each bucket's rows together and
moves none of them again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schema as S
from ledgerline.session import work_dir

# Buckets per stored table when none is given.  Match the session's shuffle
# partitions so loads line up with the buckets, and size it so one bucket
# file per load stays well under a task's memory (thousands for 100 TB).
DEFAULT_BUCKETS = 8


@dataclass(frozen=True)
class Store:
    """Where a pair of stored tables lives: a catalog database and folder."""

    database: str
    location: str
    buckets: int = DEFAULT_BUCKETS

    @property
    def clean_table(self) -> str:
        return f"`{self.database}`.`{S.CLEAN_TABLE}`"

    @property
    def reject_table(self) -> str:
        return f"`{self.database}`.`{S.REJECT_TABLE}`"


def create_tables(spark: SparkSession, store: Store) -> list[str]:
    """Create both stored tables if absent; return the names newly created.

    Existing tables and their rows are left exactly as they are.  Run ids
    are a STRING column, never a path-derived partition value, so ``007``
    and timestamp texts stay unchanged.
    """
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{store.database}` LOCATION '{store.location}'"
    )
    created = []
    specs = (
        (S.CLEAN_TABLE, S.CLEAN_DDL, S.CLEAN_KEY),
        (S.REJECT_TABLE, S.REJECT_DDL, S.REJECT_KEY),
    )
    for name, ddl, key in specs:
        if spark.catalog.tableExists(f"{store.database}.{name}"):
            continue
        keys = ", ".join(key)
        spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS `{store.database}`.`{name}` ({ddl})
            USING parquet
            CLUSTERED BY ({keys}) SORTED BY (run_id) INTO {store.buckets} BUCKETS
            LOCATION '{store.location}/{name}'
            """
        )
        created.append(name)
    return created


def _append(rows: DataFrame, table: str, fields: tuple[str, ...], key: tuple[str, ...], buckets: int) -> None:
    """Append rows with each bucket in one task, so a write adds one file per bucket."""
    rows.select(*fields).repartition(buckets, *key).write.insertInto(table)


def open_store(
    spark: SparkSession, store: Store, clean_history: DataFrame, reject_history: DataFrame
) -> Store:
    """Create the stored tables if absent, seeding new ones with history.

    History rows are copied as they are, duplicates and NULL amounts
    included, only into a table this call created; an existing table is
    never touched.
    """
    created = create_tables(spark, store)
    if S.CLEAN_TABLE in created:
        _append(clean_history, store.clean_table, S.CLEAN_FIELDS, S.CLEAN_KEY, store.buckets)
    if S.REJECT_TABLE in created:
        _append(reject_history, store.reject_table, S.REJECT_FIELDS, S.REJECT_KEY, store.buckets)
    return store


def _append_new(spark: SparkSession, new: DataFrame, table: str, fields: tuple[str, ...], key: tuple[str, ...], buckets: int) -> DataFrame:
    """Write the new rows aside, append them from there, and return them as written.

    The rows come grouped on the bucket key.  With as many shuffle partitions as
    buckets, each written file holds whole buckets, and appending it adds one
    file per bucket; otherwise the rows are dealt out again.
    """
    path = work_dir(spark, "appended_rows")
    new.write.option("compression", "zstd").parquet(path)
    appended = spark.read.schema(new.schema).parquet(path)
    if int(spark.conf.get("spark.sql.shuffle.partitions")) == buckets:
        appended.select(*fields).write.insertInto(table)
    else:
        _append(appended, table, fields, key, buckets)
    return appended


def stored_clean(spark: SparkSession, store: Store) -> DataFrame:
    return spark.table(store.clean_table)


def stored_rejected(spark: SparkSession, store: Store) -> DataFrame:
    return spark.table(store.reject_table)


def _load_order(batch: DataFrame) -> list[str]:
    return [c for c in ("received_at", "file_id", "line_no") if c in batch.columns]


def insert_if_absent(
    batch: DataFrame,
    stored: DataFrame,
    key: tuple[str, ...],
    fields: tuple[str, ...],
    required: tuple[str, ...],
) -> DataFrame:
    """Batch rows that an insert-if-absent load appends, with their file ids.

    Rows missing a ``required`` field are skipped.  Per key, the first row
    in load order (received_at, file_id, line_no) wins: a partial ``min`` of
    a struct leading with the load order, so a hot key combines map-side.
    The winners are anti-joined against the stored keys on exactly the
    bucket columns, so the stored side is read bucket by bucket without a
    shuffle.  A NULL id matches nothing, as under a unique constraint: such
    rows skip both the grouping and the anti-join and are all appended.
    """
    order = _load_order(batch)
    carried = [c for c in fields if c not in key] + [c for c in ("file_id", "line_no") if c not in order]
    loadable = batch
    for c in required:
        loadable = loadable.where(F.col(c).isNotNull())
    out_cols = [*key, *order, *carried]
    first = F.min(F.struct(*[F.col(c) for c in order + carried])).alias("_first")
    winners = (
        loadable.where(F.col("transaction_id").isNotNull())
        .groupBy(*key)
        .agg(first)
        .select(*key, *[F.col(f"_first.{c}").alias(c) for c in order + carried])
    )
    appended = winners.join(stored.select(*key), list(key), "left_anti")
    if "transaction_id" not in required:
        free = loadable.where(F.col("transaction_id").isNull()).select(*out_cols)
        appended = appended.unionByName(free.repartition(*key))
    return appended


def append_clean(spark: SparkSession, store: Store, batch: DataFrame) -> DataFrame:
    """Append a clean batch insert-if-absent; return the appended rows.

    A row is skipped when a field is NULL, when its key is stored, or when
    an earlier batch row (by received_at, file_id, line_no) has the key.
    """
    new = insert_if_absent(batch, stored_clean(spark, store), S.CLEAN_KEY, S.CLEAN_FIELDS, S.CLEAN_FIELDS)
    return _append_new(spark, new, store.clean_table, S.CLEAN_FIELDS, S.CLEAN_KEY, store.buckets)


def append_rejected(spark: SparkSession, store: Store, batch: DataFrame) -> DataFrame:
    """Append a rejected batch insert-if-absent; return the appended rows.

    A row is skipped when its reason or run is NULL, when its raw key is
    stored, or when an earlier batch row has the key.  All empty ids of one
    run and reason collapse to the first; padded ids stay distinct.
    """
    stored = stored_rejected(spark, store)
    new = insert_if_absent(batch, stored, S.REJECT_KEY, S.REJECT_FIELDS, ("error_reason", "run_id"))
    return _append_new(spark, new, store.reject_table, S.REJECT_FIELDS, S.REJECT_KEY, store.buckets)


def table_folder(spark: SparkSession, table: str) -> str:
    """The folder that a stored table reads at present."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type


def take_over(spark: SparkSession, store: Store, successor: Store) -> None:
    """Let the tables of ``store`` read what ``successor`` holds.

    Only the folder that each table names changes, so readers see the old rows
    or the new ones.  The old folders stay as they are.  The successor's own
    table names are dropped; its emptied database must stay, since some
    catalogs delete a database's folder with it.
    """
    for old, new in ((store.clean_table, successor.clean_table), (store.reject_table, successor.reject_table)):
        spark.sql(f"ALTER TABLE {old} SET LOCATION '{table_folder(spark, new)}'")
        spark.catalog.refreshTable(old)
        spark.sql(f"DROP TABLE {new}")
