"""Steps the operators share: tables written once and read back, and one row per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared working folder and reread it.

    The reread table has no lineage, so an executor lost later costs a file
    read instead of the work before it, and each use reads only the columns
    it needs.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def first_of_each(rows: DataFrame, key: Column, *order: Column) -> DataFrame:
    """The first row of every group of equal ``key``, with the columns of ``rows``.

    Smaller values of ``order`` come first and NULLs last; of rows that tie, any
    one stays.  Each task sends on one row per group, however many it has.
    """
    place = F.struct(*[part for i, by in enumerate(order) for part in (by.isNull().alias(f"n{i}"), by.alias(f"v{i}"))])
    first = F.min_by(F.struct(*rows.columns), place).alias("_row")
    return rows.groupBy(key.alias("_key")).agg(first).select("_row.*")
