"""Comparisons between delivered files: shared transactions and amount levels.

Both take clean lines as :func:`ledgerline.operators.upkeep.first_clean_lines`
gives them.  They read these several times, so pass a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRANSACTION = ("transaction_id", "amount", "currency")


def overlapping_files(clean: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Pairs of a file and an earlier one that holds ``min_share`` of its rows.

    A transaction that stands in very many files, such as a placeholder, would
    pair all of them.  So each file first sets aside its most widespread
    transactions, as long as these alone stay below ``min_share``: a pair that
    counts must share one of the others.  Only pairs found by those are then
    compared on the transactions set aside, which keeps every count exact.
    """
    spread = clean.groupBy(*TRANSACTION).agg(F.count(F.lit(1)).alias("files")).where("files > 1")
    shared = clean.select("file_id", "received_at", *TRANSACTION).join(spread, list(TRANSACTION))
    totals = clean.groupBy("file_id").agg(F.count(F.lit(1)).alias("total"))

    widest_first = Window.partitionBy("file_id").orderBy(F.desc("files"))
    levels = shared.groupBy("file_id", "files").agg(F.count(F.lit(1)).alias("n"))
    levels = levels.withColumn("n", F.sum("n").over(widest_first)).join(totals, "file_id")
    too_few = F.col("n") / F.col("total") < min_share
    limits = levels.groupBy("file_id", "total").agg(
        F.min(F.when(too_few, F.col("files"))).alias("aside_from"),
        F.coalesce(F.max(F.when(too_few, F.col("n"))), F.lit(0)).alias("aside"),
    )

    later = shared.join(limits, "file_id").withColumn("is_aside", F.coalesce(F.col("files") >= F.col("aside_from"), F.lit(False)))
    earlier = shared.select(F.col("file_id").alias("earlier_file_id"), F.col("received_at").alias("earlier_at"), *TRANSACTION)
    came_before = F.struct("earlier_at", "earlier_file_id") < F.struct("received_at", "file_id")
    pairs = (
        later.where("NOT is_aside")
        .join(earlier, list(TRANSACTION))
        .where(came_before)
        .groupBy("file_id", "earlier_file_id", "total", "aside")
        .agg(F.count(F.lit(1)).alias("found"))
        .where((F.col("found") + F.col("aside")) / F.col("total") >= min_share)
    )
    others = (
        later.where("is_aside")
        .select("file_id", *TRANSACTION)
        .join(pairs.select("file_id", "earlier_file_id"), "file_id")
        .join(earlier.drop("earlier_at"), ["earlier_file_id", *TRANSACTION])
        .groupBy("file_id", "earlier_file_id")
        .agg(F.count(F.lit(1)).alias("more"))
    )
    rows = F.col("found") + F.coalesce("more", F.lit(0))
    return (
        pairs.join(others, ["file_id", "earlier_file_id"], "left")
        .select("file_id", "earlier_file_id", rows.alias("shared_rows"), (rows / F.col("total")).alias("shared_share"))
        .where(F.col("shared_share") >= min_share)
    )


def exact_medians(rows: DataFrame, keys: tuple[str, ...], value: str) -> DataFrame:
    """``row_count`` and exact ``median`` of a numeric column for each key.

    An estimate first brackets the middle of each group.  Values below the
    bracket are only counted, and just those inside it are put in order, so a
    group of any size never has to fit into one task's memory.
    """
    brackets = rows.groupBy(*keys).agg(
        F.percentile_approx(value, [0.49, 0.51], 1000).alias("_bracket"), F.count(F.lit(1)).alias("row_count")
    )
    counted = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).join(brackets, list(keys))
    low, high = F.col("_bracket")[0], F.col("_bracket")[1]
    # All values below a bracket count as one, which comes first in order.
    placed = F.when(F.col(value) >= low, F.col(value))
    near = counted.where(F.col(value) <= high).groupBy(*keys, "row_count", placed.alias("_value")).agg(F.sum("_n").alias("_n"))
    rank = F.sum("_n").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_value")))
    ranked = near.withColumn("_rank", rank).where(F.col("_value").isNotNull())
    lower = F.min(F.when(F.col("_rank") >= F.expr("(row_count + 1) div 2"), F.col("_value")))
    upper = F.min(F.when(F.col("_rank") >= F.expr("row_count div 2 + 1"), F.col("_value")))
    return ranked.groupBy(*keys, "row_count").agg((lower / 2 + upper / 2).alias("median"))


def amount_levels(clean: DataFrame) -> DataFrame:
    """Each file's median amount per currency beside its sender's usual one.

    The usual median is that of the sender's file medians, each file counting
    once.  NaN and infinite amounts are left out; ``level`` is NULL where the
    usual median is 0.
    """
    finite = clean.where("NOT isnan(amount) AND abs(amount) < double('Infinity')")
    files = exact_medians(finite, ("file_id", "source_system", "currency"), "amount").withColumnRenamed("median", "file_median")
    usual = files.groupBy("source_system", "currency").agg(F.median("file_median").alias("usual_median"))
    level = F.when(F.col("usual_median") != 0, F.col("file_median") / F.col("usual_median"))
    return files.join(usual, ["source_system", "currency"]).select(
        "file_id", "source_system", "currency", "row_count", "file_median", "usual_median", level.alias("level")
    )
