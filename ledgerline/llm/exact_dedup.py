"""Exact duplicates by counting quotient filters and a check of the bytes.

Every partition counts its texts' fingerprints in a quotient filter: the
fingerprint's leading bits name a run, the rest is a remainder kept sorted in
that run with its count.  Runs of the same name merge without loss, so the
merged filters hold exact counts of all fingerprints while only remainders
move.  A text whose fingerprint counts once is unique; the others are grouped
by their bytes.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import first_of_each, stage
from ledgerline.llm.text import present, without_spaces

# Leading fingerprint bits that name a run.  Runs are merged one at a time,
# so with 4096 runs ten billion texts need 20 MB for each.
QUOTIENT_BITS = 12
REMAINDER_BITS = 64 - QUOTIENT_BITS
FILTER = "quotient long, remainders array<long>, counts array<long>"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _summed(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, with their summed counts."""
    distinct, place = np.unique(prints, return_inverse=True)
    return distinct, np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64)


def build_filter(batches):
    """One partition's fingerprints as the runs of a counting quotient filter."""
    prints, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        more = batch.column(0).to_numpy().view(np.uint64)
        prints, counts = _summed(np.concatenate([prints, more]), np.concatenate([counts, np.ones(len(more), np.int64)]))
    quotients = (prints >> np.uint64(REMAINDER_BITS)).astype(np.int64)
    remainders = (prints & np.uint64((1 << REMAINDER_BITS) - 1)).astype(np.int64)
    names, starts = np.unique(quotients, return_index=True)
    offsets = pa.array(np.append(starts, len(prints)), pa.int32())
    runs = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (remainders, counts)]
    yield pa.RecordBatch.from_arrays([pa.array(names), *runs], ["quotient", "remainders", "counts"])


def merge_filters(batches):
    """Merge runs of equal quotient; yield the fingerprints counted twice or more.

    Rows arrive ordered by quotient, so only the last run is held over.
    """
    prints, counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def repeated(upto: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(prints[:upto][counts[:upto] > 1].view(np.int64))], ["print"])

    for batch in batches:
        runs = batch.column(1)
        names = np.repeat(batch.column(0).to_numpy(), runs.value_lengths().to_numpy()).astype(np.uint64)
        more = (names << np.uint64(REMAINDER_BITS)) | runs.flatten().to_numpy().astype(np.uint64)
        prints, counts = _summed(np.concatenate([prints, more]), np.concatenate([counts, batch.column(2).flatten().to_numpy()]))
        if len(prints):
            last = np.searchsorted(prints, prints[-1] >> np.uint64(REMAINDER_BITS) << np.uint64(REMAINDER_BITS))
            yield repeated(last)
            prints, counts = prints[last:], counts[last:]
    yield repeated(len(prints))


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """Fingerprints (``print``) that stand in more than one row of ``prints``."""
    filters = prints.select("print").mapInArrow(build_filter, FILTER)
    return filters.repartition("quotient").sortWithinPartitions("quotient").mapInArrow(merge_filters, "print long")


def mark_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Tell for every row which row of its equal texts stays.

    Texts are equal when identical without ASCII white space; NULL counts as
    empty.  Of equal texts the one with the most code points stays, then the
    one with the smallest id; a NULL id comes last.  Adds ``text_sha256`` (of
    the text without white space), ``keep_id``, ``group_size`` and ``kept``;
    columns of these names are replaced.  Rows that repeat the staying row's
    id and length are all marked kept (:func:`drop_duplicates` leaves one).
    """
    body = without_spaces(present(F.col(text)))
    sizes = F.length(present(F.col(text)))
    keyed = docs.select(F.xxhash64(body).alias("print"), F.col(doc_id).alias("id"), sizes.alias("chars"), body.alias("body"))
    repeated = stage(repeated_fingerprints(keyed), "repeated")
    # A written table's size is known: a small one is broadcast and no text
    # moves but suspects; beyond Spark's limit both sides are shuffled.
    suspects = keyed.join(repeated, "print", "left_semi")
    # The bytes themselves are the grouping key; copies combine before moving.
    by_bytes = suspects.groupBy("body", "chars").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    longest = F.struct((-F.col("chars")).alias("order"), F.col("id").isNull().alias("unknown"), "id", "chars")
    classes = (
        by_bytes.select(F.sha2("body", 256).alias("sha"), longest.alias("first"), "copies")
        .groupBy("sha")
        .agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))
        .where("copies > 1")
        .select(F.struct("sha").alias("_class"), "first", "copies")
    )
    classes = stage(classes, "classes")
    marked = docs.drop("text_sha256", "keep_id", "group_size", "kept").withColumns(
        {"text_sha256": F.sha2(body, 256), "_chars": sizes}
    )
    # Where the classes are too many to broadcast, the struct key has both sides
    # shuffled, so a text with very many copies can be split over tasks.
    joined = marked.withColumn("_class", F.struct(F.col("text_sha256").alias("sha"))).join(classes, "_class", "left")
    alone = F.col("copies").isNull()

    def of_class(value: Column, single: Column) -> Column:
        return F.when(alone, single).otherwise(value)

    return joined.withColumns(
        {
            "keep_id": of_class(F.col("first.id"), F.col(doc_id)),
            "group_size": of_class(F.col("copies"), F.lit(1).cast("long")),
            "kept": of_class(F.col("first.id").eqNullSafe(F.col(doc_id)) & (F.col("first.chars") == F.col("_chars")), F.lit(True)),
        }
    ).drop("_class", "_chars", "first", "copies")


def drop_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Leave one row of every group of equal texts, with the input's columns.

    The row that stays is the one :func:`mark_duplicates` keeps.  Only texts whose
    fingerprint repeats are compared; all others pass through where they are, or
    are shuffled once where the repeated fingerprints are too many to broadcast.
    """
    body = without_spaces(present(F.col(text)))
    keyed = docs.select(F.xxhash64(body).alias("_print"), F.struct(*docs.columns).alias("_row"))
    repeated = stage(repeated_fingerprints(docs.select(F.xxhash64(body).alias("print"))), "repeated")
    repeated = repeated.withColumnRenamed("print", "_print")
    alone = keyed.join(repeated, "_print", "left_anti").select("_row.*")
    suspects = keyed.join(repeated, "_print", "left_semi").select("_row.*")
    return alone.unionByName(first_of_each(suspects, F.sha2(body, 256), -F.length(present(F.col(text))), F.col(doc_id)))


def exact_duplicate_report(docs: DataFrame) -> DataFrame:
    """For each document the one that stays in its place, and the group's size."""
    marked = mark_duplicates(docs.select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
