"""Shards by jump consistent hashing.

A key's shard depends on the key and the number of shards alone.  The key
jumps from shard to shard as shards are added; each jump is drawn from a hash
of the key and its present shard, so no table of shards is kept, and one more
shard takes its fair part of the rows while no row moves between old shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerline.llm.text import present

# Numbering works in this many slices of each shard.
SLICES = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a key; NULL is a key like others."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(state: Column, _: Column) -> Column:
        at = state["next"]
        drawn = (F.shiftrightunsigned(F.xxhash64(key, at), 1).cast("double") + 1) / float(2**63)
        ahead = F.least(F.floor((at + 1) / F.least(drawn, F.lit(1.0)).cast("double")).cast("double"), F.lit(float(shards)))
        moved = F.struct(at.alias("shard"), ahead.cast("int").alias("next"))
        return F.when(at < shards, moved).otherwise(state)

    # A key jumps about log(shards) times, so nearly all land in the first run
    # of jumps; later runs only look whether a key has landed.
    run = 8 + 3 * shards.bit_length()
    jumps = F.sequence(F.lit(1), F.lit(run))

    def jump_on(state: Column, _: Column) -> Column:
        return F.when(state["next"] < shards, F.aggregate(jumps, state, jump)).otherwise(state)

    start = F.struct(F.lit(0).alias("shard"), F.lit(0).alias("next"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(shards // run)), start, jump_on, lambda state: state["shard"])


def assign_shards(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless place in it from 0.

    A row's slice within its shard comes from a hash, so numbering needs no
    task that holds a whole shard: slice sizes give each slice its first slot.
    ``docs`` must give the same rows when read twice.  Rows of equal key and
    text are numbered in any order; an empty table gives an empty result.
    """
    part = F.pmod(F.xxhash64(F.col(key), F.crc32(present(F.col(text)))), F.lit(SLICES))
    placed = docs.withColumns({"shard": jump_shard(F.col(key), shards), "_slice": part})
    sizes = placed.groupBy("shard", "_slice").count()
    before = F.sum("count").over(W.partitionBy("shard").orderBy("_slice")) - F.col("count")
    # At most shards * SLICES rows, however large the corpus.
    first = F.broadcast(sizes.select("shard", "_slice", before.alias("_first")))
    place = F.row_number().over(W.partitionBy("shard", "_slice").orderBy(key))
    numbered = placed.withColumn("_place", place).join(first, ["shard", "_slice"])
    return numbered.withColumn("slot", F.col("_first") + F.col("_place") - 1).drop("_slice", "_first", "_place")


def write_shards(docs: DataFrame, path: str, shards: int = 16, key: str = "doc_id") -> None:
    """Write the documents under ``path``, one folder ``shard=N`` for each."""
    placed = docs.withColumn("shard", jump_shard(F.col(key), shards))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def shard_report(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Where each document goes, also with one more shard.

    ``size`` is the text's UTF-8 length plus one separator.
    """
    text = present(F.col("text"))
    sized = docs.select("doc_id", "text", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(sized, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
