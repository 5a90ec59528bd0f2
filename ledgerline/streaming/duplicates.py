"""Duplicate flags for lines that arrive in pieces, with per-file state.

Lines of one file may span many micro-batches.  State is kept per (file,
id bucket): the first valid line number of every id seen in that bucket,
packed into one compressed value.  Hashing ids into buckets splits a file's
state over many keys and tasks, rather than one growing id set per file.
Most buckets bring few lines at a time, so each is flagged in one plain pass
over its lines and gives one table of flags; a call's fixed cost is what a
stream of many small files pays for.  Lines come one Arrow chunk at a time,
so a hot id's lines are never gathered in Python.

No time limit applies: a piece may arrive days after the one before it and is
still judged against all earlier lines.  A file's state lasts until its end
mark, a row with its ``file_id`` and no ``line_no``, which lands with or after
its last lines.  The stream must deliver a file's lines in line order across
batches, as a delivered file is read.
"""

from __future__ import annotations

import json
import sys
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from ledgerline.operators import validation as V

# Ship this module's task-side functions by value, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FLAG_DDL = "file_id BIGINT, line_no BIGINT, transaction_id STRING, is_duplicate BOOLEAN"
STATE_DDL = "first_lines BINARY"

# Id buckets per file; more buckets mean smaller state entries per key.
DEFAULT_BUCKETS = 16


# Flags are handed on in tables of about this many lines.
ROWS_PER_TABLE = 50_000


def _packed(first_lines: dict[str, int]) -> bytes:
    return zlib.compress(json.dumps(first_lines).encode(), 1)


def _unpacked(packed: bytes) -> dict[str, int]:
    return json.loads(zlib.decompress(packed))


def _flags(file_id: int, flagged: list[tuple[int, str, bool]]) -> pd.DataFrame:
    line_no, transaction_id, duplicate = zip(*flagged)
    return pd.DataFrame({"file_id": file_id, "line_no": line_no, "transaction_id": transaction_id, "is_duplicate": duplicate})


def _flag_bucket(key, pdfs, state):
    """Flag one (file, id bucket)'s lines of a batch, chunk by chunk.

    Ids stored from earlier batches flag every line but their first.  For
    ids new in this batch, only the smallest line seen so far is held back;
    it is emitted as the first when the batch's lines are done, or as a
    duplicate when a smaller one turns up.  Memory follows the distinct
    ids, not the lines, so a hot id streams through.  The file's end mark
    removes the bucket's state once the batch's lines are flagged.
    """
    file_id = int(key[0])
    ended = False
    known = _unpacked(*state.get) if state.exists else {}
    fresh: dict[str, int] = {}
    flagged: list[tuple[int, str, bool]] = []
    for pdf in pdfs:
        for line, tid, is_end in zip(pdf["line_no"].tolist(), pdf["transaction_id"].tolist(), pdf["is_end"].tolist()):
            if is_end:
                ended = True
            elif tid in known:
                flagged.append((line, tid, line != known[tid]))
            else:
                first = fresh.setdefault(tid, line)
                if line != first:
                    flagged.append((max(line, first), tid, True))
                    fresh[tid] = min(line, first)
        if len(flagged) >= ROWS_PER_TABLE:
            yield _flags(file_id, flagged)
            flagged = []
    flagged += [(line, tid, False) for tid, line in fresh.items()]
    if flagged:
        yield _flags(file_id, flagged)
    if ended:
        state.remove()
    elif fresh:
        state.update((_packed(known | fresh),))


def flag_duplicates_stream(lines: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Streaming duplicate flags for valid lines of arriving file pieces.

    ``lines`` is a streaming DataFrame with ``file_id, line_no`` and the raw
    ``transaction_id, amount, currency``; a row without ``line_no`` marks its
    file's end.  Returns one row per valid line: ``file_id, line_no,
    transaction_id, is_duplicate``, equal to the batch flags once every
    piece has arrived.
    """
    is_end = F.col("line_no").isNull()
    bucket = F.pmod(F.xxhash64("norm_id"), F.lit(buckets)).cast("int")
    # An end mark goes to every bucket of its file.
    marked = F.when(is_end, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(bucket))
    valid = (
        V.with_field_verdicts(lines)
        .where(F.col("field_error").isNull() | is_end)
        .select(
            "file_id",
            F.coalesce("line_no", F.lit(0)).alias("line_no"),
            F.col("norm_id").alias("transaction_id"),
            is_end.alias("is_end"),
            F.explode(marked).alias("id_bucket"),
        )
    )

    return valid.groupBy("file_id", "id_bucket").applyInPandasWithState(
        _flag_bucket, FLAG_DDL, STATE_DDL, "append", GroupStateTimeout.NoTimeout
    )


def start_flag_duplicates(lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Write streaming duplicate flags to a Parquet folder, exactly once.

    The file sink's commit log and the checkpointed state make a restart
    resume where it stopped, with the same flags.
    """
    return (
        flag_duplicates_stream(lines)
        .writeStream.queryName("flag_duplicates")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start()
    )
