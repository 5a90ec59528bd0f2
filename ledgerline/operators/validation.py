"""Validation of delivered files and their lines.

A file passes when its header holds the three required names.  Each line of
a passing file gets one verdict: its first field error (id, then amount,
then currency), else ``duplicate_transaction_id`` when an earlier valid line
of the same file has the same stripped id, else clean.  Clean lines carry
normalised values; rejected lines keep their raw text.

Plan shape.  Ids that a file holds more than once, and the first line of each,
are found by a partial aggregate, which combines map-side so that a placeholder
id repeated millions of times ships one row per task.  Only these ids are joined
back to the lines (see :func:`with_duplicate_flags`), in such a way that adaptive
execution splits the lines of a hot (file, id) across tasks.  File facts join the
lines after that, so they never move with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import schema as S
from ledgerline.functions import normalize_currency, normalize_id, parse_amount


# Lines whose ids one task groups at a time, some 100 bytes each in memory.
LINES_PER_PART = 1_000_000


# ---------------------------------------------------------------- headers


def header_status(files: DataFrame, header_col: str = "header_names") -> DataFrame:
    """Add ``header_ok``, ``missing``, ``found`` and ``message`` to files.

    Names match as exact strings: case and padding count, and extra or
    repeated names are allowed.  ``missing`` lists the absent required
    names sorted; ``found`` the distinct header names sorted by code point;
    ``message`` is NULL when the header is complete.
    """
    header = F.coalesce(F.col(header_col), F.array().cast("array<string>"))
    required = F.array(*[F.lit(name) for name in S.REQUIRED_HEADERS])
    missing = F.filter(required, lambda name: ~F.array_contains(header, name))
    found = F.array_sort(F.array_distinct(header))
    header_ok = F.size(missing) == 0
    message = F.when(
        ~header_ok,
        F.concat(
            F.lit("Missing required CSV headers: "),
            quoted_list(missing),
            F.lit(" (found: "),
            quoted_list(found),
            F.lit(")"),
        ),
    )
    return files.withColumns(
        {"missing": missing, "found": found, "header_ok": header_ok, "message": message}
    )


def quoted_list(names: Column) -> Column:
    """Render an array of names as ``['a', 'b']``."""
    quoted = F.transform(names, lambda n: F.concat(F.lit("'"), n, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


# ---------------------------------------------------------------- run ids


def resolved_run_id(given: Column, started_at: Column) -> Column:
    """The given run id, or the start time as text when it is NULL or empty.

    The text is the time as it is written, to the second; formatting would
    move times that the session's zone skips.
    """
    written = F.translate(F.substring(started_at.cast("string"), 1, 19), " ", "T")
    return F.when(given.isNull() | (given == ""), written).otherwise(given)


def stamp_run(files: DataFrame) -> DataFrame:
    """Replace each file's ``run_id`` by the resolved run id.

    A file without a run id takes its arrival time, standing in for the job
    start time; the value is fixed per file, so every output row of a file
    carries the same id.
    """
    return files.withColumn("run_id", resolved_run_id(F.col("run_id"), F.col("received_at")))


# ---------------------------------------------------------------- lines


def with_field_verdicts(lines: DataFrame) -> DataFrame:
    """Add ``norm_id``, ``norm_amount``, ``norm_currency`` and ``field_error``.

    ``field_error`` is the first failing check, id then amount then
    currency, or NULL when all three fields are valid.  A NULL raw field
    counts as empty text.
    """
    norm = lines.withColumns(
        {
            "norm_id": normalize_id("transaction_id"),
            "norm_amount": parse_amount("amount"),
            "norm_currency": normalize_currency("currency"),
        }
    )
    error = (
        F.when(F.col("norm_id").isNull(), F.lit(S.INVALID_ID))
        .when(F.col("norm_amount").isNull(), F.lit(S.INVALID_AMOUNT))
        .when(F.col("norm_currency").isNull(), F.lit(S.INVALID_CURRENCY))
    )
    return norm.withColumn("field_error", error)


def repeated_ids(verdicts: DataFrame) -> DataFrame:
    """The first valid line number of each id that two or more lines of a file hold.

    ``min`` and the count are computed partially on each map task before the
    shuffle, so a hot id costs one row per task, not one per line.  Most ids
    stand on one line, which needs no comparing, and go no further than here.
    Invalid lines share a blank id, which no valid line has: dropping them first
    would parse every field again in the filter.
    """
    valid_id = F.coalesce(F.when(F.col("field_error").isNull(), F.col("norm_id")), F.lit(""))
    return (
        verdicts.groupBy("file_id", valid_id.alias("_dup_key"))
        .agg(F.min("line_no").alias("_first_line"), F.count(F.lit(1)).alias("_lines"))
        .where(F.col("_lines") > 1)
        .drop("_lines")
    )


def with_duplicate_flags(verdicts: DataFrame) -> DataFrame:
    """Add ``is_duplicate`` to lines that already carry field verdicts.

    True for a valid line whose id an earlier valid line of the same file
    holds (exact, case-sensitive text); false for the first such line;
    NULL for invalid lines, which neither claim nor take an id.  Lines of
    different files never interact, even under one run id.

    The repeated ids are grouped on file and id alone; with a hash of both in
    front the planner shuffles these few rows once more, so both join inputs are
    plain shuffles and adaptive execution can split the lines of a hot
    (file, id) over tasks.  Joined on the two grouping columns, the aggregate
    would feed the join directly and a hot key's lines would all land in one
    task.  The hash also sorts as a number, where ids with a common beginning
    need a full comparison, and never moves with the lines.  Invalid lines take
    the hash of their line number, so that they spread over tasks.
    """
    repeated = repeated_ids(verdicts).withColumnRenamed("file_id", "_first_file")
    valid = F.col("field_error").isNull()
    same = [
        F.when(valid, F.xxhash64("file_id", "norm_id")).otherwise(F.xxhash64("line_no"))
        == F.xxhash64("_first_file", "_dup_key"),
        F.col("file_id") == F.col("_first_file"),
        F.col("norm_id") == F.col("_dup_key"),
    ]
    later = F.coalesce(F.col("line_no") > F.col("_first_line"), F.lit(False))
    return verdicts.join(repeated, same, "left").select(*verdicts.columns, F.when(valid, later).alias("is_duplicate"))


def judge_lines(lines: DataFrame) -> DataFrame:
    """Give every line its verdict in ``error_reason`` (NULL when clean).

    Expects ``file_id``, ``line_no`` and the raw ``transaction_id``,
    ``amount`` and ``currency``; other columns pass through.
    """
    judged = with_duplicate_flags(with_field_verdicts(lines))
    reason = F.coalesce(F.col("field_error"), F.when(F.col("is_duplicate"), F.lit(S.DUPLICATE_ID)))
    return judged.select("*", reason.alias("error_reason"))


# ---------------------------------------------------------------- files


def passing_files(files: DataFrame) -> DataFrame:
    """Files whose header is complete, with their resolved run id."""
    return stamp_run(header_status(files)).where("header_ok")


def file_facts(files: DataFrame, *facts: str) -> DataFrame:
    """``file_id`` and ``facts`` of every passing file, to be joined to lines.

    There is one short row per file against thousands of lines, so it is sent
    to the lines (some 100 bytes a file); the lines stay where they are.
    """
    return F.broadcast(passing_files(files).select("file_id", *facts))


def judged_file_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of files that pass the header check, with file facts and verdicts.

    Each file is validated as its own run: a re-delivered file is judged
    again, and files sharing a run id are still deduplicated per file.
    The lines are judged with their own fields only and take the file facts
    later steps use afterwards, so these never move with them.
    """
    ok = file_facts(files, "run_id", "received_at", "business_date", "source_system")
    return judge_lines(lines.join(ok.select("file_id"), "file_id", "left_semi")).join(ok, "file_id")


def clean_rows(judged: DataFrame) -> DataFrame:
    """Accepted lines with normalised id, amount and currency plus run id."""
    return judged.where(F.col("error_reason").isNull()).select(
        "file_id",
        "line_no",
        F.col("norm_id").alias("transaction_id"),
        F.col("norm_amount").alias("amount"),
        F.col("norm_currency").alias("currency"),
        "run_id",
    )


def rejected_rows(judged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rejected lines with their raw text (NULL as empty), reason and run id.

    Columns named in ``keep`` are carried along after the run id.
    """
    return judged.where(F.col("error_reason").isNotNull()).select(
        "file_id",
        "line_no",
        F.coalesce("transaction_id", F.lit("")).alias("transaction_id"),
        F.coalesce("amount", F.lit("")).alias("amount"),
        F.coalesce("currency", F.lit("")).alias("currency"),
        "error_reason",
        "run_id",
        *keep,
    )


def verdicts(judged: DataFrame) -> DataFrame:
    """One row per judged line: file, line, run and reason (NULL when clean)."""
    return judged.select("file_id", "line_no", "run_id", "error_reason")


def verdict_counts(judged: DataFrame) -> DataFrame:
    """Input, clean and rejected line counts of each file with judged lines."""
    clean = F.count_if(F.col("error_reason").isNull())
    lines = F.count(F.lit(1))
    return judged.groupBy("file_id").agg(
        lines.alias("input_rows"), clean.alias("clean_rows"), (lines - clean).alias("rejected_rows")
    )


def with_counts(files: DataFrame, counts: DataFrame, keep: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Each file's id, ``keep`` columns and counts; a file without lines gets three zeros."""
    counted = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("input_rows", "clean_rows", "rejected_rows")]
    return files.select("file_id", *keep).join(counts, "file_id", "left").select("file_id", *keep, *counted)


def parts_for(lines: DataFrame) -> int:
    """How many parts to deal ``lines`` out to, so that each fits a task's memory.

    The session's shuffle partitions, or more where these would get over
    ``LINES_PER_PART`` lines each.  Parquet counts lines without reading them.
    """
    least = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-lines.count() // LINES_PER_PART))


def clean_ids(files: DataFrame, lines: DataFrame, parts: int, folded: bool = False) -> DataFrame:
    """Ids with a clean line, once per passing file, with its run and arrival.

    An id has exactly one clean line in a file that holds it validly, so no
    line needs comparing with others.  Ids are dealt out to ``parts`` parts by
    file and id; with ``folded``, by file and lower-case id, kept in ``id_folded``,
    so that grouping on these two moves them no more.
    """
    valid = with_field_verdicts(lines).where(F.col("field_error").isNull())
    ids = valid.select("file_id", F.col("norm_id").alias("transaction_id"))
    if folded:
        ids = ids.withColumn("id_folded", F.lower("transaction_id"))
    dealt = ids.repartition(parts, "file_id", "id_folded" if folded else "transaction_id")
    return dealt.distinct().join(file_facts(files, "run_id", "received_at"), "file_id")


def line_counts_by_file(files: DataFrame, lines: DataFrame, keep: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Input, clean and rejected line counts for each passing file.

    Exactly one line is clean per file and valid id, so counting the ids
    counts the clean lines: lines are read and parsed once, and what is
    shuffled are partial counts, not lines.
    """
    valid_id = F.when(F.col("field_error").isNull(), F.col("norm_id")).alias("valid_id")
    per_id = with_field_verdicts(lines).groupBy("file_id", valid_id).agg(F.count(F.lit(1)).alias("n"))
    total, clean = F.sum("n"), F.count("valid_id")
    counts = per_id.groupBy("file_id").agg(
        total.alias("input_rows"), clean.alias("clean_rows"), (total - clean).alias("rejected_rows")
    )
    return with_counts(passing_files(files), counts, keep)
