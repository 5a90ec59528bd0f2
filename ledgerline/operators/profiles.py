"""Profiles of delivered files and validated lines.

These reports look at the feed itself: senders, arrival times, repeated
deliveries and ids, and how each raw field fares.  All are aggregations
that combine partially before their shuffle; where two aggregates meet, each
side is reduced to one row per key before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import schema as S
from ledgerline.functions import finite_sum, normalize_currency, parse_amount, strip_ws
from ledgerline.operators import validation as V

def _rows():
    return F.count(F.lit(1))


def _zero():
    return F.lit(0).cast("bigint")


def line_counts(lines: DataFrame) -> DataFrame:
    """Lines per file."""
    return lines.groupBy("file_id").agg(_rows().alias("line_count"))


def cross_run_duplicate_ids(ids: DataFrame) -> DataFrame:
    """Normalised ids that are clean under at least two distinct runs.

    ``ids`` has each file's clean ids once, with run_id and received_at.
    """
    return (
        ids.groupBy("transaction_id")
        .agg(
            F.count_distinct("run_id").alias("run_count"),
            _rows().alias("file_count"),
            F.min(F.struct("received_at", "file_id", "run_id")).alias("_first"),
        )
        .where(F.col("run_count") >= 2)
        .select("transaction_id", "run_count", "file_count", F.col("_first.run_id").alias("first_run_id"))
    )


def id_variant_collisions(ids: DataFrame) -> DataFrame:
    """Per file, clean ids that differ only in letter case (Unicode lower-case).

    ``ids`` has each file's clean ids once, with their lower-case form in
    ``id_folded``; each stands for one clean line.
    """
    return (
        ids.groupBy("file_id", "id_folded")
        .agg(_rows().alias("variants"), _rows().alias("lines"))
        .where(F.col("variants") >= 2)
    )


def late_files(files: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """Deliveries received more than ``max_lag_days`` after their business day."""
    lag = F.datediff(F.to_date("received_at"), F.col("business_date")).cast("int")
    return (
        files.withColumn("lag_days", lag)
        .where(F.col("lag_days") > F.lit(max_lag_days))
        .select("file_id", "source_system", "business_date", "received_at", "lag_days")
    )


def field_error_profile(lines: DataFrame) -> DataFrame:
    """Missing, blank, invalid and valid counts for each raw field.

    One pass over the lines computes all twelve counts; each field is judged
    on its own, regardless of the order the checks run in.
    """
    aggs = []
    checks = {
        "transaction_id": None,
        "amount": parse_amount,
        "currency": normalize_currency,
    }
    for field, parse in checks.items():
        c = F.col(field)
        blank = c.isNotNull() & (strip_ws(c) == "")
        invalid = c.isNotNull() & ~blank & (parse(c).isNull() if parse else F.lit(False))
        aggs += [
            F.count_if(c.isNull()).alias(f"{field}__missing"),
            F.count_if(blank).alias(f"{field}__blank"),
            F.count_if(invalid).alias(f"{field}__invalid"),
        ]
    totals = lines.agg(_rows().alias("_rows"), *aggs)
    stacked = ", ".join(
        f"'{f}', `{f}__missing`, `{f}__blank`, `{f}__invalid`" for f in checks
    )
    return totals.selectExpr(
        f"stack({len(checks)}, {stacked}) AS (field, missing, blank, invalid)", "_rows"
    ).select(
        "field",
        "missing",
        "blank",
        "invalid",
        (F.col("_rows") - F.col("missing") - F.col("blank") - F.col("invalid")).alias("valid"),
    )


def _summed_counts(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(
        F.sum("input_rows").alias("input_rows"), F.sum("rejected_rows").alias("rejected_rows")
    )


def _rate() -> F.Column:
    return F.when(F.col("input_rows") > 0, F.col("rejected_rows") / F.col("input_rows"))


def reject_rate_by_source(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per sender: files, failed headers, lines of passing files, rejects, rate."""
    status = V.header_status(files)
    per_source = status.groupBy("source_system").agg(
        _rows().alias("files"), F.count_if(~F.col("header_ok")).alias("failed_files")
    )
    counts = _summed_counts(V.line_counts_by_file(files, lines, keep=("source_system",)), "source_system")
    return (
        per_source.join(counts, "source_system", "left")
        .withColumn("input_rows", F.coalesce("input_rows", _zero()))
        .withColumn("rejected_rows", F.coalesce("rejected_rows", _zero()))
        .withColumn("reject_rate", _rate())
        .select("source_system", "files", "failed_files", "input_rows", "rejected_rows", "reject_rate")
    )


def reject_rate_trend(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per arrival day of passing files: files, lines, rejects and rate."""
    ok = V.passing_files(files).withColumn("received_date", F.to_date("received_at"))
    per_day = ok.groupBy("received_date").agg(_rows().alias("files"))
    counted = V.line_counts_by_file(files, lines, keep=("received_at",))
    counts = _summed_counts(counted.withColumn("received_date", F.to_date("received_at")), "received_date")
    return (
        per_day.join(counts, "received_date", "left")
        .withColumn("input_rows", F.coalesce("input_rows", _zero()))
        .withColumn("rejected_rows", F.coalesce("rejected_rows", _zero()))
        .withColumn("reject_rate", _rate())
        .select("received_date", "files", "input_rows", "rejected_rows", "reject_rate")
    )


def run_manifest(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per resolved run: files, failures, senders, arrival window, lines."""
    status = V.stamp_run(V.header_status(files))
    with_lines = status.join(line_counts(lines), "file_id", "left")
    return with_lines.groupBy("run_id").agg(
        _rows().alias("file_count"),
        F.count_if(~F.col("header_ok")).alias("failed_files"),
        F.array_sort(F.collect_set("source_system")).alias("source_systems"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.coalesce(F.sum("line_count"), _zero()).alias("line_count"),
    )


def shared_run_ids(files: DataFrame) -> DataFrame:
    """Resolved run ids carried by two or more distinct file names."""
    return (
        V.stamp_run(files)
        .groupBy("run_id")
        .agg(F.array_sort(F.collect_set("file_name")).alias("file_names"), _rows().alias("file_count"))
        .where(F.size("file_names") >= 2)
    )


def redelivered_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files repeating an earlier delivery's name, and whether lines match.

    Lines are compared exactly, not by hash: each line of the repeat is
    joined to the original's line with the same number and all fields equal
    (NULL equal to NULL); the lines match when every line found its twin and
    both files have the same number of lines.
    """
    first = files.groupBy("file_name").agg(
        F.min(F.struct("received_at", "file_id")).alias("_first")
    )
    repeats = (
        files.join(first, "file_name")
        .where(F.col("file_id") != F.col("_first.file_id"))
        .select("file_id", "file_name", F.col("_first.file_id").alias("first_file_id"))
    )
    fields = ["transaction_id", "amount", "currency", "note"]
    mine = lines.join(repeats.select("file_id", "first_file_id"), "file_id")
    originals = repeats.select(F.col("first_file_id").alias("file_id")).distinct()
    original_lines = lines.join(originals, "file_id", "left_semi")
    theirs = original_lines.select(
        F.col("file_id").alias("_o_file_id"),
        F.col("line_no").alias("_o_line_no"),
        *[F.col(c).alias(f"_o_{c}") for c in fields],
    )
    cond = [F.col("first_file_id") == F.col("_o_file_id"), F.col("line_no") == F.col("_o_line_no")]
    cond += [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in fields]
    matched = (
        mine.join(theirs, cond, "left")
        .groupBy("file_id")
        .agg(_rows().alias("_mine"), F.count("_o_line_no").alias("_matched"))
    )
    counts = line_counts(original_lines)
    return (
        repeats.join(matched, "file_id", "left")
        .join(counts.select(F.col("file_id").alias("first_file_id"), F.col("line_count").alias("_theirs")),
              "first_file_id", "left")
        .select(
            "file_id",
            "file_name",
            "first_file_id",
            (
                (F.coalesce("_mine", _zero()) == F.coalesce("_matched", _zero()))
                & (F.coalesce("_mine", _zero()) == F.coalesce("_theirs", _zero()))
            ).alias("same_lines"),
        )
    )


def daily_currency_totals(clean: DataFrame) -> DataFrame:
    """Clean rows and finite totals per business day and currency."""
    return clean.groupBy("business_date", "currency").agg(
        _rows().alias("row_count"), finite_sum("amount").alias("total_amount")
    )


def heavy_hitter_ids(lines: DataFrame, share: float = 0.005) -> DataFrame:
    """Normalised ids holding at least ``share`` of all lines, exact counts.

    The per-id count combines map-side, so a placeholder on a tenth of all
    lines ships one partial count per task; the line total is counted
    first and the cut-off applied as a constant.
    """
    ids = lines.select(V.normalize_id("transaction_id").alias("transaction_id"))
    total = lines.count()
    per_id = ids.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        _rows().alias("line_estimate")
    )
    return per_id.where(F.col("line_estimate") >= F.lit(share * total))


def missing_business_days(files: DataFrame) -> DataFrame:
    """Stretches of days for which a sender delivered no file with a complete header.

    Only days between a sender's first and last covered day count; files
    without a business day cover none.
    """
    covered = V.passing_files(files).where("business_date IS NOT NULL").select("source_system", "business_date").distinct()
    # One row per sender and calendar day, however many files arrive.
    before = F.lag("business_date").over(Window.partitionBy("source_system").orderBy("business_date"))
    return (
        covered.withColumn("before", before)
        .withColumn("gap_days", F.datediff("business_date", "before") - 1)
        .where("gap_days > 0")
        .select(
            "source_system",
            F.date_add("before", 1).alias("gap_start"),
            F.date_sub("business_date", 1).alias("gap_end"),
            "gap_days",
        )
    )


def duplicate_amount_conflicts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Ids that valid lines of one file repeat with different amounts.

    Lines are first counted per amount, so an id on very many lines moves as
    few rows.  ``kept_amount`` is that of the first line, which stays clean.
    """
    passing = V.passing_files(files).select("file_id")
    valid = V.with_field_verdicts(lines).where(F.col("field_error").isNull())
    amounts = valid.groupBy("file_id", F.col("norm_id").alias("transaction_id"), "norm_amount").agg(
        _rows().alias("n"), F.min("line_no").alias("first_line")
    )
    ids = amounts.groupBy("file_id", "transaction_id").agg(
        F.sum("n").alias("line_count"),
        F.min(F.struct("first_line", "norm_amount", "n")).alias("kept"),
        _rows().alias("distinct_amounts"),
    )
    return (
        ids.where("distinct_amounts > 1")
        .join(passing, "file_id", "left_semi")
        .select(
            "file_id",
            "transaction_id",
            "line_count",
            F.col("kept.norm_amount").alias("kept_amount"),
            "distinct_amounts",
            (F.col("line_count") - F.col("kept.n")).alias("conflicting_lines"),
        )
    )


def reject_reason_shift(files: DataFrame, lines: DataFrame) -> DataFrame:
    """How each reason's share of a sender's rejected lines moves between weeks.

    Weeks start on Monday and follow the arrival time; each is compared with
    the sender's latest earlier week that has rejected lines.  Of the valid
    lines of one id in a file all but one are duplicates, so counting them
    needs no comparison of lines.
    """
    valid_id = F.when(F.col("field_error").isNull(), F.col("norm_id")).alias("valid_id")
    per_id = V.with_field_verdicts(lines).groupBy("file_id", "field_error", valid_id).agg(_rows().alias("n"))
    rejected = F.when(F.col("field_error").isNull(), F.col("n") - 1).otherwise(F.col("n"))
    reason = F.coalesce("field_error", F.lit(S.DUPLICATE_ID)).alias("error_reason")
    per_file = per_id.groupBy("file_id", reason).agg(F.sum(rejected).alias("n")).where("n > 0")
    week = F.trunc(F.to_date("received_at"), "week").alias("week_start")
    arrived = V.passing_files(files).where("received_at IS NOT NULL").select("file_id", "source_system", week)
    counts = per_file.join(arrived, "file_id").groupBy("source_system", "week_start", "error_reason").agg(F.sum("n").alias("n"))
    # At most four reasons a week, and one row per sender and week.
    weeks = counts.groupBy("source_system", "week_start").agg(
        F.map_from_entries(F.collect_list(F.struct("error_reason", "n"))).alias("now"), F.sum("n").alias("total")
    )
    in_order = Window.partitionBy("source_system").orderBy("week_start")
    earlier = F.lag(F.struct("week_start", "now", "total")).over(in_order)

    def share(reasons: str, total: str) -> F.Column:
        return F.coalesce(F.try_element_at(reasons, F.col("error_reason")), _zero()) / F.col(total)

    compared = weeks.withColumn("earlier", earlier).where("earlier IS NOT NULL")
    either = F.array_union(F.map_keys("now"), F.map_keys("earlier.now"))
    return (
        compared.withColumn("error_reason", F.explode(either))
        .withColumns({"share": share("now", "total"), "previous_share": share("earlier.now", "earlier.total")})
        .select(
            "source_system",
            "week_start",
            F.col("earlier.week_start").alias("previous_week_start"),
            "error_reason",
            "share",
            "previous_share",
            (F.col("share") - F.col("previous_share")).alias("share_change"),
        )
    )


def store_growth_by_month(clean: DataFrame, rejected: DataFrame, files: DataFrame, starts: DataFrame) -> DataFrame:
    """Stored rows by the calendar month in which their run first started.

    ``starts`` has ``run_id`` and ``started_at``; the arrival of a run's
    files counts as a start too.  Rows of runs without a start have a NULL
    month.
    """
    arrived = V.stamp_run(files).select("run_id", F.col("received_at").alias("started_at"))
    known = starts.select("run_id", "started_at").unionByName(arrived)
    month = F.trunc(F.to_date(F.min("started_at")), "month").alias("month")
    months = known.groupBy("run_id").agg(month)
    per_run = (
        clean.select("run_id", F.lit(1).alias("c"), F.lit(0).alias("r"))
        .unionByName(rejected.select("run_id", F.lit(0).alias("c"), F.lit(1).alias("r")))
        .groupBy("run_id")
        .agg(F.sum("c").alias("clean_rows"), F.sum("r").alias("rejected_rows"))
    )
    return (
        per_run.join(months, "run_id", "left")
        .groupBy("month")
        .agg(F.sum("clean_rows").alias("clean_rows"), F.sum("rejected_rows").alias("rejected_rows"))
    )
