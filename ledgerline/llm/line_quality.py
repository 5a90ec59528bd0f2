"""Quality rules: repetition inside a document, and lines many documents share.

A page's menu or notice is normal prose on its own; only its frequency across
documents gives it away.  Normalised lines are hashed, the distinct documents
of each host that hold a line are counted, lines in too many are taken out,
and documents with too little text left are rejected.  Counts of symbols,
repeated lines and repeated word windows describe each document by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage
from ledgerline.llm.text import WORD, ascii_lower, let, present, without_spaces

SYMBOLS = "#*$%&|<>"
# Words in a window; a window found twice is repetition.
WINDOW = 8
# A document below this many words is too short to use.
LEAST_WORDS = 20
# Largest share of words in repeated windows, in percent.
MOST_REPEATED = 30
# Share of a host's distinct documents that may hold a line before it counts as
# boilerplate, and the least number that may.
LINE_SHARE = 0.05
LINE_LIMIT = 10
# Share of its characters a document must keep once such lines are out.
LEAST_LEFT = 0.2


def _pairs(hashes: Column, step: int) -> Column:
    """Hashes of runs twice as long: each element with the one ``step`` on."""

    def joined(h: Column) -> Column:
        size = F.greatest(F.size(h) - step, F.lit(0))
        return F.zip_with(F.slice(h, F.lit(1), size), F.slice(h, F.lit(step + 1), size), lambda a, b: F.xxhash64(a, b))

    return let(hashes, joined)


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of every window of eight words, by doubling."""
    return _pairs(_pairs(_pairs(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)


def _covered(windows: Column) -> Column:
    """Words inside windows whose hash occurs more than once."""
    none = F.array().cast("array<int>")

    def twins(ordered: Column) -> Column:
        pairs = F.zip_with(
            F.slice(ordered, F.lit(1), F.size(ordered) - 1),
            F.slice(ordered, F.lit(2), F.size(ordered) - 1),
            lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])).otherwise(none),
        )
        return F.sort_array(F.array_distinct(F.flatten(pairs)))

    def covered(starts: Column) -> Column:
        steps = F.zip_with(
            F.slice(starts, F.lit(1), F.size(starts) - 1),
            F.slice(starts, F.lit(2), F.size(starts) - 1),
            lambda a, b: F.least(b - a, F.lit(WINDOW)),
        )
        return F.aggregate(steps, F.lit(WINDOW).cast("long"), lambda total, step: total + step)

    def counted(h: Column) -> Column:
        placed = F.transform(h, lambda value, at: F.struct(value.alias("hash"), at.alias("at")))
        repeats = F.size(F.array_distinct(h)) < F.size(h)
        return F.when(repeats, let(let(F.sort_array(placed), twins), covered)).otherwise(F.lit(0).cast("long"))

    return let(windows, counted)


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what each text shows by itself; NULL counts as empty.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words in eight-word windows the text holds twice or
    more, the first included.
    """
    body = present(F.col(text))
    words = F.regexp_extract_all(body, F.lit(WORD), F.lit(0))

    def repeated_lines(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    full = F.filter(F.split(body, "\n", -1), lambda line: without_spaces(line) != "")
    from_words = let(
        words,
        lambda w: F.struct(F.size(w).cast("long").alias("n"), _covered(_window_hashes(w)).alias("repeated")),
    )
    counted = docs.withColumns(
        {
            "_words": from_words,
            "word_chars": F.length(without_spaces(body)).cast("long"),
            "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": let(full, repeated_lines).cast("long"),
        }
    )
    return counted.withColumns({"n_words": F.col("_words.n"), "n_repeat_words": F.col("_words.repeated")}).drop("_words")


def _line_table(docs: DataFrame, text: str) -> DataFrame:
    """One row per line of each document: its place, hash and characters.

    Lines are compared in lower case, digits as 0, without white space.
    """
    body = present(F.col(text))
    lines = F.split(F.regexp_replace(ascii_lower(body), "[0-9]+", "0"), "\n", -1)
    placed = F.transform(F.transform(lines, without_spaces), lambda line, place: F.struct(line.alias("bare"), place.alias("place")))
    full = F.filter(placed, lambda at: at["bare"] != "")
    hashed = F.transform(full, lambda at: F.struct(at["place"].alias("place"), F.xxhash64(at["bare"]).alias("line"), F.length(at["bare"]).alias("chars")))
    return docs.select("_doc", F.explode(hashed).alias("at")).select("_doc", "at.*")


def _without_lines(text: Column, places: Column) -> Column:
    """The text without the lines at ``places``, counted from 0."""

    def left(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(kept, lambda place: F.get(lines, place)), "\n")

    return let(F.split(text, "\n", -1), left)


def shared_lines(docs: DataFrame, text: str, limit: int, share: float) -> DataFrame:
    """Places and characters of the lines a document (``_doc``) shares widely.

    Those are lines in more than ``share`` of the host's distinct texts, and in
    more than ``limit``, so the verdict does not hang on the corpus's size.
    A line counts once per distinct text, so exact copies of a page do not
    make its lines boilerplate.  Documents without such lines are absent.
    """
    lines = _line_table(docs, text).withColumn("shared", F.struct("_doc.host", "line"))
    # The wrapped host has both sides shuffled where they are not broadcast.
    hosts = docs.groupBy("_doc.host").agg(F.countDistinct("_doc.content").alias("texts")).select(F.struct("host").alias("of"), "texts")
    frequent = (
        lines.groupBy("shared")
        .agg(F.countDistinct("_doc.content").alias("documents"))
        .where(F.col("documents") > limit)
        .withColumn("of", F.struct("shared.host"))
        .join(hosts, "of")
        .where(F.col("documents") > share * F.col("texts"))
        .select(F.struct("shared").alias("key"))
    )
    # Written first, so its size is known and lines only move where it is large.
    frequent = stage(frequent, "frequent_lines")
    # The wrapped key has both sides shuffled, so a very common line can be
    # split over tasks; repeated rows of one document count once.
    found = lines.withColumn("key", F.struct("shared")).join(frequent, "key").select("_doc", "place", "chars").distinct()
    return found.groupBy("_doc").agg(F.sum("chars").alias("shared_chars"), F.collect_list("place").alias("_places"))


def judge_quality(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    doc_id: str = "doc_id",
    limit: int = LINE_LIMIT,
    share: float = LINE_SHARE,
    least_left: float = LEAST_LEFT,
) -> DataFrame:
    """Add the text counts, ``base_failed``, ``shared_chars``, ``kept`` and ``clean_text``.

    A document fails by itself when it is short or repeats itself, and is
    rejected as depleted when less than ``least_left`` of its characters
    stand outside widely shared lines.  ``clean_text`` is the text without
    those lines.  NULL hosts form one host.
    """
    document = F.struct(
        F.col(doc_id).alias("id"),
        F.xxhash64(present(F.col(text))).alias("content"),
        F.coalesce(F.col(host), F.lit("")).alias("host"),
    )
    keyed = docs.drop("shared_chars").withColumn("_doc", document)
    counted = with_text_counts(keyed, text).join(shared_lines(keyed, text, limit, share), "_doc", "left")
    chars = F.coalesce("shared_chars", F.lit(0).cast("long"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    enough = F.col("word_chars") - chars >= least_left * F.col("word_chars")
    clean = F.when(F.col("_places").isNull(), F.col(text)).otherwise(_without_lines(F.col(text), F.col("_places")))
    judged = {"base_failed": failed, "kept": ~failed & enough, "shared_chars": chars, "clean_text": clean}
    return counted.withColumns(judged).drop("_doc", "_places")


def quality_report(docs: DataFrame) -> DataFrame:
    """Every document's counts, whether it is kept, and its text without shared lines."""
    judged = judge_quality(docs.select("doc_id", "text", "source")).drop("text", "source")
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "shared_chars",
        "clean_text",
    )
