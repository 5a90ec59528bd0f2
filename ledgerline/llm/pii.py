"""Personal data in texts: propose spans, validate them, weigh the context.

A regular expression proposes the spans of each kind.  Checksums and number
ranges confirm them (Luhn for cards, mod-97 for bank accounts), and words
just before a span raise the score of kinds whose form alone is weak
evidence.  Everything is a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import ascii_lower, let, matches, present

# Characters before a span that are searched for context words.
CONTEXT = 40


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _octets(hit: Column) -> Column:
    """Each part of a dotted number is at most 255."""
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return hit.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _card(hit: Column) -> Column:
    return let(_digits(hit), lambda d: F.when(F.length(d).between(16, 19), F.call_function("luhn_check", d)).otherwise(False))


def _phone(hit: Column) -> Column:
    return F.length(_digits(hit)).between(8, 15)


def _mod97(hit: Column) -> Column:
    """An account number moved four places around, letters as 10 to 35, is 1 modulo 97."""

    def rest(code: Column) -> Column:
        moved = F.split(F.concat(F.substring(code, 5, 40), F.substring(code, 1, 4)), "")

        def add(left: Column, char: Column) -> Column:
            digit = char.between("0", "9")
            value = F.when(digit, F.ascii(char) - 48).otherwise(F.ascii(char) - 55)
            return (left * F.when(digit, 10).otherwise(100) + value) % 97

        return F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0), add)

    return let(F.translate(hit, " ", ""), lambda code: F.length(code).between(15, 34) & (rest(code) == 1))


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is proposed, confirmed and scored.

    ``needs`` is a text or pattern a document must hold to be searched at
    all.  A span's score is ``score``, or ``near`` when a word of ``words``
    stands just before it.
    """

    name: str
    pattern: str
    needs: str
    valid: Callable[[Column], Column] = lambda hit: F.lit(True)
    score: float = 1.0
    near: float = 1.0
    words: str = ""


# A match may start where the last one ended or outside a run of the same
# characters; starts inside a run would fail alike, only slower.  Repeats are
# possessive: they cannot match otherwise, and long runs use no stack.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", _octets),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]", _card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _phone),
)
# Characters of an account number, by the countries that use them.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ DZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
ACCOUNT = "|".join(
    rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items()
)
# Kinds beyond the plain four; weak forms count only near a telling word.
MORE_KINDS = (
    Kind("iban", rf"\b(?:{ACCOUNT})(?![A-Z0-9])", r"[A-Z]{2}[0-9]{2}", _mod97),
    Kind(
        "national_id",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        r"[0-9]-[0-9]{2}-[0-9]",
        score=0.4,
        near=0.9,
        words=r"\b(?:ssn|social security|tax(?:payer)? id|national id)\b",
    ),
    Kind(
        "secret",
        r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{20,}+",
        r"[A-Za-z0-9_]{20}",
        lambda hit: hit.rlike("[0-9]") & hit.rlike("[A-Za-z]"),
        score=0.3,
        near=0.9,
        words=r"(?:token|secret|passw(?:or)?d|api[ _-]?key)[\"' ]*[:=][\"' ]*$",
    ),
)


def find_kind(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind: an array of (kind, start, end, score)."""
    needed = text.contains(kind.needs) if len(kind.needs) == 1 else text.rlike(kind.needs)
    found = F.filter(matches(text, kind.pattern, CONTEXT if kind.words else 0), lambda m: kind.valid(m["hit"]))

    def scored(m: Column) -> Column:
        score = F.lit(kind.score)
        if kind.words:
            score = F.when(ascii_lower(m["before"]).rlike(kind.words), kind.near).otherwise(kind.score)
        return F.struct(F.lit(kind.name).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), score.alias("score"))

    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    return F.when(needed, F.transform(found, scored)).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """Add one array of spans per kind, named ``<kind>_spans``.

    Whole texts are searched, NULL as the empty text.  Places count code
    points from 0 with an exclusive end.  Spans of the plain four kinds are
    never dropped for their score; others need at least ``least``.
    """
    searched = docs.withColumn("_searched", present(F.col(text)))
    found = {f"{k.name}_spans": find_kind(F.col("_searched"), k) for k in KINDS}
    found |= {f"{k.name}_spans": F.filter(find_kind(F.col("_searched"), k), lambda s: s["score"] >= least) for k in MORE_KINDS}
    return searched.withColumns(found).drop("_searched")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts of the plain four kinds, a digest of their spans, and all spans.

    Spans are written ``kind:start:end``, in the order of the kinds and then
    of the text, joined by commas.
    """

    def written(kinds: tuple[Kind, ...]) -> Column:
        spans = F.concat(*[F.col(f"{k.name}_spans") for k in kinds])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(docs.select("doc_id", "text")).drop("text")
    return found.select(
        "doc_id",
        *[F.size(f"{k.name}_spans").cast("long").alias(f"n_{k.name}") for k in KINDS],
        F.sha2(written(KINDS), 256).alias("base_sha256"),
        written(KINDS + MORE_KINDS).alias("spans"),
    )
