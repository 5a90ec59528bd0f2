"""License mentions by ordered signature rules.

Texts are reduced to lower-case words, so a rule matches across line breaks
and punctuation.  Each license family has a name and each form of mention a
frame around it; short names, with or without a version, and typical sentences
of license texts have rules of their own.  A rule runs only on
documents that hold its keyword.  Where mentions overlap, one that lies inside
another is dropped, and of equal spans the rule first in order stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import ascii_lower, let, matches, present

# Everything but ASCII letters, digits and non-ASCII characters parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Exact phrases that always count, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# License families: label, a keyword every mention holds, the name as a pattern.
FAMILIES = (
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e"),
    ("apache", "apache", "apache(?: software)? licen[cs]e"),
    ("artistic", "artistic", "(?:perl )?artistic licen[cs]e"),
    ("boost", "boost", "boost software licen[cs]e"),
    ("bsd", "bsd", "(?:(?:[234]|two|three|four) clause )?bsd(?: (?:[234]|two|three|four) clause)? licen[cs]e"),
    ("bsl", "business source", "business source licen[cs]e"),
    ("cc-by", "creative commons", "creative commons attribution(?: international)?(?: licen[cs]e)?"),
    ("cc-by", " cc by ", "cc by"),
    ("cc-by-nc", " by nc ", "cc by nc"),
    ("cc-by-nd", " by nd ", "cc by nd"),
    ("cc-by-sa", " by sa ", "cc by sa"),
    ("cc-by-sa", "share", "creative commons attribution share ?alike(?: licen[cs]e)?"),
    ("cc-by-nc", "noncommercial", "creative commons attribution noncommercial(?: licen[cs]e)?"),
    ("cc0", "cc0", "cc0(?: universal)?"),
    ("cddl", "common development", "common development and distribution licen[cs]e"),
    ("cecill", "cecill", "cecill(?: free software)? licen[cs]e"),
    ("cpl", "common public", "common public licen[cs]e"),
    ("ecl", "educational community", "educational community licen[cs]e"),
    ("epl", "eclipse", "eclipse public licen[cs]e"),
    ("eupl", "european union", "european union public licen[cs]e"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation licen[cs]e"),
    ("gpl", "general public", "(?:gnu )?general public licen[cs]e"),
    ("gpl", "gpl", "(?:gnu )?gpl(?:v ?[123])?"),
    ("isc", " isc ", "isc licen[cs]e"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[cs]e"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?:v ?[23])?"),
    ("lppl", "latex", "latex project public licen[cs]e"),
    ("mit", " mit ", "mit licen[cs]e"),
    ("mpl", "mozilla", "mozilla public licen[cs]e"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e"),
    ("odbl", "open database", "open database licen[cs]e"),
    ("ofl", "open font", "(?:sil )?open font licen[cs]e"),
    ("osl", "open software", "open software licen[cs]e"),
    ("psf", "python", "python(?: software foundation)? licen[cs]e"),
    ("sspl", "server side", "server side public licen[cs]e"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
)

# Forms of mention, strongest first: what stands around the name, the score.
FORMS = (
    ("spdx license identifier {name}(?: [0-9]+)*", 1.0),
    ("licen[cs]ed under (?:the )?(?:terms of (?:the )?)?{name}(?: version)?(?: [0-9]+)*", 1.0),
    ("(?:released|distributed|published|available) under (?:the )?(?:terms of (?:the )?)?{name}(?: version)?(?: [0-9]+)*", 0.95),
    ("(?:subject to|governed by|covered by) (?:the )?(?:terms of (?:the )?)?{name}(?: version)?(?: [0-9]+)*", 0.9),
    ("{name}(?: version)?(?: [0-9]+)+", 0.8),
    ("{name}", 0.6),
)

# Short names, as in SPDX tags: label, keyword, the name without its version.
SHORT_NAMES = (
    ("agpl", " agpl", "agpl"),
    ("apache", "apache", "apache"),
    ("artistic", "artistic", "artistic"),
    ("boost", " bsl ", "bsl"),
    ("bsd", "bsd", "(?:0bsd|bsd(?: [1-4] clause)?|(?:[234]|two|three|four) clause bsd)"),
    ("bsl", " busl ", "busl"),
    ("cc-by", " cc by ", "cc by"),
    ("cc-by-nc", " by nc ", "cc by nc(?: (?:sa|nd))?"),
    ("cc-by-nd", " by nd ", "cc by nd"),
    ("cc-by-sa", " by sa ", "cc by sa"),
    ("cc0", "cc0", "cc0"),
    ("cddl", " cddl", "cddl"),
    ("cecill", "cecill", "cecill(?: [bc])?"),
    ("cpl", " cpl ", "cpl"),
    ("ecl", " ecl ", "ecl"),
    ("epl", " epl", "epl"),
    ("eupl", " eupl", "eupl"),
    ("gfdl", " gfdl", "gfdl"),
    ("gpl", " gpl", "gpl"),
    ("isc", " isc ", "isc"),
    ("lgpl", " lgpl", "lgpl"),
    ("lppl", " lppl", "lppl"),
    ("mit", " mit ", "mit(?: 0)?"),
    ("mpl", " mpl", "mpl"),
    ("ms-pl", " ms pl ", "ms pl"),
    ("odbl", " odbl", "odbl"),
    ("ofl", " ofl", "ofl"),
    ("osl", " osl ", "osl"),
    ("psf", " psf ", "psf"),
    ("psf", " python ", "python"),
    ("sspl", " sspl", "sspl"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib"),
)
VERSION = "(?:(?: version)? ?v? ?[0-9]+[a-z]?(?: [0-9]+[a-z]?)*)"
# A short name alone is often no license, so a tag or a verb must introduce it;
# the second name of a tag follows the first.
SHORT_FORMS = (
    ("spdx license identifier {name}" + VERSION + "?(?: only| or later)?", 1.0),
    (
        "(?<= spdx license identifier [a-z0-9]{1,12}(?: [0-9]{1,2})?(?: [0-9]{1,2})?(?: clause| only| or later)? (?:or|and) ){name}" + VERSION + "?",
        1.0,
    ),
    ("(?:licen[cs]ed|released|distributed|published|available) under (?:the )?(?:terms of (?:the )?)?{name}" + VERSION + "?", 0.9),
)
# Short names that stand for nothing else once a version follows.
CLEAR = ("agpl", "cddl", "epl", "eupl", "gfdl", "lgpl", "mpl", "odbl", "ofl", "sspl")
# Sentences of license texts that do not name their license.
SENTENCES = (
    ("mit", "permission is hereby granted free of charge(?! to any person or organization)(?: to any person obtaining a copy)?"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("bsd", "redistribution and use in source and binary forms(?: with or without modification)?"),
    ("isc", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)
# Only texts that match this are searched for mentions.
HINTS = (
    "licen[cs]e|gpl| cc |cc0|creative commons|wtfpl|(?:released|distributed|published|available) under "
    f"|permission (?:is|to use)|redistribution and use|free and unencumbered| (?:{'|'.join(CLEAR)}) ?(?:v|version )?[0-9]"
)


def signature_rules() -> list[tuple[str, str, str, float]]:
    """All rules in order of priority: label, keyword, pattern, score."""
    short = [(label, key, form.replace("{name}", name), score) for form, score in SHORT_FORMS for label, key, name in SHORT_NAMES]
    short += [(label, key, name + VERSION, 0.7) for label, key, name in SHORT_NAMES if name in CLEAR]
    sentences = [(label, " ".join(pattern.split()[:3]), pattern, 0.9) for label, pattern in SENTENCES]
    return _framed_rules() + [(label, key, f"(?<= ){pattern}(?= )", score) for label, key, pattern, score in sentences + short]


def _framed_rules() -> list[tuple[str, str, str, float]]:
    """The long names in every form of mention."""
    return [
        (label, keyword, f"(?<= ){form.replace('{name}', name)}(?= )", score)
        for form, score in FORMS
        for label, keyword, name in FAMILIES
    ]


def as_words(text: Column) -> Column:
    """Lower-case words with one space before, between and after them."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(ascii_lower(present(text)), BETWEEN_WORDS, " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.translate(text, " ", ""))).cast("long")


def _signatures(words: Column) -> Column:
    """Mentions that no other mention contains: (start, end, label, score)."""
    known = signature_rules()
    rules = F.array(
        *[
            F.struct(F.lit(at).alias("rank"), F.lit(label).alias("label"), F.lit(key).alias("key"), F.lit(rx).alias("rx"), F.lit(score).alias("score"))
            for at, (label, key, rx, score) in enumerate(known)
        ]
    )
    keys = F.array(*[F.lit(k) for k in dict.fromkeys(keyword for _, keyword, _, _ in known)])

    def mentions(held: Column) -> Column:
        live = F.filter(rules, lambda rule: F.array_contains(held, rule["key"]))
        # Longest first at each start, then by rule order.
        found = F.transform(
            live,
            lambda rule: F.transform(
                matches(words, rule["rx"]),
                lambda m: F.struct(m["start"], (-m["end"]).alias("ending"), rule["rank"], rule["label"], rule["score"]),
            ),
        )
        return F.sort_array(F.flatten(found))

    kept = F.array().cast("array<struct<start:bigint,end:bigint,label:string,score:double>>")

    def keep(state: Column, m: Column) -> Column:
        mention = F.struct(m["start"], (-m["ending"]).alias("end"), m["label"], m["score"])
        longer = F.struct((-m["ending"]).alias("reach"), F.concat(state["kept"], F.array(mention)).alias("kept"))
        return F.when(-m["ending"] > state["reach"], longer).otherwise(state)

    found = let(F.filter(keys, lambda key: words.contains(key)), mentions)
    return F.aggregate(found, F.struct(F.lit(-1).cast("long").alias("reach"), kept.alias("kept")), keep, lambda s: s["kept"])


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what each whole text says about licenses; NULL counts as empty.

    ``n_words``; ``n_base``, places of the exact phrases, with the smallest
    and largest word number where one starts (``first_word``, ``last_word``,
    NULL without any); ``base_labels`` and ``labels``, distinct and sorted,
    the latter with those of the signature rules; ``mentions``, the rules'
    spans in the reduced text; and ``score`` from 0 to 1, the strongest
    evidence found.
    """
    words = F.col("_words")
    reduced = docs.withColumn("_words", as_words(F.col(text)))
    n_words = F.when(words == "  ", 0).otherwise(_spaces(words) - 1)
    count, first, last, label = [], [], [], []
    for phrase, name in PHRASES.items():
        inside = f" {phrase} "
        held = words.contains(inside)
        count.append(F.when(held, F.regexp_count(words, F.lit(f"(?<= ){phrase}(?= )"))).otherwise(0))
        first.append(F.when(held, _spaces(F.substring_index(words, inside, 1))))
        after = _spaces(F.substring_index(words, inside, -1))
        last.append(F.when(held, _spaces(words) - 1 - after - len(phrase.split())))
        label.append(F.when(held, F.lit(name)))
    hinted = words.rlike(HINTS)
    nothing = F.array().cast("array<struct<start:bigint,end:bigint,label:string,score:double>>")
    found = reduced.withColumns(
        {
            "n_words": n_words.cast("long"),
            "n_base": sum(count[1:], count[0]).cast("long"),
            "first_word": F.least(*first),
            "last_word": F.greatest(*last),
            "base_labels": F.sort_array(F.array_compact(F.array(*label))),
            "mentions": F.when(hinted, _signatures(words)).otherwise(nothing),
        }
    )
    named = F.array_union("base_labels", F.transform("mentions", lambda m: m["label"]))
    scores = F.array_max(F.transform("mentions", lambda m: m["score"]))
    return found.withColumns({"labels": F.sort_array(named), "score": F.coalesce(scores, F.lit(0.0))}).drop("_words")


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document with labels as comma-joined texts."""
    found = find_licenses(docs.select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
