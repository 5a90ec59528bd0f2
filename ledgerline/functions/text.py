"""Column expressions that normalise raw transaction fields.

The accepted forms follow Python's text rules: what ``str.strip`` treats as
whitespace, what ``float`` accepts as a number and what ``str.isalpha``
treats as a letter.  Spark's defaults differ (``trim`` removes only spaces,
a double cast accepts ``1d`` and hex forms, refuses ``1_000``), so each rule
is written out here with built-in functions.  Everything stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace removed at both ends of every field: U+0009-U+000D,
# U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F and U+3000 (the characters Python's str.strip removes).
_WHITESPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITESPACE = "".join(chr(c) for lo, hi in _WHITESPACE_RANGES for c in range(lo, hi + 1))

# Digits joined by single underscores, as Python's float() accepts them.  The
# repeats are possessive: they can match in one way only, and a long amount
# then uses no stack.
_DIGITS = "[0-9]++(?:_[0-9]++)*+"

# A number after stripping and digit folding: optional sign, then digits with
# an optional fraction, a bare fraction (.5) or digits with a bare point (5.),
# an optional exponent; or inf, infinity or nan; any letter case.
_AMOUNT_BODY = r"[+-]?(?:(?:{d}(?:\.(?:{d})?)?|\.{d})(?:e[+-]?{d})?|inf(?:inity)?|nan)".format(d=_DIGITS)
AMOUNT_PATTERN = rf"(?i)\A{_AMOUNT_BODY}\z"

# The same grammar with the whole text captured, for regexp_extract.
_AMOUNT_CAPTURE = rf"(?i)\A({_AMOUNT_BODY})\z"

# Most amounts: ASCII digits with at most a sign and a fraction.  Spark's cast
# reads these as Python does, without any of the steps other texts need.
_PLAIN_AMOUNT = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"

# Any nan with or without a sign, which Spark's cast reads only as NaN.
_NAN_PATTERN = r"(?i)\A[+-]?nan\z"

# Exactly three letters of any script (Unicode categories L*).
CURRENCY_PATTERN = r"\A\p{L}{3}\z"
_CURRENCY_CAPTURE = r"\A(\p{L}{3})\z"

# Most currencies: three ASCII letters, which need neither stripping nor a look
# at what upper-casing did to their length.
_PLAIN_CURRENCY = r"\A[A-Za-z]{3}\z"


@functools.lru_cache(maxsize=1)
def _decimal_digit_map() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII counterpart.

    Derived from the Unicode database by rule (characters with a decimal
    value), so the table tracks the standard instead of a hand-kept list.
    """
    src, dst = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode whitespace from both ends of a string column."""
    return F.btrim(_col(col), F.lit(WHITESPACE))


def normalize_id(col: Column | str) -> Column:
    """Stripped transaction id, or NULL when the field is missing or blank.

    Case, inner spaces and all other characters are kept, so ``T1`` and
    ``t1`` stay different ids.
    """
    stripped = strip_ws(F.coalesce(_col(col), F.lit("")))
    return F.nullif(stripped, F.lit(""))


def parse_amount(col: Column | str) -> Column:
    """Amount text parsed to a double, or NULL when it is not a number.

    Unicode decimal digits fold to ASCII first; the grammar gate then rules
    out the forms Spark's cast would wrongly accept (``1d``, ``0x1p3``) and
    underscores and signed ``nan`` are rewritten into forms the cast reads.
    Overflow gives an infinity; any ``nan`` gives NaN.

    Each step reads the one before exactly once (the gate yields an empty
    text, which the cast turns into NULL), so the field is stripped and
    folded once per row even where the optimiser copies the expression
    into a filter.  Plain numbers take none of these steps.
    """
    src, dst = _decimal_digit_map()
    raw = _col(col)
    text = F.translate(strip_ws(F.coalesce(raw, F.lit(""))), src, dst)
    number = F.regexp_extract(text, _AMOUNT_CAPTURE, 1)
    plain = F.regexp_replace(F.replace(number, F.lit("_"), F.lit("")), _NAN_PATTERN, "NaN")
    return F.when(raw.rlike(_PLAIN_AMOUNT), raw.try_cast("double")).otherwise(plain.try_cast("double"))


def normalize_currency(col: Column | str) -> Column:
    """Upper-cased, stripped currency when it is exactly three letters.

    Upper-casing uses full Unicode case mapping (``ß`` becomes ``SS``) and
    the length is checked afterwards.  There is no list of known codes.
    """
    raw = _col(col)
    upper = F.upper(strip_ws(F.coalesce(raw, F.lit(""))))
    letters = F.regexp_extract(upper, _CURRENCY_CAPTURE, 1)
    return F.when(raw.rlike(_PLAIN_CURRENCY), F.upper(raw)).otherwise(F.nullif(letters, F.lit("")))


def finite_or_null(col: Column | str) -> Column:
    """The value when it is a finite double; NULL for NaN and infinities."""
    c = _col(col)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def finite_sum(col: Column | str) -> Column:
    """Sum of finite values; NULL, NaN and infinities add 0, empty gives 0.0."""
    return F.coalesce(F.sum(finite_or_null(col)), F.lit(0.0))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
