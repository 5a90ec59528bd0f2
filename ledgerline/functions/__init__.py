"""Column expressions: field normalisation and finite sums."""

from ledgerline.functions.text import (
    AMOUNT_PATTERN,
    CURRENCY_PATTERN,
    WHITESPACE,
    finite_or_null,
    finite_sum,
    normalize_currency,
    normalize_id,
    parse_amount,
    strip_ws,
)

__all__ = [
    "AMOUNT_PATTERN",
    "CURRENCY_PATTERN",
    "WHITESPACE",
    "finite_or_null",
    "finite_sum",
    "normalize_currency",
    "normalize_id",
    "parse_amount",
    "strip_ws",
]
