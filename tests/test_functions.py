"""Field rules on small hand-built rows, including odd ones.

Expected values follow Python's own ``str.strip``, ``float`` and
``str.isalpha`` / ``str.upper``, which define the accepted forms.
"""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.functions import normalize_currency, normalize_id, parse_amount


def _one(spark, expr, values, ddl="v STRING"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr("v")).collect()]


def test_amount_unit_cases(spark):
    assert _one(spark, parse_amount, ["10.5", "", "12x"]) == [10.5, None, None]


def test_currency_unit_cases(spark):
    assert _one(spark, normalize_currency, [" gbp ", "US", "U$D"]) == ["GBP", None, None]


def test_id_whitespace(spark):
    values = ["\tt1\n", "\xa0t1", " a b ", "  ", None, "　t1 ", "T1"]
    assert _one(spark, normalize_id, values) == ["t1", "t1", "a b", None, None, "t1", "T1"]


def test_amount_forms(spark):
    good = ["0", "-3", "+5", ".5", "5.", "1e3", "1_000", "１", " -7.25 ", "1E-2", "1_0.2_5e1_0"]
    assert _one(spark, parse_amount, good) == [float(v.strip()) for v in good]
    bad = ["1d", "1f", "0x1p3", "1,000", "1__0", "_1", ".", "1e", "$12.00", "--3", "12 34", "ten", None]
    assert _one(spark, parse_amount, bad) == [None] * len(bad)


def test_amount_special_values(spark):
    out = _one(spark, parse_amount, ["nan", "-nan", "inf", "-Infinity", "1e999"])
    assert math.isnan(out[0]) and math.isnan(out[1])
    assert out[2:] == [math.inf, -math.inf, math.inf]


def test_currency_scripts_and_case(spark):
    values = ["xyz", "руб", "ßa", "ab1", "usdt", "12A", "U SD", "€", "\nUSD\xa0", None]
    expected = ["XYZ", "РУБ", "SSA", None, None, None, None, None, "USD", None]
    assert _one(spark, normalize_currency, values) == expected


def test_a_long_amount_is_parsed_without_deep_recursion(spark):
    digits = "0" + "_0" * 100_000
    assert _one(spark, parse_amount, [digits + "7", digits + "_", digits + ".5"]) == [7.0, None, 0.5]



@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aBç$1 ßЖ\t")), max_size=5), min_size=1, max_size=25))
def test_currency_agrees_with_python(spark, values):
    got = _one(spark, normalize_currency, values)
    for text, value in zip(values, got):
        s = text.strip().upper()
        want = s if len(s) == 3 and s.isalpha() else None
        assert value == want, text


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("a1 \t\xa0　-")), max_size=6), min_size=1, max_size=20))
def test_id_normalising_twice_changes_nothing(spark, values):
    once = _one(spark, normalize_id, values)
    assert once == [v.strip() or None for v in values]
    assert _one(spark, normalize_id, once) == once


@pytest.mark.parametrize("text", ["1e999", "123456789012345678901234567890"])
def test_long_amounts_round_like_python(spark, text):
    assert _one(spark, parse_amount, [text]) == [float(text)]
