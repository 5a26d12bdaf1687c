"""Column functions on hand-built values, including junk that lands in real exports."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridlens.functions.encoding import decode_cp1252, decode_with_fallback, is_valid_utf8
from gridlens.functions.numbers import accounting_number, to_number
from gridlens.functions.text import classify_keywords, clean_label, format_percent_label, year_prefix
from gridlens.vocab import FAMILY_KEYWORDS


def _values(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_to_number_accepts_only_plain_numbers(spark):
    values = ["12.5", "1e3", "-4", "+2.5E-2", "--", "1,234", "NaN", "1d", " 12", "Infinity",
              "0x1p3", "", None, "(s)", "W", "5.", ".5"]
    got = _values(spark, values, to_number)
    assert got == [12.5, 1000.0, -4.0, 0.025] + [None] * 13


def test_to_number_default(spark):
    assert _values(spark, ["3", "NA", None], lambda c: to_number(c, 0.0)) == [3.0, 0.0, 0.0]


def test_accounting_number(spark):
    got = _values(spark, ["1,234", "-", "-5", "nan", "", "n/a", None, '12,345.5'], accounting_number)
    assert got == [1234.0, 0.0, -5.0, 0.0, 0.0, 0.0, 0.0, 12345.5]


def test_clean_label_trims_unicode_space(spark):
    got = _values(spark, ["  California ", "\tOil ", "Small　Hydro ", None], clean_label)
    assert got == ["California", "Oil", "Small　Hydro", None]


def test_year_prefix(spark):
    assert _values(spark, ["2021-07", "202113"], year_prefix) == [2021, 2021]


def test_keyword_family_first_match_wins(spark):
    names = ["Coal coke", "Dry natural gas", "Petroleum and other liquids", "Shale oil", "Nuclear",
             "Coal gas"]
    got = _values(spark, names, lambda c: classify_keywords(c, FAMILY_KEYWORDS, "Other"))
    assert got == ["Coal", "Gas", "Oil", "Oil", "Other", "Coal"]


def test_percent_label_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("Coal", 35.05), ("Gas", 2.25), ("Hydro", 9.96)], "s string, p double")
    got = [r[0] for r in df.select(format_percent_label("s", "p")).collect()]
    assert got == ["Coal: 35.1%", "Gas: 2.3%", "Hydro: 10.0%"]


def test_windows_1252_fallback(spark):
    # Made-up bytes for the test: 'Café –' in Windows-1252, plus the undefined byte 0x81.
    raw = [(bytearray("Café –".encode("cp1252")),), (bytearray(b"a\x81b"),),
           (bytearray("Café –".encode("utf-8")),)]
    df = spark.createDataFrame(raw, "b binary")
    rows = df.select(is_valid_utf8("b").alias("ok"), decode_cp1252("b").alias("cp")).collect()
    assert [r.ok for r in rows] == [False, False, True]
    assert rows[0].cp == "Café –"
    assert rows[1].cp == "a\x81b"
    fallback = df.select(decode_with_fallback("b", is_valid_utf8("b"))).collect()
    assert fallback[2][0] == "Café –"
