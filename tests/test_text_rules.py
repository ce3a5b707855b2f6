"""Column expressions: salary labels, tokens, dates, decimals, patterns, department codes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skillscope.functions import text as tx


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("label,expected", [
    ("Annuel de 42000.0 Euros à 51000.9 Euros", (42000, 51000)),
    ("Mensuel de 2500 Euros à 3000 Euros", (2500, 3000)),
    ("Horaire de 11.88 Euros à 14.5 Euros", (11, 14)),
    ("Annuel de 45000,00 Euros à 55000,00 Euros", (0, 55000)),
    ("Annuel de 40000.0 Euros", (None, None)),
    ("40000 euros à 50000 euros", (None, None)),
    ("Annuel de 30000 Euro à 35000 Euros sur 12 mois", (30000, 35000)),
    ("Annuel de 99999999999 Euros à 5 Euros", (None, 5)),
    ("", (None, None)),
    (None, (None, None)),
])
def test_salary_bounds(spark, label, expected):
    df = spark.createDataFrame([(label,)], "v string")
    lo, hi = tx.salary_bounds(F.col("v"))
    row = df.select(lo.alias("lo"), hi.alias("hi")).first()
    assert (row["lo"], row["hi"]) == expected


def test_tokens_keep_colons_plus_and_hash(spark):
    text = "python: requis, c++ et c# ; node.js (ci/cd) [sql] go\tr-studio python:"
    got = one(spark, text, tx.tokenize)
    assert got == sorted({"python:", "requis", "c++", "et", "c#", "node", "js", "ci", "cd",
                          "sql", "go", "r", "studio"})


@pytest.mark.parametrize("text,expected", [
    ("2025-03-14T11:32:11+02:00", dt.datetime(2025, 3, 14, 11, 32, 11)),
    ("2025-03-14T11:32:11Z", dt.datetime(2025, 3, 14, 11, 32, 11)),
    ("2025-03-14T11:32:11.250Z", dt.datetime(2025, 3, 14, 11, 32, 11, 250000)),
    ("2025-03-14T11:32:11", dt.datetime(2025, 3, 14, 11, 32, 11)),
    ("14/03/2025", None),
    ("2025-03-14", None),
    ("2025-02-30T10:00:00Z", None),
    ("", None),
    (None, None),
    ("2025-01-02T03:04:05Z\n", None),
])
def test_iso_local_timestamp(spark, text, expected):
    assert one(spark, text, tx.iso_local_timestamp) == expected


@pytest.mark.parametrize("text", ["", None, "a", " a b ", "\u3000\xa0a\x85b\u2028\n", "\t\x1f ", "\u200ba\u200b", "é ", "a\n\n"])
def test_white_space_is_stripped_as_in_python(spark, text):
    assert one(spark, text, tx.strip_ws) == (text if text is None else text.strip())


@pytest.mark.parametrize("text,expected", [
    ("100", 100.0), (" 85000 ", 85000.0), ("1.23E+05", 123000.0), ("-5.5", -5.5),
    ("NA", None), ("", None), ("NaN", None), ("not disclosed", None), ("Infinity", None),
    ("1,234", None), (None, None), (" 42 ", 42.0),
])
def test_decimal_or_null(spark, text, expected):
    assert one(spark, text, tx.decimal_or_null) == expected


@pytest.mark.parametrize("code,expected", [("75112", "75"), ("2A004", "2A"), ("97411", "97"),
                                           ("", None), (None, None), ("7", "7")])
def test_first_two_chars(spark, code, expected):
    assert one(spark, code, tx.first_two_chars) == expected


@pytest.mark.parametrize("pattern,value,expected", [
    ("%sql%", "PostgreSQL", True), ("%sql%", "SQL Server", True), ("%sql%", "Python", False),
    ("python%", "Python", True), ("python%", "IPython", False), ("p_thon", "Python", True),
    ("c++", "C++", True), ("c+", "C++", False), ("a.b", "axb", False), ("(x)", "(X)", True),
    ("100%", "100 percent", True), ("\\d", "\\D", True), ("sql", "SQL\n", False),
])
def test_ilike_without_escape(spark, pattern, value, expected):
    assert one(spark, value, lambda c: tx.ilike(c, pattern)) is expected


def test_strip_ws_matches_python_strip(spark):
    sample = "　\t x y  \x1c"
    assert one(spark, sample, tx.strip_ws) == sample.strip()
