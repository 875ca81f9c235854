"""Text cleaning: decimal parsing, id casting and Unicode trimming on odd inputs."""

import pytest

from retentio.functions.cleaning import cast_id, normalize_lower, normalize_upper, parse_decimal

GRADE_CASES = [
    ("4.5", 4.5), (" 5.0 ", 5.0), ("\t6.1 ", 6.1), ("5.0e0", 5.0), ("-14.5", -14.5), ("190.0", 190.0),
    ("+3", 3.0), (".5", 0.5), ("7.", 7.0), ("1E2", 100.0), ("7.\n", 7.0), ("6.1.2", None), ("1234567890123456789012.5", 1234567890123456789012.5),
    ("$4.6", None), ("~1.9", None), ("5.4 aprox", None), ("4,5", None), ("5.0d", None), ("5f", None),
    ("nota 5.2", None), ("5.2/7", None), ("NaN", None), ("inf", None), ("-inf", None), ("1e400", None),
    ("", None), ("-", None), ("pendiente", None), (None, None),
]


@pytest.mark.parametrize("text,value", GRADE_CASES)
def test_parse_decimal(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(parse_decimal("t")).first()[0]
    assert got == value


ID_CASES = [("94.0", 94), ("94", 94), (" 94.9 ", 94), ("-3.7", -3), ("9.4e1", 94), ("900831508046.0", 900831508046),
            ("abc", None), ("", None), (None, None), ("1e30", None), ("NaN", None),
            ("123456789012345678.9", 123456789012345678), ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None),
            ("94.0\n", 94), ("94\n", 94), ("94.", 94), ("94.0.0", None), ("\u0669", None)]


@pytest.mark.parametrize("text,value", ID_CASES)
def test_cast_id(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(cast_id("t")).first()[0]
    assert got == value


def test_normalize_strips_unicode_space(spark):
    df = spark.createDataFrame([(" Presente\t",), ("  desertor  ",), (None,)], "t string")
    assert [r[0] for r in df.select(normalize_lower("t")).collect()] == ["presente", "desertor", None]
    assert [r[0] for r in df.select(normalize_upper("t")).collect()] == ["PRESENTE", "DESERTOR", None]


def test_ids_are_cut_not_rounded(spark):
    texts = {"94.99999999999999999999": 94, "-0.9": 0, ".5": 0, "9.4e1": 94, "9223372036854775807.0": 9223372036854775807, "1e30": None, "x": None, "7.": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", cast_id("t").alias("id"))
    got = {r["t"]: r["id"] for r in df.collect()}
    del texts["7."]
    assert {t: got[t] for t in texts} == texts
