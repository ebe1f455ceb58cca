"""Column parsers on small hand-made values, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from segmentkit.functions import cleanse as C


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_prices(spark):
    got = _one(spark, ["150.000", "1.250,50", "Rp 5", "", None, "150000", "-5", "free", " 227.500 "], C.clean_price)
    assert got == [150000.0, 1250.5, 0.0, 0.0, 0.0, 150000.0, 0.0, 0.0, 227500.0]


def test_amounts(spark):
    assert _one(spark, ["Rp 1,250.50", "1.500.000", "-5", "", "abc"], C.clean_amount) == [1250.5, None, 5.0, None, None]


def test_durations(spark):
    got = _one(spark, ["1h 45min", "1H", "30min", "45", "1.5h", "1H 0M", None, "15 Min"], C.clean_duration)
    assert got == [105, 60, 30, 0, 300, 60, 0, 15]


def test_gender(spark):
    got = _one(spark, ["Pria", "P", "x", " pria ", "MALE", "-", None, "laki-laki", " Wanita"], C.clean_gender)
    assert got == [True, False, None, True, True, None, None, True, False]


def test_mask_names(spark):
    # made-up names for the test
    assert _one(spark, ["Amara", "Al", None, " Zulus  Mavel "], C.mask_name) == ["A***a", "Al", None, "Z***l"]


def test_pseudonym(spark):
    # made-up respondent labels for the test
    assert _one(spark, ["respondent-1", " ", None], C.pseudonym) == ["0921878C", "Anonymous", "Anonymous"]


def test_scrub_brand(spark):
    got = _one(spark, ["Trial Baby Gym", "TRIAL_Kid Swim", "Baby trial Swim", "Swim"], lambda c: C.scrub_word(c, "Trial"))
    assert got == ["Baby Gym", "Kid Swim", "Baby Swim", "Swim"]


@pytest.mark.parametrize("text,expected", [("31 Dec 2022 12:48", "2022-12-31 12:48:00"),
                                           ("2021-01-02 11:39:00", "2021-01-02 11:39:00")])
def test_invoice_time(spark, text, expected):
    got = _one(spark, [text], lambda c: F.date_format(C.parse_invoice_time(c), "yyyy-MM-dd HH:mm:ss"))
    assert got == [expected]


def test_invoice_fallback_to_date(spark):
    df = spark.createDataFrame([("pending", "2024-03-01"), ("", "01/03/2024")], "t string, d string")
    got = [r[0] for r in df.select(F.date_format(C.invoice_timestamp("t", "d"), "yyyy-MM-dd HH:mm")).collect()]
    assert got == ["2024-03-01 00:00", None]
