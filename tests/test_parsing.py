"""Column parsers on hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staystar.functions import parsing as P


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_parse_id(spark):
    assert one_col(spark, [" 42 ", "", None, "7"], P.parse_id) == [42, None, None, 7]


def test_parse_id_rejects_nan(spark):
    with pytest.raises(Exception):
        one_col(spark, ["NaN"], P.parse_id)


def test_parse_mixed_date(spark):
    got = one_col(spark, ["2020-05-10", "5/3/2020", "10/05/2020 04:31", "2020-05-10 04:31:07",
                          "May 2020", None, " 2020-05-10", "1/2/20"], P.parse_mixed_date)
    assert got == [dt.date(2020, 5, 10), dt.date(2020, 3, 5), dt.date(2020, 5, 10), dt.date(2020, 5, 10),
                   None, None, None, dt.date(20, 2, 1)]


def test_parse_mixed_date_rejects_impossible_date(spark):
    with pytest.raises(Exception):
        one_col(spark, ["31/02/2020"], P.parse_mixed_date)


def test_clean_text(spark):
    assert one_col(spark, [" NaN ", "nan", " ", "  Host  ", None], P.clean_text) == [None, "nan", "", "Host", None]


def test_parse_int(spark):
    assert one_col(spark, ["95", "NaN", None], P.parse_int) == [95, None, None]
    with pytest.raises(Exception):
        one_col(spark, ["95.0"], P.parse_int)


def test_parse_money(spark):
    assert one_col(spark, ["$1,200.00", "-50", "NaN", None, "$0.50"], P.parse_money) == [
        Decimal("1200.00"), Decimal("50.00"), None, None, Decimal("0.50")]
    with pytest.raises(Exception):
        one_col(spark, ["1.2.3"], P.parse_money)


def test_parse_flag(spark):
    assert one_col(spark, ["t", "T", "true", None, "f", "NaN"], P.parse_flag) == [True, True, False, False,
                                                                                   False, False]


def test_normalize_name(spark):
    assert one_col(spark, [" North   Shore ", "north\tshore", None], P.normalize_name) == [
        "NORTH SHORE", "NORTH SHORE", None]


def test_digits_code(spark):
    assert one_col(spark, ["LGA10050", "none", "10050"], P.digits_code) == [10050, None, 10050]


def test_keys_match_known_digests(spark):
    df = spark.createDataFrame([(None, "Private room", None, " sydney ")],
                               "pt string, rt string, acc int, nb string")
    row = df.select(P.property_key("pt", "rt", "acc").alias("p"), P.neighbourhood_key("nb").alias("n"),
                    P.version_key(F.lit(10), F.lit(dt.datetime(2020, 5, 12))).alias("v")).first()
    import hashlib
    assert row["p"] == hashlib.md5(b"UNK|Private room|0").hexdigest()
    assert row["n"] == hashlib.md5(b"SYDNEY").hexdigest()
    assert row["v"] == hashlib.md5(b"10|2020-05-12 00:00:00").hexdigest()
