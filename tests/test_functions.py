"""Scalar cleaning functions on hand-picked values, odd ones included."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from outagewise.functions import bucket_label, bucket_rank, clean_zone, normalize_type, parse_decimal
from outagewise.functions.cleaning import null_token_to_null, strip_ws


def _one(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_zone(spark):
    values = ["\tbrevanda ", "NAVI_ELSEWHERE", "VI_VI_BREVANDA", "VI_ BREVANDA", None, " Brevanda　", " vi_meluna "]
    assert _one(spark, values, T.StringType(), clean_zone) == [
        "BREVANDA", "NAELSEWHERE", "BREVANDA", " BREVANDA", None, "BREVANDA", "MELUNA",
    ]


def test_clean_zone_ignores_case_and_padding(spark):
    variants = ["Korvath", " KORVATH\t", "korvath ", " Korvath"]
    assert set(_one(spark, variants, T.StringType(), clean_zone)) == {"KORVATH"}


def test_normalize_type(spark):
    values = [" small cell ", None, "SMALL  CELL", "Site ", ""]
    assert _one(spark, values, T.StringType(), normalize_type) == [
        "SMALL CELL", "", "SMALL  CELL", "SITE", "",
    ]


def test_bucket_edges(spark):
    values = [0.0, 0.999, 1.0, 3.99, 4.0, 12.0, 23.99, 24.0, 1000.0, -0.01, float("nan"),
              float("inf"), None]
    labels = _one(spark, values, T.DoubleType(), bucket_label)
    assert labels == ["<1Hrs", "<1Hrs", ">1Hrs", ">1Hrs", ">4Hrs", ">12Hrs", ">12Hrs", ">24Hrs",
                      ">24Hrs", None, None, None, None]
    ranks = _one(spark, values, T.DoubleType(), lambda c: bucket_rank(bucket_label(c)))
    assert ranks == [0, 0, 1, 1, 2, 3, 3, 4, 4, None, None, None, None]


def test_parse_decimal(spark):
    values = ["3", " 2", "3.0", "x", "#REF!", "", None, "5d", "1e2", "-4.5"]
    out = _one(spark, values, T.StringType(), parse_decimal)
    assert out[:3] == [3.0, 2.0, 3.0]
    assert out[3:8] == [None] * 5
    assert out[8] == 100.0 and out[9] == -4.5


def test_null_tokens(spark):
    values = ["N/A", "NULL", "#N/A", "", "nan", "0", "A ", None, "n/a "]
    assert _one(spark, values, T.StringType(), null_token_to_null) == [
        None, None, None, None, None, "0", "A ", None, "n/a ",
    ]


def test_strip_keeps_inner_spaces(spark):
    assert _one(spark, ["  A  B  "], T.StringType(), strip_ws) == ["A  B"]
