import pytest
from pyspark.sql import functions as F
from launchcast.functions.parsing import number, valid_day
from launchcast.functions.rounding import half_even


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_number_rule(spark):
    vals = [" 12 ", "1.9", "1e3", "1,234", "12d", "NaN", "inf", "-", "null", "", None, "-5", "+2.5E-1"]
    got = [r[0] for r in one_col(spark, vals).select(number("v")).collect()]
    assert got == [12.0, 1.9, 1000.0, None, None, None, None, None, None, None, None, -5.0, 0.25]


def test_valid_day_rule(spark):
    vals = ["20240228", " 2024-02-28 ", "20240230", "20240132", "2024011", "2025/11/07", " ", None]
    got = [str(r[0]) if r[0] else None for r in one_col(spark, vals).select(valid_day("v")).collect()]
    assert got == ["2024-02-28", "2024-02-28", None, None, None, None, None, None]


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(1.0, 32.0), (-0.001, 1.0), (0.125, 1.0), (0.135, 1.0)], "a double, b double")
    got = [tuple(r) for r in df.select(half_even(F.col("a") / F.col("b"), 4),
                                        half_even(F.col("a") / F.col("b"), 2)).collect()]
    assert got[0][0] == 0.0312
    assert got[1] == (-0.001, 0.0) and str(got[1][1]) == "0.0"
    assert got[2][1] == 0.12
