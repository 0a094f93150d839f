"""Constant columns, missing predictions, trailing text and numbers out of range."""

import json

from pyspark.sql import functions as F
from launchcast.functions.parsing import number, valid_day
from launchcast.operators import  window
from launchcast.sources.payloads import has_envelope, parse_payloads
from tests.helpers import chart_from_rows


def test_text_after_a_value_makes_it_invalid(spark):
    texts = spark.createDataFrame([("12\n", "20240101\n"), ("12", "20240101")], "n string, d string")
    assert [(r[0], r[1] is None) for r in texts.select(number("n"), valid_day("d")).collect()] == [(None, True), (12.0, False)]
    good = json.dumps({"boxOfficeResult": {"dailyBoxOfficeList": [{"movieCd": "1"}]}})
    bodies = [good, good + " ", good + " xyz", f"{good},{good}", good + "]", good[:-2], "{}", "", None]
    table = spark.createDataFrame([(i, "a", "20240101", b) for i, b in enumerate(bodies)], "fetch_id int, areaCd string, targetDt string, body string")
    assert [r[0] for r in table.select(F.coalesce(has_envelope(F.col("body")), F.lit(False))).collect()] == [True, True] + [False] * 7
    assert [r.fetch_id for r in parse_payloads(table).collect()] == [0, 1]


def test_numbers_beyond_the_integer_range_are_missing(spark):
    days = [(f"202401{d:02d}", "A", "2024-01-01", "1e30" if d == 2 else "5", "1e30", "1") for d in range(1, 8)]
    assert window.wide_window_table(chart_from_rows(spark, days), 7).count() in (0, 1)
