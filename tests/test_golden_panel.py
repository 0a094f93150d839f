"""The worked panel through cleaning, pivot, label and features, computed by hand."""

from launchcast.operators import cleaning, features, window
from launchcast.plans.features import feature_table
from tests.helpers import golden_chart


def test_funnel(spark):
    got = dict(cleaning.cleaning_funnel(golden_chart(spark)).collect())
    assert got == {"missing_field": 1, "bad_date": 2, "pre_launch": 1, "in_window": 9,
                   "after_window": 1}


def test_feature_row(spark):
    rows = feature_table(golden_chart(spark)).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert r["movieCd"] == "A1" and r["openDt"] == "20260204" and r["movieNm"] == "Alpha"
    assert (r["open_year"], r["open_month"]) == (2026, 2)
    assert r["day2_audience"] == 91731  # the first copy of day 2 wins
    assert r["week1_total"] == 1165295
    assert r["avg_screen_count"] == 1632.86
    assert r["avg_show_count"] == 6980.57
    assert r["avg_rank"] == 1.0
    assert r["rank_trend"] == 1.43
    assert r["day_over_day_ratio"] == 0.8115
    assert r["weekend_ratio"] == 0.5451
    assert r["target_audience"] == 3000000  # values on dropped rows never reach the label


def test_window_views(spark):
    chart = golden_chart(spark)
    copies = {(r["movieCd"], r["day_offset"]): r["copies"] for r in window.first_per_day(chart).collect()}
    assert copies[("A1", 2)] == 2 and copies[("B2", 1)] == 1
    gaps = {r["movieCd"]: r["missing_days"] for r in window.window_gaps(chart).collect()}
    assert gaps == {"B2": [2, 3, 4, 5, 6, 7]}
    repeated = window.repeated_window_rows(chart).collect()
    assert [(r["movieCd"], r["day_offset"], r["copies"], r["audience_values"]) for r in repeated] == [
        ("A1", 2, 2, 2)]


def test_request_example(spark):
    df = spark.createDataFrame(
        [(1, "2026-01-01 00:00:00", 150000, 120000, 95000, 80000, 110000, 180000, 200000, "2026-06-07",
          None, None, None, None)],
        "request_id long, received_at string, day1 long, day2 long, day3 long, day4 long, day5 long, "
        "day6 long, day7 long, open_date string, avg_screen double, avg_show double, avg_rank double, "
        "rank_trend double",
    )
    r = features.request_features(df, "2026-01-01").first().asDict()
    assert r["valid"] and r["week1_total"] == 935000
    assert r["day_over_day_ratio"] == 1.3333 and r["weekend_ratio"] == 0.3743
    assert (r["avg_screen_count"], r["avg_show_count"], r["avg_rank"], r["rank_trend"]) == (600.0, 2500.0, 3.0, 0.0)
