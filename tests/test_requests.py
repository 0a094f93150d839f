"""Forecast requests compared with the inputs that saved models were trained on."""

import datetime as dt
import math

from launchcast.operators.requests import request_drift
from launchcast.spec import FEATURES

T0 = dt.datetime(2025, 1, 1)
DAYS = ", ".join(f"day{d} long" for d in range(1, 8))


def test_drift_of_served_inputs(spark):
    def request(i, screens, bundle=1, day7=1, minute=0):
        return (i, T0 + dt.timedelta(minutes=minute), bundle, "20250103", *[1] * 6, day7, screens, None, None, None)

    rows = [request(1, 800.0), request(1, 9e9, minute=5), request(2, None), request(3, math.nan),
            request(4, 5.0, day7=None), request(5, 5.0, bundle=None), request(6, 5.0, bundle=9)]
    requests = spark.createDataFrame(rows, f"request_id long, received_at timestamp_ntz, bundle_id long, open_date string, "
                                           f"{DAYS}, avg_screen double, avg_show double, avg_rank double, rank_trend double")
    stds = [0.0 if f == "open_year" else 200.0 for f in FEATURES]
    bundles = spark.createDataFrame([(1, FEATURES, [600.0] * 16, stds)] * 2,
                                    "bundle_id long, feature_names array<string>, mean array<double>, std array<double>")
    drift = {r.feature: r for r in request_drift(requests, bundles, "2026-01-01").collect()}
    assert set(drift) == set(FEATURES)
    assert tuple(drift["avg_screen_count"]) == (1, "avg_screen_count", 2, 700.0, 600.0, 0.5)
    assert drift["open_year"].n == 3 and drift["open_year"].shift is None
