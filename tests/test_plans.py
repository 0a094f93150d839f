"""Physical plans: pruned scans, no Python in the feature build, bounded exchanges."""

import pytest

from launchcast.operators import window
from launchcast.plans.features import chart_rows, feature_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_stays_in_the_jvm(spark, sf0001):
    text = plan_text(feature_table(chart_rows(spark, sf0001)))
    assert "Python" not in text and "ArrowEval" not in text
    assert "loaded_at" not in text.split("ReadSchema")[1].split("\n")[0]
    assert text.count("FileScan") == text.count("Exchange hashpartitioning(movieCd") == 1


@pytest.mark.parametrize("operator", [window.lifetime_label, window.complete_windows, window.window_gaps, window.entity_attributes])
def test_unused_measures_are_not_read(spark, sf0001, operator):
    text = plan_text(operator(chart_rows(spark, sf0001)))
    assert "FileScan" in text and "more fields" not in text
    assert not any(column in text for column in ("scrnCnt", "showCnt", "rank", "loaded_at"))
