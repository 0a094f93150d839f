"""Each job equals its reference SQL (DuckDB) over the stored sf0.01 tables."""

import pytest

from launchcast.plans import chart_sql, ingest_sql, models_sql, requests_sql, search_sql
from launchcast.plans import features as fj
from launchcast.plans import ingest as ij
from launchcast.plans import models as mj
from launchcast.plans import search as sj
from tests.compare import assert_same, duck

CASES = [
    (fj.coerce_numeric_job, chart_sql.COERCED_MEASURES),
    (fj.null_profile_job, chart_sql.MEASURE_NULL_COUNTS),
    (fj.drop_incomplete_rows_job, chart_sql.COMPLETE_ROWS),
    (fj.parse_dates_job, chart_sql.DATED_ROWS),
    (fj.align_to_launch_job, chart_sql.ALIGNED_ROWS),
    (fj.first_n_days_job, chart_sql.WINDOW_ROWS),
    (fj.cleaning_funnel_job, chart_sql.FUNNEL_COUNTS),
    (fj.first_per_day_job, chart_sql.FIRST_COPY_PER_DAY),
    (fj.complete_windows_job, chart_sql.FULL_WINDOWS),
    (fj.entity_attributes_job, chart_sql.FIRST_WINDOW_ATTRIBUTES),
    (fj.pivot_window_job, chart_sql.PIVOTED_WINDOWS),
    (fj.lifetime_label_job, chart_sql.LIFETIME_LABELS),
    (fj.attach_label_job, chart_sql.WIDE_WINDOW_TABLE),
    (fj.window_gaps_job, chart_sql.MISSING_WINDOW_DAYS),
    (fj.repeated_window_rows_job, chart_sql.REPEATED_WINDOW_DAYS),
    (fj.window_means_job, chart_sql.WINDOW_MEANS),
    (fj.weekend_share_job, chart_sql.WEEKEND_SHARES),
    (fj.summary_stats_job, chart_sql.FEATURE_SUMMARY),
    (fj.build_feature_table_job, chart_sql.FEATURE_TABLE),
    (fj.engineer_features_job, chart_sql.FEATURE_TABLE),
    (fj.request_features_job, requests_sql.REQUEST_INPUTS),
    (ij.parse_payloads_job, ingest_sql.PAYLOAD_ITEMS),
    (ij.date_spine_job, ingest_sql.DAY_SPINE),
    (ij.loaded_dates_job, ingest_sql.STORED_CHARTS),
    (ij.backfill_plan_job, ingest_sql.FETCH_PLAN),
    (ij.ingest_summary_job, ingest_sql.RUN_REPORT),
    (ij.repeated_chart_appends_job, ingest_sql.REPEATED_APPENDS),
    (ij.chart_load_latency_job, ingest_sql.LOAD_DELAYS),
    (sj.top_trials_job, search_sql.BEST_THREE),
    (sj.leaderboard_job, search_sql.TOP_TEN_LABELS),
    (sj.stage2_grid_job, search_sql.STAGE_TWO_GRID),
    (sj.grid_summary_job, search_sql.GRID_DESCRIPTION),
    (sj.normalize_trials_job, search_sql.SCALED_TRIALS),
    (sj.metric_distribution_job, search_sql.BOX_PLOT),
    (sj.pairwise_means_job, search_sql.PAIR_MEANS),
    (sj.trial_cost_by_parameter_job, search_sql.COST_BY_VALUE),
    (sj.search_overview_job, search_sql.SEARCH_HEALTH),
    (sj.learning_curve_job, search_sql.EPOCH_LOSSES),
    (sj.early_stopping_job, search_sql.STOPPING_POINTS),
    (sj.metrics_report_job, search_sql.SPLIT_METRICS),
    (sj.log_target_job, search_sql.LOG_SCALE),
    (sj.predicted_vs_actual_job, search_sql.TEST_SCATTER),
    (mj.request_quarantine_job, requests_sql.UNSCORABLE_REQUESTS),
    (mj.model_round_trip_job, models_sql.BUNDLE_CHECKS),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql, tol=1e-6) >= 0
