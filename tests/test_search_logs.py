"""Repeated log copies, search cost, parameter importance, published reports and final fits."""

import datetime as dt
import math

from launchcast.operators import trials
from launchcast.plans import search
from launchcast.plans.features import chart_rows, feature_table
from launchcast.sources.tables import read_table

T0 = dt.datetime(2025, 1, 1)
LOG = ("search_id long, stage int, trial int, learning_rate double, num_layers int, hidden_units int, "
       "dropout_rate double, batch_size int, val_mae double, val_mape double, val_r2 double, "
       "time_seconds double, logged_at timestamp_ntz")


def logged(trial, mae, seconds=1.0, at=T0, stage=1, rate=0.001, layers=3):
    return (1, stage, trial, rate, layers, 256, 0.2, 32, mae, 1.0, 0.5, seconds, at)


def test_copy_with_the_lowest_loss_counts_on_a_tie(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [logged(1, 1.0), logged(1, 7.0, at=later), logged(1, None, at=later), logged(1, math.nan, at=later),
            logged(1, 5.0, at=later), logged(2, None), logged(2, math.nan)]
    assert [(r.trial, r.val_mae) for r in trials.top_trials(spark.createDataFrame(rows, LOG)).collect()] == [(1, 5.0)]
    losses = [(1, 1, 3.0, 2.0, T0), (1, 1, 1.0, 2.0, T0), (1, 1, 0.5, math.nan, T0), (1, 1, 0.1, None, T0)]
    curve = trials.learning_curve(spark.createDataFrame(
        losses, "search_id long, epoch int, train_loss double, val_loss double, logged_at timestamp_ntz"))
    assert [tuple(r) for r in curve.collect()] == [(1, 1, 1.0, 2.0)]


def test_search_cost_is_the_mean_time_scaled_by_each_value(spark):
    rows = [logged(1, 1.0, 150.0, layers=5), logged(2, 2.0, 50.0, layers=4), logged(3, None, 100.0, layers=3),
            logged(9, 1.0, 9e9, stage=2)]
    log = spark.createDataFrame(rows, LOG)
    factor = {5: 1.5, 4: 0.5, 3: 1.0}
    planned = [100.0 * factor.get(r.num_layers, 1.0) for r in trials.stage2_grid(log).collect()]
    cost = trials.search_cost_forecast(log).first()
    assert cost.planned_trials == len(planned)
    assert math.isclose(cost.predicted_seconds, sum(planned)) and math.isclose(cost.longest_seconds, max(planned))


def test_reports_are_replaced_not_doubled(spark, sf0001, tmp_path):
    tables = [read_table(spark, sf0001, t) for t in ("search_trials", "loss_history", "holdout_predictions")]
    first = [sorted(map(tuple, search.publish_search_reports(spark, *tables, str(tmp_path)).collect())) for _ in range(2)]
    assert first[0] == first[1] and len(first[0]) == 8


def test_more_searches_take_no_more_jobs_to_publish(spark, tmp_path):
    losses = spark.createDataFrame([(1, 1, 1.0, 2.0, T0)], "search_id long, epoch int, train_loss double, val_loss double, logged_at timestamp_ntz")
    predictions = spark.createDataFrame([(1, "A1", "test", 10, 12.0)], "search_id long, movieCd string, split string, actual long, predicted double")

    def jobs(searches):
        rows = [(s, *logged(i, 100.0 * (i % 4), layers=i % 4 + 2)[1:]) for s in range(searches) for i in range(8)]
        spark.sparkContext.setJobGroup(f"reports of {searches}", "")
        reports = search.publish_search_reports(spark, spark.createDataFrame(rows, LOG), losses, predictions, str(tmp_path))
        found = [(r.search_id, r.rows) for r in reports.where("report = 'parameter_importance'").collect()]
        assert sorted(found) == [(s, 5) for s in range(searches)]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"reports of {searches}"))

    assert jobs(12) == jobs(2)
