"""Streams over replayed slices equal the batch jobs, and a restart adds nothing."""

import tempfile

from pyspark.sql import functions as F

from launchcast.operators import cleaning
from launchcast.plans.features import feature_table
from launchcast.sources.tables import read_table
from launchcast.streaming import jobs


def replay(spark, df, order, slices=3):
    path = tempfile.mkdtemp(prefix="replay-") + "/in"
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) / slices + 1
    for i in range(slices):
        df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step)).coalesce(1) \
            .write.mode("append").parquet(path)
    return path


def test_feature_stream_equals_rebuild_and_restarts(spark, sf0001):
    chart = read_table(spark, sf0001, "chart_rows")
    path = replay(spark, chart, "line_no")
    run = tempfile.mkdtemp(prefix="stream-")
    jobs.stream_window_features(spark, jobs.read_stream(spark, path, chart.schema), run).awaitTermination()
    got = jobs.maintained_features(spark, run)
    want = feature_table(chart)
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.exceptAll(got.select(*want.columns)).count() == 0
    jobs.stream_window_features(spark, jobs.read_stream(spark, path, chart.schema), run).awaitTermination()
    assert jobs.maintained_features(spark, run).count() == want.count()


def test_funnel_stream_counts(spark, sf0001):
    chart = read_table(spark, sf0001, "chart_rows")
    path = replay(spark, chart, "line_no")
    run = tempfile.mkdtemp(prefix="stream-")
    jobs.stream_cleaning_funnel(spark, jobs.read_stream(spark, path, chart.schema), run).awaitTermination()
    assert dict(jobs.funnel_counts(spark, run).collect()) == dict(cleaning.cleaning_funnel(chart).collect())
