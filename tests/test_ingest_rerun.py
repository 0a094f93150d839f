"""Landing responses and appending batches are resumable: a rerun appends nothing."""

import tempfile

from pyspark.sql import functions as F

from launchcast.plans.ingest import append_new_dates, ingest_chart_payloads, read_payloads
from launchcast.sources.tables import read_table


def writable_copy(spark, folder):
    path = tempfile.mkdtemp(prefix="raw-") + "/chart"
    read_table(spark, folder, "chart_rows").write.parquet(path)
    return path


def test_ingest_twice_appends_once(spark, sf001):
    raw = writable_copy(spark, sf001)
    before = spark.read.parquet(raw).count()
    first = ingest_chart_payloads(spark, read_payloads(spark, sf001), raw).count()
    assert first > 0
    after = spark.read.parquet(raw)
    assert after.count() == before + first
    assert after.select("line_no").distinct().count() == after.count()
    assert ingest_chart_payloads(spark, read_payloads(spark, sf001), raw).count() == 0
    assert spark.read.parquet(raw).count() == before + first


def test_append_replay_adds_nothing(spark, sf001):
    raw = writable_copy(spark, sf001)
    chart = spark.read.parquet(raw)
    cutoff = chart.approxQuantile("line_no", [0.5], 0.0)[0]
    stored_path = tempfile.mkdtemp(prefix="stored-") + "/chart"
    chart.where(F.col("line_no") <= cutoff).write.parquet(stored_path)
    batch = spark.read.parquet(raw).where(F.col("line_no") > cutoff)
    added = append_new_dates(spark, stored_path, batch).count()
    assert added > 0
    assert append_new_dates(spark, stored_path, batch).count() == 0
