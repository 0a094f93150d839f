"""Ingest jobs: plan what to fetch, land responses into the raw table, report the run.

The raw chart table is an append-only Parquet folder. Every write first stages its
rows in a fresh folder, then appends the staged rows; the set logic is an anti-join
against what is stored, so rerunning after a stop appends nothing twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcast.operators import ingest
from launchcast.session import work_dir
from launchcast.sources.payloads import PAYLOAD_SCHEMA, parse_payloads
from launchcast.sources.tables import read_table
from launchcast.spec import ITEM_FIELDS, RAW_COLUMNS

log = logging.getLogger(__name__)

AS_OF = "2026-01-01"


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses read with their explicit schema."""
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(f"{folder.rstrip('/')}/chart_payloads.parquet")


def _stage(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def append_new_dates(spark: SparkSession, raw_path: str, batch: DataFrame) -> DataFrame:
    """Append the rows of ``batch`` whose chart is not yet stored at ``raw_path``.

    Returns the appended rows. A replay of the same batch appends nothing.
    """
    stored = spark.read.parquet(raw_path)
    staged = _stage(spark, ingest.new_chart_rows(stored, batch.select(*stored.columns)),
                    "append_stage")
    staged.write.mode("append").parquet(raw_path)
    return staged


def ingest_chart_payloads(spark: SparkSession, payloads: DataFrame, raw_path: str,
                          summary_path: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Land accepted responses into the raw table at ``raw_path`` and report the run.

    Rows are numbered after every stored line number in (fetch_id, item_no) order and
    stamped with the load time. Returns the appended rows (in the landed shape).
    """
    stored = spark.read.parquet(raw_path)
    accepted = ingest.accepted_payload_rows(payloads, stored)
    last = stored.agg(F.max("line_no")).first()[0] or 0
    numbered = ingest.number_after(accepted, last).withColumn(
        "loaded_at", F.localtimestamp()
    )
    staged = _stage(spark, numbered, "ingest_stage")
    if summary_path is not None:
        spine = ingest.date_spine(ingest.areas_of(stored, payloads), as_of=as_of)
        ingest.ingest_summary(payloads, stored, staged, spine).write.mode("overwrite").parquet(
            summary_path
        )
    staged.select(*RAW_COLUMNS).write.mode("append").parquet(raw_path)
    return staged.select("areaCd", "date", "item_no", *ITEM_FIELDS, "fetch_id")


def _chart(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chart_rows")


def parse_payloads_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_payloads(read_payloads(spark, folder))


def date_spine_job(spark: SparkSession, folder: str) -> DataFrame:
    areas = ingest.areas_of(_chart(spark, folder), read_payloads(spark, folder))
    return ingest.date_spine(areas, as_of=AS_OF)


def loaded_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.loaded_dates(_chart(spark, folder))


def backfill_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    chart = _chart(spark, folder)
    spine = ingest.date_spine(ingest.areas_of(chart, read_payloads(spark, folder)), as_of=AS_OF)
    return ingest.backfill_plan(spine, chart)


def ingest_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The run report of landing the stored responses (computed without writing)."""
    chart, payloads = _chart(spark, folder), read_payloads(spark, folder)
    appended = ingest.accepted_payload_rows(payloads, chart)
    spine = ingest.date_spine(ingest.areas_of(chart, payloads), as_of=AS_OF)
    return ingest.ingest_summary(payloads, chart, appended, spine)


def repeated_chart_appends_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.repeated_chart_appends(_chart(spark, folder))


def chart_load_latency_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.chart_load_latency(_chart(spark, folder))
