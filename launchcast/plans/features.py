"""Raw chart to feature table: cleaning, window pivot, label, derived features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from launchcast.operators import cleaning, evaluation, features, profile, window
from launchcast.session import work_dir
from launchcast.sources.csv import read_wide_csv, write_csv
from launchcast.sources.tables import read_table
from launchcast.spec import SUMMARY_COLUMNS, WINDOW_DAYS

log = logging.getLogger(__name__)

REQUIRED_RAW = ["line_no", "date", "movieNm", "openDt", "audiCnt", "audiAcc", "scrnCnt",
                "showCnt", "rank", "rankInten", "movieCd"]


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns: {', '.join(missing)}")


def feature_table(chart: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    """The ordered feature table of every complete, labelled film (lazy)."""
    require_columns(chart, REQUIRED_RAW, "raw chart")
    return features.derive_features(window.wide_window_table(chart, n_days), n_days)


def build_feature_table(spark: SparkSession, chart: DataFrame, out_dir: str,
                        n_days: int = WINDOW_DAYS) -> DataFrame:
    """Build and store the wide window table (CSV) and the feature table (Parquet).

    Stores and logs the null profile, the cleaning funnel and the summary beside them.
    Returns the stored feature table; an empty result is an error.
    """
    require_columns(chart, REQUIRED_RAW, "raw chart")
    wide_path, table_path = f"{out_dir}/wide_window", f"{out_dir}/features"
    write_csv(window.wide_window_table(chart, n_days), wide_path)
    derived = features.derive_features(read_wide_csv(spark, wide_path, n_days), n_days)
    derived.write.mode("overwrite").parquet(table_path)
    stored = spark.read.parquet(table_path)
    if stored.isEmpty():
        raise ValueError("feature build produced no films")
    reports = {"null_profile": cleaning.null_profile(chart), "cleaning_funnel": cleaning.cleaning_funnel(chart, n_days),
               "summary": profile.summary_stats(stored)}
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        log.info("%s: %s", name, spark.read.parquet(f"{out_dir}/{name}").collect())
    return stored


def chart_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The stored raw daily chart with every column as text, spread for parsing."""
    return read_table(spark, folder, "chart_rows", spread_scan=True)


def build_feature_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return build_feature_table(spark, chart_rows(spark, folder), work_dir(spark, "features"))


def engineer_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the wide window table as CSV, read it back with its schema, derive features."""
    out = work_dir(spark, "engineer_features")
    write_csv(window.wide_window_table(chart_rows(spark, folder)), f"{out}/wide_window")
    derived = features.derive_features(read_wide_csv(spark, f"{out}/wide_window"))
    derived.write.mode("overwrite").parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features")


def coerce_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.coerce_numeric(chart_rows(spark, folder))


def null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.null_profile(chart_rows(spark, folder))


def drop_incomplete_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_incomplete_rows(chart_rows(spark, folder))


def parse_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.parse_dates(chart_rows(spark, folder))


def align_to_launch_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.align_to_launch(chart_rows(spark, folder))


def first_n_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.first_n_days(chart_rows(spark, folder))


def cleaning_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cleaning_funnel(chart_rows(spark, folder))


def first_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return window.first_per_day(chart_rows(spark, folder))


def complete_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    return window.complete_windows(chart_rows(spark, folder))


def entity_attributes_job(spark: SparkSession, folder: str) -> DataFrame:
    return window.entity_attributes(chart_rows(spark, folder))


def pivot_window_job(spark: SparkSession, folder: str) -> DataFrame:
    return window.pivot_window(chart_rows(spark, folder))


def lifetime_label_job(spark: SparkSession, folder: str) -> DataFrame:
    return window.lifetime_label(chart_rows(spark, folder))


def attach_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """The wide window table, written as CSV and returned from storage."""
    out = work_dir(spark, "wide_window")
    write_csv(window.attach_label(chart_rows(spark, folder)), out)
    return read_wide_csv(spark, out)


def window_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return window.window_gaps(chart_rows(spark, folder))


def repeated_window_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return window.repeated_window_rows(chart_rows(spark, folder))


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    return window.wide_window_table(chart_rows(spark, folder))


def window_total_job(spark: SparkSession, folder: str) -> DataFrame:
    return features.window_total(_wide(spark, folder))


def window_means_job(spark: SparkSession, folder: str) -> DataFrame:
    return features.window_means(_wide(spark, folder))


def retention_ratio_job(spark: SparkSession, folder: str) -> DataFrame:
    return features.retention_ratio(_wide(spark, folder))


def weekend_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return features.weekend_share(_wide(spark, folder))


def summary_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    path = work_dir(spark, "summary")
    feature_table(chart_rows(spark, folder)).select(*SUMMARY_COLUMNS).write.parquet(path)
    return profile.summary_stats(spark.read.parquet(path))


def approx_summary_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_summary_stats(feature_table(chart_rows(spark, folder)))


def walk_forward_baseline_job(spark: SparkSession, folder: str) -> DataFrame:
    """The error that a forecaster must beat, month by month; the feature table is stored once."""
    path = work_dir(spark, "baseline")
    feature_table(chart_rows(spark, folder)).write.parquet(path)
    return evaluation.walk_forward_baseline(spark.read.parquet(path))


def request_features_job(spark: SparkSession, folder: str, as_of: str = "2026-01-01") -> DataFrame:
    return features.request_features(read_table(spark, folder, "forecast_requests"), as_of)
