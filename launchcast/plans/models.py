"""Jobs with saved forecasters: round trip, scoring films and requests, backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchcast.operators import bundles, requests, scoring
from launchcast.plans.features import chart_rows, feature_table
from launchcast.session import work_dir
from launchcast.sources.tables import read_table

AS_OF = "2026-01-01"


def _bundles(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "model_bundles"), read_table(spark, folder, "bundle_layers")


def save_bundles(spark: SparkSession, bundle_rows: DataFrame, layer_rows: DataFrame,
                 path: str) -> tuple[DataFrame, DataFrame]:
    """Write bundles and their layers under ``path``; return them re-read from storage."""
    bundle_rows.write.mode("overwrite").parquet(f"{path}/bundles")
    layer_rows.write.mode("overwrite").parquet(f"{path}/layers")
    return spark.read.parquet(f"{path}/bundles"), spark.read.parquet(f"{path}/layers")


def model_round_trip(spark: SparkSession, bundle_rows: DataFrame, layer_rows: DataFrame,
                     path: str) -> DataFrame:
    """Store and re-read every bundle; an incomplete bundle is an error."""
    b, l = save_bundles(spark, bundle_rows, layer_rows, path)
    checks = bundles.bundle_checks(b, l)
    bundles.require_complete(checks)
    return checks


def model_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    b, l = _bundles(spark, folder)
    return model_round_trip(spark, b, l, work_dir(spark, "bundles"))


def _scored_films(spark: SparkSession, folder: str):
    nets = bundles.load_networks(*_bundles(spark, folder))
    films = feature_table(chart_rows(spark, folder))
    keep = ["movieCd", "week1_total", "target_audience"]
    return scoring.score(films, nets, keep), nets


def score_mlp_job(spark: SparkSession, folder: str) -> DataFrame:
    scored, _ = _scored_films(spark, folder)
    return scored.select("movieCd", "bundle_id", "log_pred", "forecast")


def forecast_band_job(spark: SparkSession, folder: str) -> DataFrame:
    scored, nets = _scored_films(spark, folder)
    return scoring.forecast_band(scored, nets)


def backtest_bundles_job(spark: SparkSession, folder: str) -> DataFrame:
    scored, _ = _scored_films(spark, folder)
    return scoring.backtest(scored)


def score_requests(spark: SparkSession, request_rows: DataFrame, bundle_rows: DataFrame,
                   layer_rows: DataFrame, out_path: str, as_of: str = AS_OF) -> DataFrame:
    """Forecast every distinct request with its bundle and write the forecasts."""
    nets = bundles.load_networks(bundle_rows, layer_rows)
    requests.score_requests(request_rows, nets, as_of).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def score_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    b, l = _bundles(spark, folder)
    return score_requests(spark, read_table(spark, folder, "forecast_requests"), b, l,
                          work_dir(spark, "forecasts"))


def request_quarantine(spark: SparkSession, request_rows: DataFrame, bundle_rows: DataFrame,
                       out_path: str, as_of: str = AS_OF) -> DataFrame:
    """Write the requests that cannot be scored, with their first failing check."""
    requests.request_quarantine(request_rows, bundle_rows, as_of).write.mode("overwrite").parquet(
        out_path
    )
    return spark.read.parquet(out_path)


def request_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    return request_quarantine(
        spark, read_table(spark, folder, "forecast_requests"),
        read_table(spark, folder, "model_bundles"), work_dir(spark, "quarantine"),
    )


def request_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return requests.request_drift(read_table(spark, folder, "forecast_requests"),
                                  read_table(spark, folder, "model_bundles"), AS_OF)
