"""Jobs over stored search logs, loss histories and holdout predictions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcast.operators import evaluation, trials
from launchcast.operators.importance import parameter_importance
from launchcast.session import work_dir
from launchcast.sources.tables import read_table

SPLIT_KEY = ["search_id", "split"]


def _trials(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_trials")


def _holdout(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holdout_predictions")


def _losses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loss_history")


def top_trials_job(spark: SparkSession, folder: str) -> DataFrame:
    return trials.top_trials(_trials(spark, folder))


def leaderboard_job(spark: SparkSession, folder: str) -> DataFrame:
    return trials.leaderboard(_trials(spark, folder))


def expand_scaled_job(spark: SparkSession, folder: str) -> DataFrame:
    return trials.expand_scaled(_trials(spark, folder))


def expand_neighbors_job(spark: SparkSession, folder: str) -> DataFrame:
    return trials.expand_neighbors(_trials(spark, folder))


def stage2_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    return trials.stage2_grid(_trials(spark, folder))


def grid_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return trials.grid_summary(_trials(spark, folder))


def normalize_trials_job(spark: SparkSession, folder: str) -> DataFrame:
    return trials.normalize_trials(_trials(spark, folder))


def metric_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return trials.metric_distribution(_trials(spark, folder))


def approx_metric_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return trials.approx_metric_distribution(_trials(spark, folder))


def pairwise_means_job(spark: SparkSession, folder: str) -> DataFrame:
    return trials.pairwise_means(_trials(spark, folder))


def trial_cost_by_parameter_job(spark: SparkSession, folder: str) -> DataFrame:
    return trials.trial_cost_by_parameter(_trials(spark, folder))


def search_overview_job(spark: SparkSession, folder: str) -> DataFrame:
    return trials.search_overview(_trials(spark, folder))


def learning_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    return trials.learning_curve(_losses(spark, folder))


def early_stopping_job(spark: SparkSession, folder: str) -> DataFrame:
    return trials.early_stopping(_losses(spark, folder))


def mae_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.mae(_holdout(spark, folder), SPLIT_KEY)


def mape_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.mape(_holdout(spark, folder), SPLIT_KEY)


def metrics_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.metrics_report(_holdout(spark, folder), SPLIT_KEY)


def approx_error_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.approx_error_quantiles(_holdout(spark, folder), SPLIT_KEY)


def log_target_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.log_target(_holdout(spark, folder)).select(
        "search_id", "movieCd", "split", "actual", "actual_log", "predicted_log", "back"
    )


def predicted_vs_actual_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.predicted_vs_actual(_holdout(spark, folder))


def parameter_importance_job(spark: SparkSession, folder: str) -> DataFrame:
    return parameter_importance(_trials(spark, folder))


def search_cost_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return trials.search_cost_forecast(_trials(spark, folder))


def publish_search_reports(spark: SparkSession, log: DataFrame, losses: DataFrame,
                           predictions: DataFrame, out_dir: str) -> DataFrame:
    """Write every report of the logged searches under ``out_dir``, replacing earlier ones.

    Returns the number of rows of each report for each search.
    """
    reports = {
        "metric_distribution": trials.metric_distribution(log),
        "pairwise_means": trials.pairwise_means(log),
        "leaderboard": trials.leaderboard(log),
        "parameter_importance": parameter_importance(log),
        "normalize_trials": trials.normalize_trials(log),
        "grid_summary": trials.grid_summary(log),
        "learning_curve": trials.learning_curve(losses),
        "predicted_vs_actual": evaluation.predicted_vs_actual(predictions),
    }
    written = []
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        rows = spark.read.parquet(f"{out_dir}/{name}").groupBy("search_id").agg(F.count(F.lit(1)).alias("rows"))
        written.append(rows.select("search_id", F.lit(name).alias("report"), "rows"))
    return reduce(DataFrame.unionByName, written)


def publish_search_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_search_reports(spark, _trials(spark, folder), _losses(spark, folder),
                                  _holdout(spark, folder), work_dir(spark, "reports"))
