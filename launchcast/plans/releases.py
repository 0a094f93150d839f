"""Nightly forecasts of the films whose opening week has just become complete."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcast.operators import features, scoring, window
from launchcast.operators.bundles import SavedNetworks, load_networks
from launchcast.plans.film_states import FilmStates
from launchcast.plans.ingest import ingest_chart_payloads
from launchcast.streaming.versioned import VersionedTable

FORECASTS = ("movieCd string, movieNm string, openDt string, week1_total long, bundle_id long, forecast double, "
             "lower double, upper double, band_inverted boolean")


def latest_network(bundles: DataFrame, layers: DataFrame) -> SavedNetworks:
    """The forecaster saved last (of several at once, the one with the highest id); incomplete is an error."""
    latest = bundles.orderBy(F.desc("created_at"), F.desc("bundle_id")).limit(1)
    chosen = latest.first()
    if chosen is None:
        raise ValueError("no saved forecaster")
    same = F.col("bundle_id") == chosen["bundle_id"]
    return load_networks(bundles.where(same), layers.where(same))


def forecast_films(states: DataFrame, net: SavedNetworks) -> DataFrame:
    """Forecasts with error bands for films with a full opening week; a lifetime label is not needed."""
    films = features.derive_features(window.wide_from_complete(states))
    scored = scoring.score(films, net, ["movieCd", "movieNm", "openDt", "week1_total"])
    (mape,) = net.mape.values()
    lower, upper = scoring.band(F.col("forecast"), F.lit(mape).cast("double"), F.col("week1_total"))
    return scored.drop("log_pred").withColumns({"lower": lower, "upper": upper}).withColumn("band_inverted", F.col("lower") > F.col("upper"))


def forecast_new_releases(spark: SparkSession, payloads: DataFrame, raw_path: str, bundles: DataFrame, layers: DataFrame,
                          states_root: str, forecasts_root: str) -> DataFrame:
    """Land new chart responses, then forecast the films whose opening week they completed.

    Film summaries are kept under ``states_root``; what the raw table at ``raw_path`` holds on the first call
    is not news. Forecasts are stored under ``forecasts_root``, each film's once, also if a run stops
    at any point and is repeated. Returns the forecasts made by this call.
    """
    net = latest_network(bundles, layers)
    states, forecasts = FilmStates(spark, states_root), VersionedTable(spark, forecasts_root)
    if not states.table.versions():
        states.add(spark.read.parquet(raw_path))
    ingest_chart_payloads(spark, payloads, raw_path)
    states.add(spark.read.parquet(raw_path))
    made = states.bring_up(forecasts, lambda version: forecast_films(states.completed(version), net), first=1)
    return reduce(DataFrame.unionByName, map(forecasts.read, made), spark.createDataFrame([], FORECASTS))


def stored_forecasts(spark: SparkSession, forecasts_root: str) -> DataFrame:
    """All forecasts made so far."""
    return VersionedTable(spark, forecasts_root).all_versions() or spark.createDataFrame([], FORECASTS)
