"""Forecast requests: validation, quarantine and scoring with the chosen bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcast.operators.bundles import SavedNetworks
from launchcast.operators.features import distinct_requests, request_features_of, request_launch
from launchcast.operators.scoring import band, bundle_mape, score
from launchcast.spec import FEATURES, WINDOW_DAYS

REASONS = ["missing_day", "bad_open_date", "no_bundle"]


def quarantine_reason(known_bundles: DataFrame, requests: DataFrame, as_of: str,
                      n_days: int = WINDOW_DAYS) -> DataFrame:
    """Every request row with the first check it fails (null when it passes)."""
    _, date_ok = request_launch(as_of)
    missing_day = F.lit(False)
    for d in range(1, n_days + 1):
        missing_day = missing_day | F.col(f"day{d}").isNull()
    known = known_bundles.select("bundle_id").distinct().withColumn("_known", F.lit(True))
    tagged = requests.join(known, "bundle_id", "left")
    reason = (
        F.when(missing_day, "missing_day")
        .when(~date_ok, "bad_open_date")
        .when(F.col("_known").isNull(), "no_bundle")
    )
    return tagged.withColumn("reason", reason).drop("_known")


def request_quarantine(requests: DataFrame, bundles: DataFrame, as_of: str) -> DataFrame:
    """Request rows (retries included) that cannot be scored, with the first reason."""
    tagged = quarantine_reason(bundles, requests, as_of)
    return tagged.where(F.col("reason").isNotNull()).select("request_id", "received_at", "reason")


def score_requests(requests: DataFrame, nets: SavedNetworks, as_of: str) -> DataFrame:
    """One forecast with its band per distinct request; unscorable requests get nulls."""
    spark = requests.sparkSession
    feats = request_features_of(distinct_requests(requests), as_of)
    known = spark.createDataFrame([(b,) for b in nets.mape], "bundle_id long")
    tagged = feats.join(F.broadcast(known.withColumn("_known", F.lit(True))), "bundle_id", "left")
    scorable = F.col("valid") & F.col("_known").isNotNull()
    tagged = tagged.withColumn("scored", F.coalesce(scorable, F.lit(False)))
    keep = ["request_id", "received_at", "week1_total"]
    scored = score(tagged.where("scored"), nets, keep, bundle_col="bundle_id")
    banded = scored.join(F.broadcast(bundle_mape(nets, spark)), "bundle_id")
    lower, upper = band(F.col("forecast"), F.col("test_mape"), F.col("week1_total"))
    results = banded.select(
        "request_id", "forecast", lower.alias("lower"), upper.alias("upper")
    ).withColumn("band_inverted", F.col("lower") > F.col("upper"))
    return tagged.select("request_id", "received_at", "bundle_id", "scored").join(
        results, "request_id", "left"
    )


def request_drift(requests: DataFrame, bundles: DataFrame, as_of: str) -> DataFrame:
    """How far the inputs of served requests lie from those each bundle was trained on.

    One row per bundle and input: the mean over its valid requests (NaN left out), the
    training mean, and their difference in training standard deviations. Requests are
    averaged before the join, so a bundle that serves most of them is no hot key.
    """
    served = request_features_of(distinct_requests(requests), as_of).where("valid")

    def summary(feature: str) -> F.Column:
        value = F.nanvl(F.col(feature).cast("double"), F.lit(None).cast("double"))
        return F.struct(F.lit(feature).alias("feature"), F.count(value).alias("n"),
                        F.avg(value).alias("served_mean")).alias(feature)

    means = served.groupBy("bundle_id").agg(*map(summary, FEATURES)).select(
        "bundle_id", F.inline(F.array(*FEATURES)))
    trained = bundles.dropDuplicates(["bundle_id"]).select(
        "bundle_id", F.inline(F.arrays_zip(F.col("feature_names").alias("feature"),
                                           F.col("mean").alias("trained_mean"), F.col("std").alias("trained_std"))))
    shift = (F.col("served_mean") - F.col("trained_mean")) / F.nullif("trained_std", F.lit(0.0))
    return trained.join(means, ["bundle_id", "feature"]).select(
        "bundle_id", "feature", "n", "served_mean", "trained_mean", shift.alias("shift"))
