"""Jobs on stored film summaries: equal to full rebuilds, exactly once, safe to repeat."""

import tempfile

import pytest
from pyspark.sql import functions as F

from launchcast.operators import window
from launchcast.operators.bundles import load_networks
from launchcast.operators.scoring import score
from launchcast.plans.features import feature_table
from launchcast.plans.film_states import FilmStates
from launchcast.plans.ingest import ingest_chart_payloads, read_payloads
from launchcast.plans.refresh import refresh_feature_table
from launchcast.plans.releases import forecast_new_releases, stored_forecasts
from launchcast.sources.tables import read_table


def sorted_rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


@pytest.fixture()
def raw(spark, sf001):
    path = tempfile.mkdtemp(prefix="raw-") + "/chart"
    read_table(spark, sf001, "chart_rows").write.parquet(path)
    return path


def test_refresh_equals_a_rebuild(spark, sf001, raw):
    root = tempfile.mkdtemp(prefix="refresh-")
    refresh = lambda: refresh_feature_table(spark, spark.read.parquet(raw), f"{root}/states", f"{root}/features")
    assert sorted_rows(refresh()) == sorted_rows(feature_table(spark.read.parquet(raw)))
    ingest_chart_payloads(spark, read_payloads(spark, sf001), raw)
    # A stop after the summary and before the features: the next call makes up for it.
    FilmStates(spark, f"{root}/states").add(spark.read.parquet(raw))
    expected = sorted_rows(feature_table(spark.read.parquet(raw)))
    assert sorted_rows(refresh()) == expected
    assert sorted_rows(refresh()) == expected


def test_new_releases_are_forecast_once(spark, sf001, raw):
    root = tempfile.mkdtemp(prefix="releases-")
    payloads = read_payloads(spark, sf001)
    bundles, layers = (read_table(spark, sf001, name) for name in ("model_bundles", "bundle_layers"))
    run = lambda rows: forecast_new_releases(spark, rows, raw, bundles, layers, f"{root}/states", f"{root}/forecasts")
    before = {row.movieCd for row in window.complete_windows(spark.read.parquet(raw)).collect()}
    middle = payloads.approxQuantile("fetch_id", [0.5], 0.0)[0]
    made = [row for part in (payloads.where(F.col("fetch_id") <= middle), payloads, payloads) for row in run(part).collect()]
    chart = spark.read.parquet(raw)
    after = {row.movieCd for row in window.complete_windows(chart).collect()}
    assert len(made) == len(after - before) > 0
    assert {row.movieCd for row in made} == after - before
    assert sorted(map(str, made)) == sorted(map(str, stored_forecasts(spark, f"{root}/forecasts").collect()))
    latest = bundles.orderBy(F.desc("created_at"), F.desc("bundle_id")).first()
    assert {row.bundle_id for row in made} == {latest.bundle_id}
    # Labelled films get the forecast that scoring the rebuilt feature table gives.
    scored = {(row.movieCd, row.bundle_id): row for row in score(feature_table(chart), load_networks(bundles, layers), ["movieCd", "week1_total"]).collect()}
    labelled = [row for row in made if (row.movieCd, row.bundle_id) in scored]
    assert labelled
    for row in labelled:
        film = scored[row.movieCd, row.bundle_id]
        assert row.week1_total == film.week1_total
        assert row.forecast == pytest.approx(film.forecast, rel=1e-9)
        assert row.lower == pytest.approx(max(film.week1_total, film.forecast * (1 - latest.test_performance.mape / 100)))
        assert row.band_inverted == (row.lower > row.upper)


def test_an_incomplete_forecaster_stops_the_run(spark, sf001, raw):
    root = tempfile.mkdtemp(prefix="releases-")
    bundles, layers = (read_table(spark, sf001, name) for name in ("model_bundles", "bundle_layers"))
    with pytest.raises(ValueError, match="incomplete"):
        forecast_new_releases(spark, read_payloads(spark, sf001), raw, bundles, layers.where("layer_no > 1"), f"{root}/states", f"{root}/forecasts")
