"""Scoring with stored bundles, the error band, splits and the scaler."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from launchcast.operators import bundles, scoring
from launchcast.plans.features import chart_rows, feature_table
from launchcast.sources.tables import read_table


def direct_forward(bundle_rows, layer_rows, x):
    """Forward pass written out layer by layer, straight from the stored arrays."""
    h = (np.asarray(x, float) - np.asarray(bundle_rows["mean"])) / np.asarray(bundle_rows["std"])
    for l in sorted(layer_rows, key=lambda r: r["layer_no"]):
        w = np.asarray(l["weight"]).reshape(l["out_dim"], l["in_dim"])
        h = w @ h + np.asarray(l["bias"])
        if l["kind"] == "hidden":
            h = (h - np.asarray(l["bn_running_mean"])) / np.sqrt(np.asarray(l["bn_running_var"]) + 1e-5)
            h = np.maximum(h * np.asarray(l["bn_gamma"]) + np.asarray(l["bn_beta"]), 0)
    return float(h[0])


@pytest.mark.parametrize("part_values", [bundles.PART_VALUES, 1])
def test_scores_equal_direct_forward(spark, sf0001, part_values):
    b, l = read_table(spark, sf0001, "model_bundles"), read_table(spark, sf0001, "bundle_layers")
    nets = bundles.load_networks(b, l, part_values)
    assert len(nets.parts) == (b.count() if part_values == 1 else 1)
    films = feature_table(chart_rows(spark, sf0001))
    scored = {(r["movieCd"], r["bundle_id"]): r["log_pred"]
              for r in scoring.score(films, nets, ["movieCd"]).collect()}
    brows = {r["bundle_id"]: r for r in b.collect()}
    lrows = {}
    for r in l.collect():
        lrows.setdefault(r["bundle_id"], {})[r["layer_no"]] = r
    n = 0
    for film in films.collect():
        for bid, br in brows.items():
            x = [film[f] for f in br["feature_names"]]
            want = direct_forward(br, list(lrows[bid].values()), x)
            assert math.isclose(scored[(film["movieCd"], bid)], want, rel_tol=1e-9, abs_tol=1e-9)
            n += 1
    assert n == films.count() * len(brows)


def test_bundle_checks_flag_broken_layers(spark, sf0001):
    b, l = read_table(spark, sf0001, "model_bundles"), read_table(spark, sf0001, "bundle_layers")
    assert all(r["complete"] for r in bundles.bundle_checks(b, l).collect())
    broken = l.where(~((F.col("bundle_id") == 2) & (F.col("layer_no") == 2)))
    flags = {r["bundle_id"]: r["complete"] for r in bundles.bundle_checks(b, broken).collect()}
    assert flags[2] is False and flags[1] is True
    with pytest.raises(ValueError):
        bundles.load_networks(b, broken)


def test_band(spark):
    df = spark.createDataFrame([("A", 1, 3000000.0, 1165295, 2000000), ("B", 1, 500000.0, 1165295, 900000)],
                               "movieCd string, bundle_id long, forecast double, week1_total long, "
                               "target_audience long")
    nets = bundles.SavedNetworks([], [], {1: 40.0})
    got = {r["movieCd"]: r for r in scoring.forecast_band(df, nets).collect()}
    assert (got["A"]["lower"], got["A"]["upper"], got["A"]["band_inverted"], got["A"]["covered"]) == (
        1800000.0, 4200000.0, False, True)
    assert (got["B"]["lower"], got["B"]["upper"], got["B"]["band_inverted"], got["B"]["covered"]) == (
        1165295.0, 700000.0, True, False)
