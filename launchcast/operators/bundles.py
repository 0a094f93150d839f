"""Saved forecasters: a bundle row (scaler, settings, test accuracy) plus its layer rows.

Completeness is checked with Spark expressions over the layer table. Networks pass through
the driver, to be broadcast for scoring, in parts of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchcast.operators.network import Layer, Network

# Stored values (weights, biases, statistics) that are broadcast to scoring tasks at once.
PART_VALUES = 32_000_000


def distinct_layers(layers: DataFrame) -> DataFrame:
    """Layer rows without stored copies (copies are identical by key)."""
    return layers.dropDuplicates(["bundle_id", "layer_no"])


def bundle_checks(bundles: DataFrame, layers: DataFrame, n_inputs: int = 16) -> DataFrame:
    """Per bundle: layer count, parameter count and whether it can score."""
    ls = distinct_layers(layers)
    by_bundle = Window.partitionBy("bundle_id").orderBy("layer_no")
    out = F.col("out_dim")
    hidden = F.col("kind") == "hidden"
    bn_ok = F.coalesce(
        (F.size("bn_running_mean") == out) & (F.size("bn_running_var") == out)
        & (F.size("bn_gamma") == out) & (F.size("bn_beta") == out), F.lit(False))
    checked = ls.withColumn("_prev_out", F.lag("out_dim").over(by_bundle)).withColumn(
        "_ok",
        (F.size("weight") == F.col("in_dim") * out) & (F.size("bias") == out)
        & F.when(F.col("layer_no") == 1, F.col("in_dim") == n_inputs)
           .otherwise(F.col("in_dim") == F.col("_prev_out"))
        & F.when(hidden, bn_ok).otherwise(F.lit(True)),
    )
    per = checked.groupBy("bundle_id").agg(
        F.count(F.lit(1)).cast("int").alias("layers"),
        F.min("layer_no").alias("_first"), F.max("layer_no").alias("_last"),
        F.bool_and(F.coalesce(F.col("_ok"), F.lit(False))).alias("_layers_ok"),
        F.max_by("kind", "layer_no").alias("_last_kind"),
        F.max_by("out_dim", "layer_no").alias("_last_out"),
        F.count_if((F.col("kind") != "hidden") & (F.col("kind") != "output")).alias("_bad_kind"),
        F.count_if(F.col("kind") == "output").alias("_outputs"),
        F.sum(F.size("weight") + F.size("bias") + F.when(hidden, 2 * out).otherwise(0))
        .cast("long").alias("parameters"),
    )
    joined = bundles.select("bundle_id", "mean", "std").join(per, "bundle_id", "left")
    complete = (
        (F.size("mean") == n_inputs) & (F.size("std") == n_inputs)
        & (F.col("_first") == 1) & (F.col("_last") == F.col("layers")) & F.col("_layers_ok")
        & (F.col("_last_kind") == "output") & (F.col("_last_out") == 1)
        & (F.col("_bad_kind") == 0) & (F.col("_outputs") == 1)
    )
    return joined.select(
        "bundle_id",
        F.coalesce(F.col("layers"), F.lit(0)).cast("int").alias("layers"),
        F.coalesce(F.col("parameters"), F.lit(0)).cast("long").alias("parameters"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
    )


def require_complete(checks: DataFrame) -> None:
    bad = [r["bundle_id"] for r in checks.where(~F.col("complete")).select("bundle_id").collect()]
    if bad:
        raise ValueError(f"incomplete model bundles: {sorted(bad)}")


@dataclass
class SavedNetworks:
    """Saved forecasters, broadcast in parts of bounded size.

    ``features`` are all inputs that any of them needs, ``mape`` has each one's test error.
    """

    parts: list[Broadcast]
    features: list[str]
    mape: dict[int, float | None]


def _parts(sizes: list[tuple[int, int]], part_values: int) -> list[list[int]]:
    """Bundle ids in parts of at most ``part_values`` stored values; a larger bundle is alone."""
    parts, filled = [], 0
    for bundle_id, size in sizes:
        if not parts or filled + size > part_values:
            parts.append([])
            filled = 0
        parts[-1].append(bundle_id)
        filled += size
    return parts


def load_networks(bundles: DataFrame, layers: DataFrame, part_values: int = PART_VALUES) -> SavedNetworks:
    """The complete bundles as NumPy networks, ready to score; incomplete is an error."""
    require_complete(bundle_checks(bundles, layers))
    layers, context = distinct_layers(layers), bundles.sparkSession.sparkContext
    size = F.sum(F.size("weight") + F.size("bias") + 4 * F.coalesce(F.size("bn_gamma"), F.lit(0)))
    sizes = layers.groupBy("bundle_id").agg(size.alias("size")).orderBy("bundle_id").collect()
    saved = SavedNetworks([], [], {})
    for ids in _parts([(r["bundle_id"], r["size"]) for r in sizes], part_values):
        chosen = F.col("bundle_id").isin(ids)
        nets = _networks(bundles.where(chosen), layers.where(chosen))
        saved.parts.append(context.broadcast(nets))
        saved.features = sorted({*saved.features, *(f for net in nets.values() for f in net["features"])})
        saved.mape |= {bundle_id: net["mape"] for bundle_id, net in nets.items()}
    return saved


def _networks(bundles: DataFrame, layers: DataFrame) -> dict[int, dict]:
    meta = {r["bundle_id"]: r for r in bundles.select(
        "bundle_id", "feature_names", "mean", "std", F.col("test_performance.mape").alias("mape")
    ).collect()}
    out: dict[int, dict] = {}
    rows = layers.orderBy("bundle_id", "layer_no").collect()
    for r in rows:
        out.setdefault(r["bundle_id"], []).append(r)
    nets = {}
    for bid, lrows in out.items():
        layers_np = []
        for r in lrows:
            w = np.asarray(r["weight"], dtype=float).reshape(r["out_dim"], r["in_dim"])
            b = np.asarray(r["bias"], dtype=float)
            if r["kind"] == "hidden":
                layers_np.append(Layer(w, b, np.asarray(r["bn_gamma"], float),
                                       np.asarray(r["bn_beta"], float),
                                       np.asarray(r["bn_running_mean"], float),
                                       np.asarray(r["bn_running_var"], float)))
            else:
                layers_np.append(Layer(w, b))
        m = meta[bid]
        nets[bid] = {
            "features": list(m["feature_names"]),
            "mean": np.asarray(m["mean"], float),
            "std": np.asarray(m["std"], float),
            "net": Network(layers_np),
            "mape": m["mape"],
        }
    return nets
