"""Scoring with saved networks: standardise, forward pass, back to the audience scale.

Rows stay where they are: a ``mapInPandas`` batch function applies the broadcast
networks to each Arrow batch with NumPy, so the only data that moves is the (checked)
bundle set, never the scored table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchcast.operators.bundles import SavedNetworks
from launchcast.operators.evaluation import mae_expr, mape_expr, r2_expr
from launchcast.session import ship_package


def _score_batches(bc, keep: list[str], bundle_col: str | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from launchcast.operators.network import predict, to_audience

        nets = bc.value
        for pdf in batches:
            outs = []
            for bid, b in nets.items():
                rows = pdf if bundle_col is None else pdf[pdf[bundle_col] == bid]
                if rows.empty:
                    continue
                x = rows[b["features"]].to_numpy(dtype=float)
                h = (x - b["mean"]) / b["std"]
                with np.errstate(all="ignore"):
                    log_pred = predict(b["net"], h)
                forecast = np.where(np.isfinite(log_pred), to_audience(log_pred), 0.0)
                out = rows[keep].copy()
                out["bundle_id"] = bid
                out["log_pred"] = log_pred
                out["forecast"] = forecast
                outs.append(out)
            if outs:
                yield pd.concat(outs, ignore_index=True)
    return run


def score(df: DataFrame, nets: SavedNetworks, keep: list[str],
          bundle_col: str | None = None) -> DataFrame:
    """Forecasts of every row with every bundle, or with the bundle named in ``bundle_col``.

    Returns ``keep`` columns plus bundle_id, log_pred and forecast. Each part of ``nets`` is a
    pass over ``df``, so store ``df`` first where there are several.
    """
    spark = df.sparkSession
    ship_package(spark)
    cols = list(dict.fromkeys(keep + nets.features + ([bundle_col] if bundle_col else [])))
    fields = [f for f in df.select(*keep).schema.fields]
    schema = T.StructType(fields + [
        T.StructField("bundle_id", T.LongType()),
        T.StructField("log_pred", T.DoubleType()),
        T.StructField("forecast", T.DoubleType()),
    ])
    scored = [df.select(*cols).mapInPandas(_score_batches(part, keep, bundle_col), schema) for part in nets.parts]
    return reduce(DataFrame.union, scored) if scored else spark.createDataFrame([], schema)


def bundle_mape(nets: SavedNetworks, spark) -> DataFrame:
    return spark.createDataFrame(list(nets.mape.items()), "bundle_id long, test_mape double")


def band(forecast: F.Column, mape: F.Column, floor: F.Column) -> tuple[F.Column, F.Column]:
    """(lower, upper) of the heuristic band: forecast -+ MAPE %, lower floored at ``floor``."""
    margin = forecast * mape / 100.0
    return F.greatest(floor.cast("double"), forecast - margin), forecast + margin


def forecast_band(scored: DataFrame, nets: SavedNetworks) -> DataFrame:
    """Scored films with their error band and whether the label falls inside it."""
    spark = scored.sparkSession
    joined = scored.join(F.broadcast(bundle_mape(nets, spark)), "bundle_id")
    lower, upper = band(F.col("forecast"), F.col("test_mape"), F.col("week1_total"))
    banded = joined.withColumn("lower", lower).withColumn("upper", upper)
    inverted = F.col("lower") > F.col("upper")
    return banded.select(
        "movieCd", "bundle_id", "forecast", "lower", "upper", inverted.alias("band_inverted"),
        (~inverted & F.col("target_audience").between(F.col("lower"), F.col("upper"))).alias("covered"),
    )


def backtest(scored: DataFrame) -> DataFrame:
    """Accuracy of every bundle over the labelled films it scored."""
    y, p = F.col("target_audience").cast("double"), F.col("forecast")
    return scored.groupBy("bundle_id").agg(
        F.count(F.lit(1)).alias("n"), mae_expr(y, p).alias("mae"), mape_expr(y, p).alias("mape"),
        r2_expr(y, p).alias("r2"),
    )
