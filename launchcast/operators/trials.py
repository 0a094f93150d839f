"""Hyperparameter search logs: ranking, stage-2 refinement, and the report tables.

A trial is (search_id, stage, trial). Logs may repeat a trial; the copy with the latest
``logged_at`` counts. Diverged trials (NaN or null ``val_mae``) stay in the log but
are never ranked. Every step is a grouped aggregate or a top-k window, which Spark
pre-limits per partition before the shuffle, so a very large search cannot pile up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchcast.functions.formatting import decimal_text, number_text
from launchcast.spec import INTEGER_PARAMETERS, LR_RANGE, PARAMETERS, POOLS, TOP_K

TRIAL = ["search_id", "stage", "trial"]
LOGGED = ["learning_rate", "num_layers", "hidden_units", "dropout_rate", "batch_size",
          "val_mae", "val_mape", "val_r2", "time_seconds"]


def diverged(c: str = "val_mae") -> Column:
    return F.col(c).isNull() | F.isnan(c)


def latest_copy(columns: list[str], *losses: str) -> Column:
    """The log copy that counts, as a struct of ``columns`` and ``logged_at``.

    It is the copy logged last; if several share that time, the one with the lowest loss,
    where numbers come before NaN and NaN before null.
    """
    keys = [F.col("logged_at")]
    for loss in losses:
        value = F.col(loss)
        keys += [F.when(value.isNull(), 0).when(F.isnan(value), 1).otherwise(2), -value]
    order = F.struct(*[key.alias(f"key{i}") for i, key in enumerate(keys)])
    return F.max(F.struct(order.alias("order"), F.struct(*columns, "logged_at").alias("copy")))["copy"]


def distinct_trials(log: DataFrame) -> DataFrame:
    """One row per trial: the copy logged last."""
    latest = log.groupBy(*TRIAL).agg(latest_copy(LOGGED, "val_mae").alias("copy"))
    return latest.select(*TRIAL, "copy.*")


def ranked_trials(log: DataFrame) -> DataFrame:
    """Distinct, non-diverged trials."""
    return distinct_trials(log).where(~diverged())


def top_trials(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Best ``k`` trials of each search stage by val_mae; ties to the lower trial."""
    order = Window.partitionBy("search_id", "stage").orderBy("val_mae", "trial")
    ranked = ranked_trials(log).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "search_id", "stage", F.col("rank").cast("int").alias("rank"), "trial", *PARAMETERS,
        "val_mae",
    )


def leaderboard(log: DataFrame, k: int = 10) -> DataFrame:
    """Top-10 trials of each search stage with a readable label and MAE / 10,000."""
    top = top_trials(log, k)

    def txt(p: str) -> Column:
        return number_text(F.col(p), p in INTEGER_PARAMETERS)

    label = F.concat(
        F.lit("Top "), F.col("rank").cast("string"), F.lit("\n(LR:"), txt("learning_rate"),
        F.lit(", L:"), txt("num_layers"), F.lit(", U:"), txt("hidden_units"),
        F.lit(", D:"), txt("dropout_rate"), F.lit(", B:"), txt("batch_size"), F.lit(")"),
    )
    return top.select(
        "search_id", "stage", "rank", "trial", label.alias("label"),
        (F.col("val_mae") / 10000.0).alias("mae_10k"),
    )


def stage1_top_values(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """(search_id, parameter, value) of every parameter of the stage-1 top trials."""
    top = top_trials(log.where(F.col("stage") == 1), k)
    return _stack_parameters(top, ["search_id"])


def _stack_parameters(df: DataFrame, keep: list[str], value_col: str = "value") -> DataFrame:
    cast = df.select(*keep, *[F.col(p).cast("double").alias(p) for p in PARAMETERS])
    return cast.unpivot(keep, PARAMETERS, "parameter", value_col)


def expand_scaled(log: DataFrame, k: int = TOP_K, bounds: tuple[float, float] = LR_RANGE) -> DataFrame:
    """Stage-2 learning rates: half, same and double of each top rate, kept in range."""
    lrs = stage1_top_values(log, k).where(F.col("parameter") == "learning_rate")
    v = F.col("value")
    cands = lrs.select("search_id", F.explode(F.array(v * 0.5, v, v * 2.0)).alias("learning_rate"))
    return cands.where(F.col("learning_rate").between(bounds[0], bounds[1])).distinct()


def pool_table(spark) -> DataFrame:
    """(parameter, position, value) of every search pool; a fixed, tiny table."""
    rows = [(p, i, float(v)) for p, vals in POOLS.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "parameter string, position int, value double")


def expand_neighbors(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Stage-2 discrete values: each top value and its neighbours in the pool."""
    pools = F.broadcast(pool_table(log.sparkSession).where(F.col("parameter") != "learning_rate"))
    tops = stage1_top_values(log, k).where(F.col("parameter") != "learning_rate")
    placed = tops.join(pools, ["parameter", "value"]).select(
        "search_id", "parameter", F.explode(F.array(
            F.col("position") - 1, F.col("position"), F.col("position") + 1)).alias("position")
    )
    return placed.join(pools, ["parameter", "position"]).select(
        "search_id", "parameter", "value"
    ).distinct()


def refined_axes(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per search, the ascending stage-2 values of each parameter as arrays."""
    lr = expand_scaled(log, k).select(
        "search_id", F.lit("learning_rate").alias("parameter"), F.col("learning_rate").alias("value")
    )
    values = lr.unionByName(expand_neighbors(log, k))
    per_param = values.groupBy("search_id").pivot("parameter", PARAMETERS).agg(
        F.sort_array(F.collect_set("value"))
    )
    return per_param.select(
        "search_id", *[F.coalesce(F.col(p), F.array().cast("array<double>")).alias(p)
                       for p in PARAMETERS]
    )


def grid_from_axes(axes: DataFrame, key: list[str]) -> DataFrame:
    """The full product of the axis arrays of each row, numbered mixed-radix from 1.

    The product is generated per row with ``posexplode`` (no join); the first axis
    varies slowest.
    """
    df = axes
    for p in PARAMETERS:
        df = df.select("*", F.posexplode(F.col(p)).alias(f"_{p}_i", f"_{p}_v"))
    trial = F.lit(0).cast("long")
    for p in PARAMETERS:
        trial = trial * F.size(F.col(p)) + F.col(f"_{p}_i")
    cols = [
        F.col(f"_{p}_v").cast("int" if p in INTEGER_PARAMETERS else "double").alias(p)
        for p in PARAMETERS
    ]
    return df.select(*key, (trial + 1).cast("int").alias("trial"), *cols)


def stage2_grid(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each search's stage-2 grid: product of its refined values."""
    return grid_from_axes(refined_axes(log, k), ["search_id"])


def open_trials(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """The stage-2 trials that each search has planned but not logged, as the next ones to run.

    Diverged trials count as logged. Numbers go on from the search's last logged stage-2 trial, in
    the grid's order.
    """
    logged = log.where(F.col("stage") == 2)
    last = logged.groupBy("search_id").agg(F.max("trial").alias("_last"))
    planned = stage2_grid(log, k).join(logged.select("search_id", *PARAMETERS), ["search_id", *PARAMETERS], "left_anti")
    order = Window.partitionBy("search_id").orderBy("trial")
    number = F.coalesce("_last", F.lit(0)) + F.row_number().over(order)
    return planned.join(last, "search_id", "left").select(
        "search_id", F.lit(2).alias("stage"), number.cast("int").alias("trial"), *PARAMETERS)


def grid_summary(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per search and parameter the sorted stage-2 values as JSON text and their count."""
    axes = refined_axes(log, k)
    stacked = axes.select(
        "search_id",
        F.explode(F.array(*[
            F.struct(F.lit(p).alias("parameter"), F.col(p).alias("vals"),
                     F.lit(p in INTEGER_PARAMETERS).alias("integral"))
            for p in PARAMETERS
        ])).alias("a"),
    ).select("search_id", "a.*")
    text = F.when(
        F.col("integral"),
        F.transform("vals", lambda v: v.cast("long").cast("string")),
    ).otherwise(F.transform("vals", decimal_text))
    per_param = stacked.select(
        "search_id", "parameter",
        F.concat(F.lit("["), F.array_join(text, ", "), F.lit("]")).alias("values"),
        F.size("vals").cast("long").alias("num_values"),
    )
    total = axes.select(
        "search_id", F.lit("TOTAL_COMBINATIONS").alias("parameter"),
        F.lit(None).cast("string").alias("values"),
        reduce(lambda a, b: a * b, [F.size(p).cast("long") for p in PARAMETERS]).alias("num_values"),
    )
    return per_param.unionByName(total)


def normalize_trials(log: DataFrame) -> DataFrame:
    """Parameters min-max scaled within each search stage, with 1 - scaled MAE as score."""
    trials = ranked_trials(log)
    cols = PARAMETERS + ["val_mae"]
    bounds = trials.groupBy("search_id", "stage").agg(
        *[F.min(c).alias(f"_min_{c}") for c in cols], *[F.max(c).alias(f"_max_{c}") for c in cols]
    )
    joined = trials.join(bounds, ["search_id", "stage"])

    def scaled(c: str) -> Column:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        return F.when(hi == lo, F.lit(0.5)).otherwise((F.col(c) - lo) / (hi - lo))

    names = {"learning_rate": "lr_scaled", "num_layers": "layers_scaled",
             "hidden_units": "units_scaled", "dropout_rate": "dropout_scaled",
             "batch_size": "batch_scaled"}
    return joined.select(
        "search_id", "stage", "trial",
        *[scaled(p).cast("double").alias(names[p]) for p in PARAMETERS],
        F.when(F.col("_max_val_mae") == F.col("_min_val_mae"), F.lit(0.5))
        .otherwise(1.0 - scaled("val_mae")).alias("score"),
    )


def metric_distribution(log: DataFrame) -> DataFrame:
    """Box-plot table of val_mae for each value of each parameter, per search stage."""
    keys = ["search_id", "stage", "parameter", "value"]
    rows = _stack_parameters(ranked_trials(log), ["search_id", "stage", "val_mae"])
    q = F.percentile("val_mae", [0.25, 0.5, 0.75])
    stats = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        *keys, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )
    fences = stats.withColumn("_iqr", F.col("q3") - F.col("q1")).withColumn(
        "_lo", F.col("q1") - 1.5 * F.col("_iqr")).withColumn("_hi", F.col("q3") + 1.5 * F.col("_iqr"))
    joined = rows.join(fences.select(*keys, "_lo", "_hi"), keys)
    v = F.col("val_mae")
    whiskers = joined.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"),
    )
    return stats.join(whiskers, keys).select(
        *keys, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def approx_metric_distribution(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Box-plot quartiles from a quantile sketch, for very large trial logs."""
    keys = ["search_id", "stage", "parameter", "value"]
    rows = _stack_parameters(ranked_trials(log), ["search_id", "stage", "val_mae"])
    q = F.percentile_approx("val_mae", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        *keys, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )


def pairwise_means(log: DataFrame) -> DataFrame:
    """Mean val_mae of every tried pair of values of every parameter pair."""
    trials = ranked_trials(log)
    pairs = [(a, b) for i, a in enumerate(PARAMETERS) for b in PARAMETERS[i + 1:]]
    cells = F.explode(F.array(*[
        F.struct(F.lit(a).alias("param_a"), F.col(a).cast("double").alias("value_a"),
                 F.lit(b).alias("param_b"), F.col(b).cast("double").alias("value_b"))
        for a, b in pairs
    ])).alias("c")
    keys = ["search_id", "stage", "param_a", "value_a", "param_b", "value_b"]
    return trials.select("search_id", "stage", "val_mae", cells).select(
        "search_id", "stage", "val_mae", "c.*"
    ).groupBy(*keys).agg(F.count(F.lit(1)).alias("trials"), F.avg("val_mae").alias("mean_mae"))


def trial_cost_by_parameter(log: DataFrame) -> DataFrame:
    """Trials and training seconds per value of each parameter and stage, all searches."""
    rows = _stack_parameters(distinct_trials(log), ["stage", "time_seconds"])
    agg = rows.groupBy("stage", "parameter", "value").agg(
        F.count(F.lit(1)).alias("trials"), F.sum("time_seconds").alias("total_seconds")
    )
    return agg.withColumn("mean_seconds", F.col("total_seconds") / F.col("trials"))


def search_overview(log: DataFrame) -> DataFrame:
    """One health row per search: trials, repeats, divergence, best result, run time."""
    raw = log.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("logged_at").alias("first_logged"), F.max("logged_at").alias("last_logged"),
    )
    trials = distinct_trials(log)
    best_order = F.when(~diverged(), F.struct("val_mae", "stage", "trial"))
    per = trials.groupBy("search_id").agg(
        F.count_if(F.col("stage") == 1).alias("stage1_trials"),
        F.count_if(F.col("stage") == 2).alias("stage2_trials"),
        F.count(F.lit(1)).alias("_trials"),
        F.count_if(diverged()).alias("diverged"),
        F.min(best_order).alias("_best"),
        F.sum("time_seconds").alias("total_seconds"),
    )
    return per.join(raw, "search_id").select(
        "search_id", "stage1_trials", "stage2_trials",
        (F.col("_rows") - F.col("_trials")).alias("repeated_rows"), "diverged",
        F.col("_best.val_mae").alias("best_val_mae"), F.col("_best.stage").alias("best_stage"),
        F.col("_best.trial").alias("best_trial"), "total_seconds", "first_logged", "last_logged",
    )


def epoch_losses(history: DataFrame) -> DataFrame:
    """One loss row per (search_id, epoch): the copy logged last."""
    losses = ["train_loss", "val_loss"]
    latest = history.groupBy("search_id", "epoch").agg(
        latest_copy(losses, "val_loss", "train_loss").alias("copy"))
    return latest.select("search_id", "epoch", *[f"copy.{c}" for c in losses])


def learning_curve(history: DataFrame) -> DataFrame:
    return epoch_losses(history).select("search_id", "epoch", "train_loss", "val_loss")


def early_stopping(history: DataFrame, patience: int = 10) -> DataFrame:
    """Best epoch and the epoch where patience-based early stopping ends each fit.

    An epoch improves when its loss is strictly below every earlier loss (NaN and infinity
    never improve). Training stops at the first epoch with ``patience`` epochs in a row
    without improvement, else at the last epoch logged. The window per search holds
    one row per epoch after de-duplication, so its size is bounded by the epoch count.
    """
    losses = epoch_losses(history)
    v = F.when(F.col("val_loss") < float("inf"), F.col("val_loss"))  # NaN counts as larger
    by_epoch = Window.partitionBy("search_id").orderBy("epoch")
    before = by_epoch.rowsBetween(Window.unboundedPreceding, -1)
    so_far = by_epoch.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("search_id")
    walked = losses.withColumn("_v", v).withColumn("_idx", F.row_number().over(by_epoch)).withColumn(
        "_prior", F.min("_v").over(before)
    ).withColumn(
        "_improved", F.col("_v").isNotNull() & (F.col("_prior").isNull() | (F.col("_v") < F.col("_prior")))
    ).withColumn(
        "_last_imp", F.max(F.when(F.col("_improved"), F.col("_idx"))).over(so_far)
    ).withColumn(
        "_counter", F.col("_idx") - F.coalesce(F.col("_last_imp"), F.lit(0))
    ).withColumn(
        "_stop_idx", F.coalesce(F.min(F.when(F.col("_counter") >= patience, F.col("_idx"))).over(whole),
                                F.max("_idx").over(whole))
    )
    upto = walked.where(F.col("_idx") <= F.col("_stop_idx"))
    best = F.when(F.col("_improved"), F.col("_idx"))
    return upto.groupBy("search_id").agg(
        F.max_by("epoch", best).cast("int").alias("best_epoch"),
        F.max_by("val_loss", best).alias("best_val_loss"),
        F.max("epoch").cast("int").alias("stop_epoch"),
    ).join(
        losses.groupBy("search_id").agg(F.count(F.lit(1)).cast("int").alias("epochs_logged")),
        "search_id",
    ).select("search_id", "best_epoch", "best_val_loss", "stop_epoch", "epochs_logged")


def search_cost_forecast(log: DataFrame) -> DataFrame:
    """Seconds that each search's stage-2 grid will take, from its stage-1 trials.

    A planned trial takes the mean time of the logged trials, times one factor per
    hyperparameter: how much slower or faster trials with that value were (1 if the value
    was never logged).
    """
    logged = distinct_trials(log).where("stage = 1")
    base = logged.groupBy("search_id").agg(F.avg("time_seconds").alias("base"))
    factors = _stack_parameters(logged, ["search_id", "time_seconds"]).groupBy(
        "search_id", "parameter", "value").agg(F.avg("time_seconds").alias("seconds")).join(base, "search_id").select(
        "search_id", "parameter", "value", F.try_divide("seconds", "base").alias("factor"))
    planned = _stack_parameters(stage2_grid(log), ["search_id", "trial"]).join(
        factors, ["search_id", "parameter", "value"], "left")
    per_trial = planned.groupBy("search_id", "trial").agg(F.product(F.coalesce("factor", F.lit(1.0))).alias("factor"))
    seconds = F.col("factor") * F.col("base")
    return per_trial.join(base, "search_id").groupBy("search_id").agg(
        F.count(F.lit(1)).alias("planned_trials"), F.sum(seconds).alias("predicted_seconds"),
        F.max(seconds).alias("longest_seconds"))
