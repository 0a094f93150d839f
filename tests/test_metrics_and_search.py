"""Hand-computed cases for metrics, early stopping and stage-2 refinement."""

import datetime as dt
import math

from launchcast.operators import trials

T0 = dt.datetime(2025, 1, 1)


def test_early_stopping_walk(spark):
    rows = [(1, e, 1.0, v, T0) for e, v in enumerate([5.0, 4.0, 4.0, 4.5, 3.0], start=1)]
    # epoch 3 logged twice; the later copy counts
    rows.append((1, 3, 1.0, 4.0, T0 + dt.timedelta(hours=1)))
    df = spark.createDataFrame(rows, "search_id long, epoch int, train_loss double, val_loss double, "
                                     "logged_at timestamp_ntz")
    r = trials.early_stopping(df, patience=2).first()
    assert (r["best_epoch"], r["stop_epoch"], r["epochs_logged"]) == (2, 4, 5)
    assert r["best_val_loss"] == 4.0


def early_stop_brute(losses, patience):
    best, best_e, wait = math.inf, None, 0
    for e, v in enumerate(losses, start=1):
        if not math.isnan(v) and v < best:
            best, best_e, wait = v, e, 0
        else:
            wait += 1
        if wait >= patience:
            return best_e, e
    return best_e, len(losses)


def test_early_stopping_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows, expect = [], {}
    for sid in range(1, 30):
        losses = [rnd.choice([rnd.random(), rnd.random(), float("nan"), float("inf")]) for _ in range(rnd.randint(1, 40))]
        rows += [(sid, e, 0.0, v, T0) for e, v in enumerate(losses, start=1)]
        expect[sid] = early_stop_brute(losses, 10)
    df = spark.createDataFrame(rows, "search_id long, epoch int, train_loss double, val_loss double, "
                                     "logged_at timestamp_ntz")
    got = {r["search_id"]: (r["best_epoch"], r["stop_epoch"]) for r in trials.early_stopping(df).collect()}
    assert got == expect


def _log(spark, tops):
    rows = []
    for i, (lr, nl, hu, dr, bs) in enumerate(tops, start=1):
        rows.append((1, 1, i, lr, nl, hu, dr, bs, 1000.0 * i, 10.0, 0.5, 3.0, T0))
    rows.append((1, 1, 99, 0.01, 2, 64, 0.0, 16, float("nan"), None, None, 1.0, T0))
    return spark.createDataFrame(rows, "search_id long, stage int, trial int, learning_rate double, "
                                       "num_layers int, hidden_units int, dropout_rate double, batch_size int, "
                                       "val_mae double, val_mape double, val_r2 double, time_seconds double, "
                                       "logged_at timestamp_ntz")


def test_refinement_of_top_three(spark):
    log = _log(spark, [(0.005, 5, 512, 0.0, 128), (0.005, 4, 256, 0.0, 128), (0.01, 5, 512, 0.1, 64)])
    lrs = sorted(r[1] for r in trials.expand_scaled(log).collect())
    assert lrs == [0.0025, 0.005, 0.01]
    grid = trials.stage2_grid(log)
    assert grid.count() == 243
    first = grid.where("trial = 1").first()
    assert (first["learning_rate"], first["num_layers"], first["batch_size"]) == (0.0025, 3, 32)
    summary = {r["parameter"]: (r["values"], r["num_values"]) for r in trials.grid_summary(log).collect()}
    assert summary["TOTAL_COMBINATIONS"] == (None, 243)
    assert summary["learning_rate"] == ("[0.0025, 0.005, 0.01]", 3)
    assert summary["hidden_units"] == ("[128, 256, 512]", 3)


def test_neighbours_and_range(spark):
    log = _log(spark, [(0.0001, 2, 64, 0.3, 16), (0.01, 2, 512, 0.3, 16), (0.01, 2, 512, 0.3, 16)])
    lrs = sorted(r[1] for r in trials.expand_scaled(log).collect())
    assert lrs == [0.0001, 0.0002, 0.005, 0.01]
    vals = {}
    for r in trials.expand_neighbors(log).collect():
        vals.setdefault(r["parameter"], set()).add(r["value"])
    assert vals["hidden_units"] == {64.0, 128.0, 256.0, 512.0}
    assert vals["dropout_rate"] == {0.2, 0.3, 0.5}


def test_box_plot_and_scaling(spark):
    rows = [(1, 1, i, 0.001, 2, 64, 0.0, 16, v, 1.0, 0.0, 1.0, T0) for i, v in enumerate([1.0, 2.0, 4.0, 100.0], 1)]
    log = spark.createDataFrame(rows, "search_id long, stage int, trial int, learning_rate double, "
                                      "num_layers int, hidden_units int, dropout_rate double, batch_size int, "
                                      "val_mae double, val_mape double, val_r2 double, time_seconds double, "
                                      "logged_at timestamp_ntz")
    box = trials.metric_distribution(log).where("parameter = 'num_layers'").first()
    assert (box["q1"], box["median"], box["q3"], box["outliers"]) == (1.75, 3.0, 28.0, 1)
    norm = trials.normalize_trials(log).collect()
    assert all(r["lr_scaled"] == 0.5 for r in norm)
    assert sorted(r["score"] for r in norm)[-1] == 1.0
