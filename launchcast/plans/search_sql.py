"""Reference SQL (DuckDB dialect) for the search-log, loss and holdout jobs."""

_PARAMS = ["learning_rate", "num_layers", "hidden_units", "dropout_rate", "batch_size"]
_INTS = {"num_layers", "hidden_units", "batch_size"}
_LOGGED = _PARAMS + ["val_mae", "val_mape", "val_r2", "time_seconds"]

# The copy logged last counts; on a tie, the one with the lowest loss (NaN, then null, come last).
_TRIALS = f"""
trials AS (
  SELECT DISTINCT ON (search_id, stage, trial) search_id, stage, trial, {', '.join(_LOGGED)}, logged_at
  FROM search_trials ORDER BY search_id, stage, trial, logged_at DESC NULLS LAST, val_mae ASC NULLS LAST),
good AS (SELECT * FROM trials WHERE val_mae IS NOT NULL AND NOT (CAST(val_mae AS VARCHAR) IN ('nan', '-nan')))
"""

_RANKED = f"""
{_TRIALS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY search_id, stage ORDER BY val_mae, trial) AS rank
           FROM good)
"""

BEST_THREE = f"""
WITH {_RANKED}
SELECT search_id, stage, CAST(rank AS INTEGER) AS rank, trial, {', '.join(_PARAMS)}, val_mae
FROM ranked WHERE rank <= 3
"""


def _txt(p: str) -> str:
    return f"CAST(CAST({p} AS BIGINT) AS VARCHAR)" if p in _INTS else f"CAST({p} AS VARCHAR)"


TOP_TEN_LABELS = f"""
WITH {_RANKED}
SELECT search_id, stage, CAST(rank AS INTEGER) AS rank, trial,
       'Top ' || rank || chr(10) || '(LR:' || {_txt('learning_rate')} || ', L:' || {_txt('num_layers')}
       || ', U:' || {_txt('hidden_units')} || ', D:' || {_txt('dropout_rate')}
       || ', B:' || {_txt('batch_size')} || ')' AS label,
       val_mae / 10000.0 AS mae_10k
FROM ranked WHERE rank <= 10
"""

_POOLS = """
pools(parameter, position, value) AS (VALUES
  ('num_layers', 0, 2.0), ('num_layers', 1, 3.0), ('num_layers', 2, 4.0), ('num_layers', 3, 5.0),
  ('hidden_units', 0, 64.0), ('hidden_units', 1, 128.0), ('hidden_units', 2, 256.0),
  ('hidden_units', 3, 512.0),
  ('dropout_rate', 0, 0.0), ('dropout_rate', 1, 0.1), ('dropout_rate', 2, 0.2),
  ('dropout_rate', 3, 0.3), ('dropout_rate', 4, 0.5),
  ('batch_size', 0, 16.0), ('batch_size', 1, 32.0), ('batch_size', 2, 64.0), ('batch_size', 3, 128.0))
"""

_TOP_VALUES = f"""
{_RANKED},
top1 AS (SELECT * FROM ranked WHERE stage = 1 AND rank <= 3),
topv AS (UNPIVOT (SELECT search_id, {', '.join(f'CAST({p} AS DOUBLE) AS {p}' for p in _PARAMS)} FROM top1)
         ON {', '.join(_PARAMS)} INTO NAME parameter VALUE value),
{_POOLS},
lrs AS (SELECT DISTINCT search_id, lr AS learning_rate FROM topv,
        LATERAL (SELECT unnest([value * 0.5, value, value * 2.0]) AS lr)
        WHERE parameter = 'learning_rate' AND lr BETWEEN 0.00009 AND 0.011),
nbrs AS (SELECT DISTINCT t.search_id, t.parameter, p2.value
         FROM topv t JOIN pools p1 ON p1.parameter = t.parameter AND p1.value = t.value
         JOIN pools p2 ON p2.parameter = t.parameter AND abs(p2.position - p1.position) <= 1),
vals AS (SELECT search_id, 'learning_rate' AS parameter, learning_rate AS value FROM lrs
         UNION ALL SELECT search_id, parameter, value FROM nbrs),
axes AS (SELECT search_id, parameter, list_sort(list(value)) AS vals FROM vals GROUP BY 1, 2)
"""

SCALED_RATES = f"WITH {_TOP_VALUES} SELECT search_id, learning_rate FROM lrs"

POOL_NEIGHBOURS = f"WITH {_TOP_VALUES} SELECT search_id, parameter, value FROM nbrs"


def _axis(p: str) -> str:
    return f"(SELECT vals FROM axes a WHERE a.search_id = s.search_id AND a.parameter = '{p}')"


_GRID = f"""
{_TOP_VALUES},
searches AS (SELECT DISTINCT search_id FROM axes),
lists AS (SELECT s.search_id, {', '.join(f"coalesce({_axis(p)}, []) AS {p}" for p in _PARAMS)}
          FROM searches s)
"""


def _grid_select() -> str:
    idx = [f"i_{k}" for k in range(5)]
    frm = " ".join(
        f", LATERAL (SELECT unnest(generate_series(1, len({p}))) AS i_{k})"
        for k, p in enumerate(_PARAMS)
    )
    num = "0"
    for k, p in enumerate(_PARAMS):
        num = f"(({num}) * len({p}) + (i_{k} - 1))"
    cols = ", ".join(
        f"CAST({p}[i_{k}] AS {'INTEGER' if p in _INTS else 'DOUBLE'}) AS {p}"
        for k, p in enumerate(_PARAMS)
    )
    del idx
    return f"SELECT search_id, CAST({num} + 1 AS INTEGER) AS trial, {cols} FROM lists{frm}"


STAGE_TWO_GRID = f"WITH {_GRID} {_grid_select()}"


def _json_list(p: str) -> str:
    cast = "CAST(CAST(x AS BIGINT) AS VARCHAR)" if p in _INTS else "CAST(x AS VARCHAR)"
    return f"'[' || array_to_string(list_transform({p}, lambda x: {cast}), ', ') || ']'"


GRID_DESCRIPTION = f"WITH {_GRID} " + " UNION ALL ".join(
    [f"SELECT search_id, '{p}' AS parameter, {_json_list(p)} AS values, "
     f"CAST(len({p}) AS BIGINT) AS num_values FROM lists" for p in _PARAMS]
    + ["SELECT search_id, 'TOTAL_COMBINATIONS', NULL, CAST("
       + " * ".join(f"len({p})" for p in _PARAMS) + " AS BIGINT) FROM lists"]
)

SCALED_TRIALS = f"""
WITH {_TRIALS},
b AS (SELECT search_id, stage, {', '.join(f'min({c}) AS lo_{c}, max({c}) AS hi_{c}' for c in _PARAMS + ['val_mae'])}
      FROM good GROUP BY 1, 2)
SELECT g.search_id, g.stage, g.trial,
       {', '.join(f"CASE WHEN hi_{p} = lo_{p} THEN 0.5 ELSE (g.{p} - lo_{p}) / (hi_{p} - lo_{p}) END AS {n}"
                  for p, n in zip(_PARAMS, ['lr_scaled', 'layers_scaled', 'units_scaled',
                                            'dropout_scaled', 'batch_scaled']))},
       CASE WHEN hi_val_mae = lo_val_mae THEN 0.5
            ELSE 1 - (g.val_mae - lo_val_mae) / (hi_val_mae - lo_val_mae) END AS score
FROM good g JOIN b USING (search_id, stage)
"""

_STACKED = f"""
{_TRIALS},
stacked AS (UNPIVOT (SELECT search_id, stage, val_mae, time_seconds,
                            {', '.join(f'CAST({p} AS DOUBLE) AS {p}' for p in _PARAMS)} FROM good)
            ON {', '.join(_PARAMS)} INTO NAME parameter VALUE value)
"""

BOX_PLOT = f"""
WITH {_STACKED},
q AS (SELECT search_id, stage, parameter, value, count(*) AS n,
             quantile_cont(val_mae, 0.25) AS q1, quantile_cont(val_mae, 0.5) AS median,
             quantile_cont(val_mae, 0.75) AS q3
      FROM stacked GROUP BY 1, 2, 3, 4),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.search_id, f.stage, f.parameter, f.value, f.n, f.q1, f.median, f.q3,
       min(s.val_mae) FILTER (WHERE s.val_mae >= f.lo) AS whisker_low,
       max(s.val_mae) FILTER (WHERE s.val_mae <= f.hi) AS whisker_high,
       count(*) FILTER (WHERE s.val_mae < f.lo OR s.val_mae > f.hi) AS outliers
FROM f JOIN stacked s USING (search_id, stage, parameter, value)
GROUP BY f.search_id, f.stage, f.parameter, f.value, f.n, f.q1, f.median, f.q3
"""

_PAIRS = [(a, b) for i, a in enumerate(_PARAMS) for b in _PARAMS[i + 1:]]

PAIR_MEANS = f"WITH {_TRIALS} " + " UNION ALL ".join(
    f"SELECT search_id, stage, '{a}' AS param_a, CAST({a} AS DOUBLE) AS value_a, '{b}' AS param_b, "
    f"CAST({b} AS DOUBLE) AS value_b, count(*) AS trials, avg(val_mae) AS mean_mae "
    f"FROM good GROUP BY 1, 2, 3, 4, 5, 6"
    for a, b in _PAIRS
)

COST_BY_VALUE = f"""
WITH {_TRIALS},
stacked AS (UNPIVOT (SELECT stage, time_seconds,
                            {', '.join(f'CAST({p} AS DOUBLE) AS {p}' for p in _PARAMS)} FROM trials)
            ON {', '.join(_PARAMS)} INTO NAME parameter VALUE value)
SELECT stage, parameter, value, count(*) AS trials, sum(time_seconds) AS total_seconds,
       sum(time_seconds) / count(*) AS mean_seconds
FROM stacked GROUP BY 1, 2, 3
"""

SEARCH_HEALTH = f"""
WITH {_TRIALS},
raw AS (SELECT search_id, count(*) AS n_rows, min(logged_at) AS first_logged,
               max(logged_at) AS last_logged FROM search_trials GROUP BY 1),
best AS (SELECT search_id, val_mae, stage, trial FROM (
           SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY val_mae, stage, trial) AS r
           FROM good) WHERE r = 1),
per AS (SELECT search_id, count(*) FILTER (WHERE stage = 1) AS stage1_trials,
               count(*) FILTER (WHERE stage = 2) AS stage2_trials, count(*) AS n_trials,
               count(*) FILTER (WHERE val_mae IS NULL OR (CAST(val_mae AS VARCHAR) IN ('nan', '-nan'))) AS diverged,
               sum(time_seconds) AS total_seconds
        FROM trials GROUP BY 1)
SELECT p.search_id, p.stage1_trials, p.stage2_trials, r.n_rows - p.n_trials AS repeated_rows,
       p.diverged, b.val_mae AS best_val_mae, b.stage AS best_stage, b.trial AS best_trial,
       p.total_seconds, r.first_logged, r.last_logged
FROM per p JOIN raw r USING (search_id) LEFT JOIN best b USING (search_id)
"""

_EPOCHS = f"""
epochs AS (
  SELECT DISTINCT ON (search_id, epoch) search_id, epoch, train_loss, val_loss FROM loss_history
  ORDER BY search_id, epoch, logged_at DESC NULLS LAST, val_loss ASC NULLS LAST, train_loss ASC NULLS LAST)
"""

EPOCH_LOSSES = f"WITH {_EPOCHS} SELECT search_id, epoch, train_loss, val_loss FROM epochs"

STOPPING_POINTS = f"""
WITH {_EPOCHS},
w AS (SELECT *, CASE WHEN (CAST(val_loss AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE val_loss END AS v,
             row_number() OVER (PARTITION BY search_id ORDER BY epoch) AS idx FROM epochs),
p AS (SELECT *, min(v) OVER (PARTITION BY search_id ORDER BY epoch
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM w),
i AS (SELECT *, v IS NOT NULL AND (prior IS NULL OR v < prior) AS improved FROM p),
c AS (SELECT *, idx - coalesce(max(CASE WHEN improved THEN idx END) OVER (
                 PARTITION BY search_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
                 AS counter FROM i),
s AS (SELECT search_id, coalesce(min(idx) FILTER (WHERE counter >= 10), max(idx)) AS stop_idx,
             count(*) AS epochs_logged FROM c GROUP BY 1)
SELECT c.search_id,
       CAST(arg_max(c.epoch, c.idx) FILTER (WHERE c.improved) AS INTEGER) AS best_epoch,
       arg_max(c.val_loss, c.idx) FILTER (WHERE c.improved) AS best_val_loss,
       CAST(max(c.epoch) AS INTEGER) AS stop_epoch, CAST(s.epochs_logged AS INTEGER) AS epochs_logged
FROM c JOIN s USING (search_id) WHERE c.idx <= s.stop_idx GROUP BY c.search_id, s.epochs_logged
"""

# A missing prediction (null or NaN) on a row that a metric uses makes the metric null.
_METRIC_GUARD = """CASE WHEN count(*) FILTER (WHERE {used} (predicted IS NULL
  OR CAST(predicted AS VARCHAR) IN ('nan', '-nan'))) > 0 THEN NULL ELSE {v} END"""

_MAE = _METRIC_GUARD.format(used="", v="avg(abs(actual - predicted))")
_MAPE = _METRIC_GUARD.format(
    used="actual <> 0 AND",
    v="coalesce(avg(abs(actual - predicted) / abs(actual)) FILTER (WHERE actual <> 0) * 100, 0.0)")
_ERRORS = _METRIC_GUARD.format(used="", v="avg(pow(actual - predicted, 2))")
_R2 = f"CASE WHEN min(actual) < max(actual) THEN 1 - {_ERRORS} / var_pop(actual) ELSE 0.0 END"
_LOGMSE = _METRIC_GUARD.format(used="", v="avg(pow(ln(1 + predicted) - ln(1 + actual), 2))")

SPLIT_MAE = f"SELECT search_id, split, {_MAE} AS mae FROM holdout_predictions GROUP BY 1, 2"

SPLIT_MAPE = f"SELECT search_id, split, {_MAPE} AS mape FROM holdout_predictions GROUP BY 1, 2"

SPLIT_METRICS = f"""
SELECT search_id, split, count(*) AS n, {_MAE} AS mae, {_MAPE} AS mape, {_R2} AS r2, {_LOGMSE} AS log_mse
FROM holdout_predictions GROUP BY 1, 2
"""

LOG_SCALE = """
SELECT search_id, movieCd, split, actual, ln(1 + actual) AS actual_log,
       CASE WHEN predicted >= 0 AND NOT (CAST(predicted AS VARCHAR) IN ('nan', '-nan')) THEN ln(1 + predicted) END AS predicted_log,
       CASE WHEN predicted >= 0 AND NOT (CAST(predicted AS VARCHAR) IN ('nan', '-nan')) THEN greatest(0.0, exp(ln(1 + predicted)) - 1) END
         AS back
FROM holdout_predictions
"""

TEST_SCATTER = """
WITH t AS (SELECT search_id, movieCd, actual / 10000.0 AS actual_10k,
                  CASE WHEN NOT (CAST(predicted AS VARCHAR) IN ('nan', '-nan')) THEN predicted / 10000.0 END AS predicted_10k
           FROM holdout_predictions WHERE split = 'test'),
m AS (SELECT search_id,
             greatest(max(actual) / 10000.0,
                      coalesce(max(predicted) FILTER (WHERE NOT (CAST(predicted AS VARCHAR) IN ('nan', '-nan'))) / 10000.0,
                               max(actual) / 10000.0)) AS axis_max
      FROM holdout_predictions WHERE split = 'test' GROUP BY 1)
SELECT t.search_id, movieCd, actual_10k, predicted_10k, axis_max FROM t JOIN m USING (search_id)
"""
