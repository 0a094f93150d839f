"""Reference SQL (DuckDB dialect) for forecast-request features and quarantine."""

_DAYTXT = "replace(trim(open_date), '-', '')"
_PARSED = (f"CASE WHEN regexp_full_match({_DAYTXT}, '[0-9]{{8}}') "
           f"THEN CAST(try_strptime({_DAYTXT}, '%Y%m%d') AS DATE) END")
_DATE_OK = f"(open_date IS NULL OR open_date = '' OR {_PARSED} IS NOT NULL)"
_DAYS_OK = " AND ".join(f"day{d} IS NOT NULL" for d in range(1, 8))
_SUM = " + ".join(f"day{d}" for d in range(1, 8))
_LAUNCH = f"CASE WHEN open_date IS NULL OR open_date = '' THEN DATE '2026-01-01' ELSE {_PARSED} END"


def _half_even(expr: str, digits: int) -> str:
    scale = 10 ** digits
    return f"(CAST(round_even(({expr}) * {scale}.0, 0) AS DOUBLE) / {scale}.0 + 0.0)"


def _default(c: str, v: float) -> str:
    return f"coalesce({c}, {v})"


_WEEKEND = " + ".join(
    f"CASE WHEN dayofweek(launch + INTERVAL {d - 1} DAY) IN (0, 6) THEN day{d} ELSE 0 END"
    for d in range(1, 8)
)

_FIRST = """
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
                          FROM forecast_requests) WHERE rn = 1)
"""

_GUARDED = [
    *[(f"day{d}", f"CAST(day{d} AS BIGINT)") for d in range(1, 8)],
    ("open_year", "CAST(year(launch) AS INTEGER)"),
    ("open_month", "CAST(month(launch) AS INTEGER)"),
    ("week1_total", f"CAST({_SUM} AS BIGINT)"),
    ("avg_screen_count", _default("avg_screen", 600.0)),
    ("avg_show_count", _default("avg_show", 2500.0)),
    ("avg_rank", _default("avg_rank", 3.0)),
    ("rank_trend", _default("rank_trend", 0.0)),
    ("day_over_day_ratio", f"CASE WHEN day1 > 0 THEN {_half_even('day7 / day1', 4)} ELSE 0.0 END"),
    ("weekend_ratio", f"CASE WHEN ({_SUM}) > 0 THEN {_half_even(f'({_WEEKEND}) / ({_SUM})', 4)} ELSE 0.0 END"),
]

REQUEST_INPUTS = f"""
WITH {_FIRST},
v AS (SELECT *, ({_DAYS_OK}) AND {_DATE_OK} AS valid, {_LAUNCH} AS launch FROM firsts)
SELECT request_id, valid,
       {', '.join(f"CASE WHEN valid THEN {e} END AS {n if not n.startswith('day') or n.endswith('ratio') else n + '_audience'}"
                  for n, e in _GUARDED)}
FROM v
"""

UNSCORABLE_REQUESTS = f"""
WITH r AS (
  SELECT request_id, received_at,
         CASE WHEN NOT ({_DAYS_OK}) THEN 'missing_day'
              WHEN NOT {_DATE_OK} THEN 'bad_open_date'
              WHEN bundle_id IS NULL OR bundle_id NOT IN (SELECT bundle_id FROM model_bundles) THEN 'no_bundle'
         END AS reason
  FROM forecast_requests)
SELECT * FROM r WHERE reason IS NOT NULL
"""
