"""Reference SQL (DuckDB dialect) for the chart cleaning and feature jobs.

Each constant states what a job returns over the stored tables, registered as views
under their own names. Tests run them in DuckDB and compare with the Spark job.
"""

# The number rule and the valid-day rule, as SQL expression templates.
_NUM = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        "THEN TRY_CAST(trim({c}) AS DOUBLE) END")
_DAYTXT = "replace(trim({c}), '-', '')"
_DAY = ("CASE WHEN regexp_full_match(" + _DAYTXT + ", '[0-9]{{8}}') "
        "THEN CAST(try_strptime(" + _DAYTXT + ", '%Y%m%d') AS DATE) END")


def num(c: str) -> str:
    return _NUM.format(c=c)


def day(c: str) -> str:
    return _DAY.format(c=c)


_COMPLETE = (f"movieCd IS NOT NULL AND movieCd <> '' AND openDt IS NOT NULL AND openDt <> '' "
             f"AND {num('audiCnt')} IS NOT NULL")
_MEASURES = ["audiCnt", "audiAcc", "scrnCnt", "showCnt", "rank", "rankInten"]

TYPED_ROWS = f"""
typed AS (
  SELECT line_no, movieCd, movieNm, areaCd, {_DAYTXT.format(c='openDt')} AS open_text,
         {day('date')} AS obs_date, {day('openDt')} AS launch_date,
         {', '.join(f'{num(m)} AS {m}' for m in _MEASURES)}
  FROM chart_rows WHERE {_COMPLETE}
),
aligned AS (
  SELECT *, CAST(date_diff('day', launch_date, obs_date) + 1 AS INTEGER) AS day_offset
  FROM typed WHERE obs_date IS NOT NULL AND launch_date IS NOT NULL
    AND date_diff('day', launch_date, obs_date) + 1 >= 1
),
windowed AS (SELECT * FROM aligned WHERE day_offset <= 7)
"""

COERCED_MEASURES = f"""
SELECT line_no, {', '.join(f'{num(m)} AS {m}' for m in _MEASURES)} FROM chart_rows
"""

MEASURE_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{m}' AS column, count(*) FILTER (WHERE {num(m)} IS NULL) AS nulls "
    f"FROM chart_rows) WHERE nulls > 0"
    for m in _MEASURES
)

COMPLETE_ROWS = f"""
SELECT line_no, movieCd, date, openDt, {num('audiCnt')} AS audiCnt FROM chart_rows
WHERE {_COMPLETE}
"""

DATED_ROWS = f"""
WITH d AS (SELECT line_no, movieCd, {day('date')} AS obs_date, {day('openDt')} AS launch_date
           FROM chart_rows WHERE {_COMPLETE})
SELECT * FROM d WHERE obs_date IS NOT NULL AND launch_date IS NOT NULL
"""

_ALIGNED_COLS = ("line_no, movieCd, movieNm, obs_date, launch_date, day_offset, "
                 "audiCnt, audiAcc, scrnCnt, showCnt, rank, rankInten")

ALIGNED_ROWS = f"WITH {TYPED_ROWS} SELECT {_ALIGNED_COLS} FROM aligned"

WINDOW_ROWS = f"WITH {TYPED_ROWS} SELECT {_ALIGNED_COLS} FROM windowed"

FUNNEL_COUNTS = f"""
WITH r AS (
  SELECT CASE
    WHEN NOT coalesce({_COMPLETE}, false) THEN 'missing_field'
    WHEN {day('date')} IS NULL OR {day('openDt')} IS NULL THEN 'bad_date'
    WHEN date_diff('day', {day('openDt')}, {day('date')}) + 1 < 1 THEN 'pre_launch'
    WHEN date_diff('day', {day('openDt')}, {day('date')}) + 1 <= 7 THEN 'in_window'
    ELSE 'after_window' END AS reason
  FROM chart_rows),
reasons(reason) AS (VALUES ('missing_field'), ('bad_date'), ('pre_launch'), ('in_window'),
                          ('after_window'))
SELECT reasons.reason, CAST(count(r.reason) AS BIGINT) AS rows
FROM reasons LEFT JOIN r ON r.reason = reasons.reason GROUP BY reasons.reason
"""

FIRST_COPY_PER_DAY = f"""
WITH {TYPED_ROWS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY movieCd, day_offset ORDER BY line_no) AS rn,
                  count(*) OVER (PARTITION BY movieCd, day_offset) AS copies FROM windowed)
SELECT {_ALIGNED_COLS}, copies FROM ranked WHERE rn = 1
"""

FULL_WINDOWS = f"""
WITH {TYPED_ROWS}
SELECT movieCd, count(*) AS rows FROM windowed GROUP BY movieCd
HAVING count(DISTINCT day_offset) = 7
"""

MISSING_WINDOW_DAYS = f"""
WITH {TYPED_ROWS},
f AS (SELECT movieCd, list(DISTINCT day_offset) AS present, min(day_offset) AS first_day,
             max(day_offset) AS last_day FROM windowed GROUP BY movieCd)
SELECT movieCd, CAST(len(present) AS INTEGER) AS days_present,
       list_sort(list_filter(range(1, 8), lambda d: NOT list_contains(present, d))) AS missing_days,
       first_day, last_day
FROM f WHERE len(present) < 7
"""

REPEATED_WINDOW_DAYS = f"""
WITH {TYPED_ROWS}
SELECT movieCd, day_offset, count(*) AS copies, min(line_no) AS kept_line_no,
       count(DISTINCT audiCnt) AS audience_values, count(DISTINCT areaCd) AS areas
FROM windowed GROUP BY movieCd, day_offset HAVING count(*) >= 2
"""

FIRST_WINDOW_ATTRIBUTES = f"""
WITH {TYPED_ROWS},
first AS (SELECT *, row_number() OVER (PARTITION BY movieCd ORDER BY line_no) AS rn FROM windowed)
SELECT movieCd, movieNm, open_text AS openDt, launch_date,
       CAST(year(launch_date) AS INTEGER) AS open_year,
       CAST(month(launch_date) AS INTEGER) AS open_month
FROM first WHERE rn = 1
"""

LIFETIME_LABELS = f"""
WITH {TYPED_ROWS}
SELECT movieCd, CAST(trunc(max(audiAcc)) AS BIGINT) AS target_audience FROM aligned GROUP BY movieCd
"""


def _pivot_cells() -> str:
    cells = []
    for d in range(1, 8):
        for m, suffix in [("audiCnt", "audience"), ("scrnCnt", "scrnCnt"), ("showCnt", "showCnt"),
                          ("rank", "rank"), ("rankInten", "rankInten")]:
            v = f"CAST(trunc(max({m}) FILTER (WHERE day_offset = {d})) AS BIGINT)"
            if m != "audiCnt":
                v = f"coalesce({v}, 0)"
            cells.append(f"{v} AS day{d}_{suffix}")
    return ",\n       ".join(cells)


_PIVOT = f"""
{TYPED_ROWS},
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movieCd, day_offset
                                                       ORDER BY line_no) AS rn FROM windowed)
           WHERE rn = 1),
attrs AS (SELECT movieCd, movieNm, open_text AS openDt, launch_date FROM (
            SELECT *, row_number() OVER (PARTITION BY movieCd ORDER BY line_no) AS rn
            FROM windowed) WHERE rn = 1),
complete AS (SELECT movieCd FROM windowed GROUP BY movieCd HAVING count(DISTINCT day_offset) = 7),
pivoted AS (
  SELECT a.movieCd, a.movieNm, a.openDt,
       {_pivot_cells()},
       CAST(year(a.launch_date) AS INTEGER) AS open_year,
       CAST(month(a.launch_date) AS INTEGER) AS open_month,
       a.launch_date
  FROM firsts f JOIN attrs a USING (movieCd) JOIN complete USING (movieCd)
  GROUP BY a.movieCd, a.movieNm, a.openDt, a.launch_date),
labels AS (SELECT movieCd, CAST(trunc(max(audiAcc)) AS BIGINT) AS target_audience
           FROM aligned GROUP BY movieCd),
wide AS (SELECT p.*, l.target_audience FROM pivoted p JOIN labels l USING (movieCd)
         WHERE l.target_audience IS NOT NULL)
"""

_PIVOT_COLS = ", ".join(
    ["movieCd", "movieNm", "openDt"]
    + [f"day{d}_{s}" for d in range(1, 8)
       for s in ["audience", "scrnCnt", "showCnt", "rank", "rankInten"]]
    + ["open_year", "open_month"]
)

PIVOTED_WINDOWS = f"WITH {_PIVOT} SELECT {_PIVOT_COLS} FROM pivoted"

WIDE_WINDOW_TABLE = f"WITH {_PIVOT} SELECT {_PIVOT_COLS}, target_audience FROM wide"


def _half_even(expr: str, digits: int) -> str:
    scale = 10 ** digits
    return f"(CAST(round_even(({expr}) * {scale}.0, 0) AS DOUBLE) / {scale}.0 + 0.0)"


_SUM7 = " + ".join(f"day{d}_audience" for d in range(1, 8))


def _mean7(suffix: str) -> str:
    return _half_even("(" + " + ".join(f"day{d}_{suffix}" for d in range(1, 8)) + ") / 7.0", 2)


_WEEKEND = " + ".join(
    f"CASE WHEN dayofweek(launch_date + INTERVAL {d - 1} DAY) IN (0, 6) THEN day{d}_audience ELSE 0 END"
    for d in range(1, 8)
)

_FEATURES = f"""
features AS (
  SELECT movieCd, movieNm, openDt, day1_audience, day2_audience, day3_audience, day4_audience,
         day5_audience, day6_audience, day7_audience, open_year, open_month,
         CAST({_SUM7} AS BIGINT) AS week1_total,
         {_mean7('scrnCnt')} AS avg_screen_count,
         {_mean7('showCnt')} AS avg_show_count,
         {_mean7('rank')} AS avg_rank,
         {_mean7('rankInten')} AS rank_trend,
         CASE WHEN day1_audience > 0 THEN {_half_even('day7_audience / day1_audience', 4)}
              ELSE 0.0 END AS day_over_day_ratio,
         CASE WHEN ({_SUM7}) > 0 THEN {_half_even(f'({_WEEKEND}) / ({_SUM7})', 4)}
              ELSE 0.0 END AS weekend_ratio,
         target_audience
  FROM wide)
"""

FEATURE_TABLE = f"WITH {_PIVOT}, {_FEATURES} SELECT * FROM features"

WINDOW_TOTALS = f"WITH {_PIVOT}, {_FEATURES} SELECT movieCd, week1_total FROM features"

WINDOW_MEANS = (f"WITH {_PIVOT}, {_FEATURES} SELECT movieCd, avg_screen_count, avg_show_count, "
                f"avg_rank, rank_trend FROM features")

RETENTION_RATIOS = f"WITH {_PIVOT}, {_FEATURES} SELECT movieCd, day_over_day_ratio FROM features"

WEEKEND_SHARES = f"WITH {_PIVOT}, {_FEATURES} SELECT movieCd, weekend_ratio FROM features"

_SUMMARY_COLS = ["target_audience", "week1_total", "avg_screen_count", "avg_show_count",
                 "avg_rank", "rank_trend", "day_over_day_ratio", "weekend_ratio"]

FEATURE_SUMMARY = f"WITH {_PIVOT}, {_FEATURES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS n, avg({c}) AS mean, "
    f"CAST(quantile_cont({c}, 0.5) AS DOUBLE) AS median, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM features"
    for c in _SUMMARY_COLS
)
