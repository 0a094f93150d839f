"""Cleaning of the raw daily chart: numbers, required fields, dates and launch alignment.

Every function here is a narrow projection or filter over the raw table, so Spark fuses
the whole chain into one whole-stage-codegen span next to the scan; nothing shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchcast.functions.parsing import number, valid_day
from launchcast.spec import MEASURES, WINDOW_DAYS

REASONS = ["missing_field", "bad_date", "pre_launch", "in_window", "after_window"]


def _complete() -> Column:
    """Row has a film code, a launch-date text and a numeric daily audience."""
    return (
        F.col("movieCd").isNotNull() & (F.col("movieCd") != "")
        & F.col("openDt").isNotNull() & (F.col("openDt") != "")
        & number("audiCnt").isNotNull()
    )


def coerce_numeric(chart: DataFrame) -> DataFrame:
    """The six text measures of every raw row as DOUBLE by the number rule."""
    return chart.select("line_no", *[number(m).alias(m) for m in MEASURES])


def null_profile(chart: DataFrame) -> DataFrame:
    """Per measure, how many raw rows hold no number; measures without nulls are absent."""
    counts = chart.agg(*[F.count_if(number(m).isNull()).alias(m) for m in MEASURES])
    stacked = counts.unpivot([], MEASURES, "column", "nulls")
    return stacked.where(F.col("nulls") > 0)


def drop_incomplete_rows(chart: DataFrame) -> DataFrame:
    """Raw rows with a film code, a launch date and a numeric audience."""
    return chart.where(_complete()).select(
        "line_no", "movieCd", "date", "openDt", number("audiCnt").alias("audiCnt")
    )


def parse_dates(chart: DataFrame) -> DataFrame:
    """Complete rows whose chart day and launch date are both valid days."""
    dated = chart.where(_complete()).select(
        "line_no", "movieCd",
        parsed_once(valid_day("date").alias("obs_date"), valid_day("openDt").alias("launch_date")),
    )
    return dated.where(F.col("obs_date").isNotNull() & F.col("launch_date").isNotNull())


def parsed_once(*columns: Column) -> Column:
    """The given parsed columns as generated columns of a one-row ``inline``.

    Catalyst pushes a filter on a projected expression below the projection by
    inlining it, so a filter on parsed dates would parse them again. Filters on
    generated columns stay above the generator, so each value is parsed once per row.
    """
    return F.inline(F.array(F.struct(*columns)))


def _typed(chart: DataFrame, extra: tuple[str | Column, ...], measures: Iterable[str]) -> DataFrame:
    """Complete rows with parsed dates, day offset and the numeric ``measures``."""
    return chart.where(_complete()).select(
        "line_no", "movieCd", "movieNm", *extra,
        parsed_once(
            valid_day("date").alias("obs_date"),
            valid_day("openDt").alias("launch_date"),
            *[number(m).alias(m) for m in measures],
        ),
    ).withColumn(
        "day_offset", (F.datediff("obs_date", "launch_date") + 1).cast("int")
    )


ALIGNED_COLUMNS = [
    "line_no", "movieCd", "movieNm", "obs_date", "launch_date", "day_offset", *MEASURES,
]


def aligned_rows(chart: DataFrame, extra: tuple[str | Column, ...] = (),
                 measures: Iterable[str] = MEASURES) -> DataFrame:
    """Aligned rows with parsed dates and ``measures``, plus ``extra`` raw columns.

    Name only the measures in use: Spark does not prune columns that are parsed together.
    """
    return _typed(chart, extra, measures).where(
        F.col("obs_date").isNotNull() & F.col("launch_date").isNotNull()
        & (F.col("day_offset") >= 1)
    )


def align_to_launch(chart: DataFrame) -> DataFrame:
    """Clean rows numbered by day since their own launch date (launch day is 1)."""
    return aligned_rows(chart).select(*ALIGNED_COLUMNS)


def first_n_days(chart: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    """Aligned rows inside the opening window of ``n_days`` days."""
    return align_to_launch(chart).where(F.col("day_offset") <= n_days)


def funnel_reasons(chart: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    """One ``reason`` per raw row, each value parsed once."""
    parsed = chart.select(parsed_once(
        _complete().alias("_complete"),
        valid_day("date").alias("_obs"),
        valid_day("openDt").alias("_launch"),
    ))
    return parsed.select(
        funnel_reason(n_days, F.col("_complete"), F.col("_obs"), F.col("_launch")).alias("reason")
    )


def funnel_reason(n_days: int = WINDOW_DAYS, complete: Column | None = None,
                  obs: Column | None = None, launch: Column | None = None) -> Column:
    """The first cleaning rule a raw row fails, or where it lands if kept."""
    complete = _complete() if complete is None else complete
    obs = valid_day("date") if obs is None else obs
    launch = valid_day("openDt") if launch is None else launch
    offset = F.datediff(obs, launch) + 1
    return (
        F.when(~complete, "missing_field")
        .when(obs.isNull() | launch.isNull(), "bad_date")
        .when(offset < 1, "pre_launch")
        .when(offset <= n_days, "in_window")
        .otherwise("after_window")
    )


def cleaning_funnel(chart: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    """Rows per cleaning outcome; all five reasons present, zero counts included."""
    reason = funnel_reasons(chart, n_days)
    counts = reason.agg(*[F.count_if(F.col("reason") == r).alias(r) for r in REASONS])
    return counts.unpivot([], REASONS, "reason", "rows").select(
        "reason", F.col("rows").cast("long").alias("rows")
    )
