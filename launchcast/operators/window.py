"""Opening-window reshaping: first copy per day, completeness, attributes, pivot and label.

All of it is grouped aggregation keyed by film, never a window partitioned by film:
partial (map-side) aggregation shrinks a film that charts every day in every area
before the shuffle, so a hot film cannot pile up in one task.

"First" always means the lowest ``line_no`` (append-log order); ``min_by(value,
line_no)`` picks whole-row values from that one row, so values are never mixed across
copies.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchcast.operators.cleaning import ALIGNED_COLUMNS, aligned_rows
from launchcast.spec import MEASURES, PIVOT_MEASURES, WINDOW_DAYS


def _in_window(chart: DataFrame, n_days: int, extra: tuple = (), measures: Iterable[str] = ()) -> DataFrame:
    return aligned_rows(chart, extra, measures).where(F.col("day_offset") <= n_days)


def first_per_day(chart: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    """One whole row per (film, day): the copy with the lowest line_no, plus a copy count."""
    rows = _in_window(chart, n_days, measures=MEASURES)
    keep = [c for c in ALIGNED_COLUMNS if c not in ("movieCd", "day_offset", "line_no")]
    agg = rows.groupBy("movieCd", "day_offset").agg(
        F.min("line_no").alias("line_no"),
        *[F.min_by(c, "line_no").alias(c) for c in keep],
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select(*ALIGNED_COLUMNS, "copies")


def _day_mask(n_days: int) -> Column:
    """Bit d-1 set for every window day d that has a row."""
    return F.bit_or(F.expr("shiftleft(1L, day_offset - 1)"))


def complete_windows(chart: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    """Films with rows on every window day; repeats do not fill a missing day."""
    full = (1 << n_days) - 1
    agg = _in_window(chart, n_days).groupBy("movieCd").agg(
        _day_mask(n_days).alias("mask"), F.count(F.lit(1)).alias("rows")
    )
    return agg.where(F.col("mask") == full).select("movieCd", "rows")


def window_gaps(chart: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    """Films seen in their window but not on every day, with the missing days."""
    full = (1 << n_days) - 1
    agg = _in_window(chart, n_days).groupBy("movieCd").agg(
        _day_mask(n_days).alias("mask"),
        F.min("day_offset").alias("first_day"),
        F.max("day_offset").alias("last_day"),
    )
    missing = F.expr(f"filter(sequence(1, {n_days}), d -> (shiftright(mask, d - 1) & 1) = 0)")
    return agg.where(F.col("mask") != full).select(
        "movieCd",
        (F.lit(n_days) - F.size(missing)).cast("int").alias("days_present"),
        missing.alias("missing_days"),
        F.col("first_day").cast("int").alias("first_day"),
        F.col("last_day").cast("int").alias("last_day"),
    )


def repeated_window_rows(chart: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    """Film-days of the window stored more than once, and whether the copies differ."""
    rows = _in_window(chart, n_days, ("areaCd",), ["audiCnt"])
    agg = rows.groupBy("movieCd", "day_offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("line_no").alias("kept_line_no"),
        F.count_distinct("audiCnt").alias("audience_values"),
        F.count_distinct("areaCd").alias("areas"),
    )
    return agg.where(F.col("copies") >= 2).select(
        "movieCd", "day_offset", "copies", "kept_line_no", "audience_values", "areas"
    )


def _with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumn("open_year", F.year("launch_date").cast("int")).withColumn(
        "open_month", F.month("launch_date").cast("int")
    )


def _launch_text() -> Column:
    """The launch day as ``YYYYMMDD``, which is how every valid day reads without its hyphens."""
    return F.date_format("launch_date", "yyyyMMdd").alias("openDt")


def entity_attributes(chart: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    """Name and launch date of each film from its first in-window row."""
    agg = _in_window(chart, n_days).groupBy("movieCd").agg(
        F.min_by("movieNm", "line_no").alias("movieNm"), F.min_by("launch_date", "line_no").alias("launch_date"))
    return _with_year_month(agg).select(
        "movieCd", "movieNm", _launch_text(), "launch_date", "open_year", "open_month"
    )


def lifetime_label(chart: DataFrame) -> DataFrame:
    """Highest cumulative audience per film over all aligned rows (repeats included)."""
    return aligned_rows(chart, measures=["audiAcc"]).groupBy("movieCd").agg(
        F.max("audiAcc").try_cast("long").alias("target_audience")
    )


def pivot_columns(n_days: int = WINDOW_DAYS) -> list[str]:
    cols = ["movieCd", "movieNm", "openDt"]
    for d in range(1, n_days + 1):
        cols += [f"day{d}_{suffix}" for _, suffix in PIVOT_MEASURES]
    return cols + ["open_year", "open_month"]


def wide_columns(n_days: int = WINDOW_DAYS) -> list[str]:
    return pivot_columns(n_days) + ["target_audience"]


def pivot_window(chart: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    """Each complete film's window as one wide row of integer measures per day."""
    return _opening_weeks(film_state(chart, n_days, labelled=False), n_days).select(*pivot_columns(n_days))


def wide_window_table(chart: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    """The pivoted window of each complete film with its lifetime label.

    Window and label come from one aggregation by film: the chart is read and shuffled once.
    """
    return wide_from_state(film_state(chart, n_days), n_days)


def attach_label(chart: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    """The 41-column wide window table: pivoted opening week plus lifetime label."""
    return wide_window_table(chart, n_days)


def _cell(d: int, suffix: str) -> str:
    return f"_{d}_{suffix}"


def film_state(chart: DataFrame, n_days: int = WINDOW_DAYS, labelled: bool = True) -> DataFrame:
    """Mergeable per-film summary of raw rows: first copy per window day, first row, label.

    Keeping each cell's line number makes two summaries mergeable by the same rule
    (lowest line number wins, label is the larger), so a film's features can be
    updated from new rows without rereading the old ones. Without ``labelled`` there is no
    label, and rows after the window are not aggregated.
    """
    sources = [source for source, _ in PIVOT_MEASURES]
    rows = aligned_rows(chart, measures=[*sources, "audiAcc"]) if labelled else _in_window(chart, n_days, measures=sources)
    in_window = F.when(F.col("day_offset") <= n_days, F.col("line_no"))
    aggs = [
        F.min(in_window).alias("first_line"),
        F.min_by("movieNm", in_window).alias("movieNm"),
        F.min_by("launch_date", in_window).alias("launch_date"),
    ]
    if labelled:
        aggs.append(F.max("audiAcc").alias("label"))
    for d in range(1, n_days + 1):
        on_day = F.when(F.col("day_offset") == d, F.col("line_no"))
        aggs.append(F.min(on_day).alias(f"_{d}_line"))
        for source, suffix in PIVOT_MEASURES:
            aggs.append(F.min_by(source, on_day).alias(_cell(d, suffix)))
    return rows.groupBy("movieCd").agg(*aggs)


def merge_film_states(states: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    """Combine several summaries of the same films into one row per film."""
    aggs = [
        F.min("first_line").alias("first_line"),
        F.min_by("movieNm", "first_line").alias("movieNm"),
        F.min_by("launch_date", "first_line").alias("launch_date"),
        F.max("label").alias("label"),
    ]
    for d in range(1, n_days + 1):
        line = f"_{d}_line"
        aggs.append(F.min(line).alias(line))
        for _, suffix in PIVOT_MEASURES:
            aggs.append(F.min_by(_cell(d, suffix), line).alias(_cell(d, suffix)))
    return states.groupBy("movieCd").agg(*aggs)


def complete_states(state: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    """The films of a summary with rows on every window day."""
    return state.dropna(subset=[f"_{d}_line" for d in range(1, n_days + 1)])


def _opening_weeks(state: DataFrame, n_days: int) -> DataFrame:
    """The films of a summary with rows on every window day, plus their wide columns."""
    cells = []
    for d in range(1, n_days + 1):
        for source, suffix in PIVOT_MEASURES:
            value = F.col(_cell(d, suffix)).try_cast("long")
            if source != "audiCnt":
                value = F.coalesce(value, F.lit(0).cast("long"))
            cells.append(value.alias(f"day{d}_{suffix}"))
    return _with_year_month(complete_states(state, n_days)).select("*", _launch_text(), *cells)


def wide_from_state(state: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    """The wide window table of the complete, labelled films of a summary."""
    labelled = state.withColumn("target_audience", F.col("label").try_cast("long")).dropna(subset=["target_audience"])
    return _opening_weeks(labelled, n_days).select(*wide_columns(n_days))


def wide_from_complete(state: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    """The wide window table of a summary's complete films; films without a label have none."""
    return _opening_weeks(state.withColumn("target_audience", F.col("label").try_cast("long")), n_days).select(*wide_columns(n_days))
