"""Incremental ingest of the daily chart: what should be stored, what is, what to fetch.

A chart is one (area, day). The stored table is append-only and may hold repeats; a
chart counts as stored as soon as one row carries its area and trimmed day text. All
set logic is anti/semi joins on that pair, so a rerun over the same inputs is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchcast.functions.parsing import valid_day
from launchcast.sources.payloads import chart_list, parse_payloads
from launchcast.spec import COLLECT_END, COLLECT_START, FETCH_BUDGET, ITEM_FIELDS

PAIR = ["areaCd", "target_dt"]


def areas_of(*tables: DataFrame) -> DataFrame:
    """Distinct chart areas over the given tables."""
    out = None
    for t in tables:
        a = t.select("areaCd")
        out = a if out is None else out.unionByName(a)
    return out.distinct()


def date_spine(areas: DataFrame, start: str = COLLECT_START, end: str = COLLECT_END,
               as_of: str = "2026-01-01") -> DataFrame:
    """Every (area, day) of the inclusive range, capped at the day before ``as_of``.

    Days are generated per area row with ``sequence``, so no join is involved; a start
    after the cap gives no rows.
    """
    first = F.to_date(F.lit(start))
    cap = F.least(F.to_date(F.lit(end)), F.date_sub(F.to_date(F.lit(as_of)), 1))
    days = F.when(first <= cap, F.sequence(first, cap)).otherwise(F.array().cast("array<date>"))
    return areas.select("areaCd", F.explode(days).alias("d")).select(
        "areaCd", F.date_format("d", "yyyyMMdd").alias("target_dt")
    )


def stored_pairs(chart: DataFrame) -> DataFrame:
    """(area, trimmed day) of every stored row, with non-empty day text."""
    return chart.select("areaCd", F.trim("date").alias("target_dt")).where(
        F.col("target_dt") != ""
    )


def loaded_dates(chart: DataFrame) -> DataFrame:
    """Charts already stored, with their row counts (repeats included)."""
    return stored_pairs(chart).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("rows"))


def backfill_plan(spine: DataFrame, chart: DataFrame, budget: int = FETCH_BUDGET) -> DataFrame:
    """Spine charts not yet stored, oldest first, at most ``budget`` of them, numbered."""
    todo = spine.join(stored_pairs(chart).distinct(), PAIR, "left_anti")
    head = todo.orderBy("target_dt", "areaCd").limit(budget)
    order = Window.orderBy("target_dt", "areaCd")
    return head.select(F.row_number().over(order).cast("int").alias("plan_no"), *PAIR)


def new_chart_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose chart has no row in ``stored``; all batch copies kept."""
    keyed = batch.withColumn("_day", F.trim("date"))
    known = stored.select("areaCd", F.trim("date").alias("_day")).distinct()
    return keyed.join(known, ["areaCd", "_day"], "left_anti").select(*batch.columns)


def accepted_payload_rows(payloads: DataFrame, stored: DataFrame) -> DataFrame:
    """Items of the responses an ingest run lands.

    A response is accepted when its chart is not stored and its list has an item; of
    several accepted responses for one chart only the lowest ``fetch_id`` counts.
    """
    keyed = payloads.select(
        "fetch_id", "areaCd", "targetDt", "body", F.trim("targetDt").alias("target_dt")
    )
    fresh = keyed.join(stored_pairs(stored).distinct(), PAIR, "left_anti")
    listed = fresh.where(F.size(chart_list(F.col("body"))) > 0)
    winners = listed.groupBy(*PAIR).agg(F.min("fetch_id").alias("fetch_id"))
    chosen = listed.join(winners, [*PAIR, "fetch_id"], "left_semi")
    rows = parse_payloads(chosen.drop("target_dt"))
    return rows.select("areaCd", "date", "item_no", *ITEM_FIELDS, "fetch_id")


def number_after(rows: DataFrame, last_line: int) -> DataFrame:
    """Give ``rows`` line numbers after ``last_line`` in (fetch_id, item_no) order.

    Offsets are computed per response (one row each) and joined back, so only the
    small per-response table is ordered globally, never the item rows.
    """
    per_fetch = rows.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("items"))
    running = Window.orderBy("fetch_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_fetch.select(
        "fetch_id", F.coalesce(F.sum("items").over(running), F.lit(0)).alias("offset")
    )
    numbered = rows.join(offsets, "fetch_id")
    return numbered.withColumn(
        "line_no", (F.lit(last_line) + F.col("offset") + F.col("item_no")).cast("long")
    ).drop("offset")


def payload_outcomes(payloads: DataFrame, chart: DataFrame) -> DataFrame:
    """Per attempted chart (not yet stored): whether any response had rows or an empty list."""
    keyed = payloads.select(
        F.col("areaCd"), F.trim("targetDt").alias("target_dt"), chart_list(F.col("body")).alias("l")
    )
    fresh = keyed.join(stored_pairs(chart).distinct(), PAIR, "left_anti")
    return fresh.groupBy(*PAIR).agg(
        F.coalesce(F.max(F.size("l") > 0), F.lit(False)).alias("with_rows"),
        F.max(F.col("l").isNotNull()).alias("has_envelope"),
    )


def ingest_summary(payloads: DataFrame, chart: DataFrame, appended: DataFrame,
                   spine: DataFrame) -> DataFrame:
    """One row describing an ingest run over ``payloads``."""
    zero = F.lit(0).cast("long")
    outcome = payload_outcomes(payloads, chart).select(
        F.lit(1).alias("attempted"),
        F.col("with_rows").cast("int").alias("with_rows"),
        (~F.col("with_rows") & F.col("has_envelope")).cast("int").alias("empty"),
        (~F.col("with_rows") & ~F.col("has_envelope")).cast("int").alias("failed"),
        zero.alias("records"), zero.alias("left"),
    )
    records = appended.select(
        *[zero.alias(c) for c in ["attempted", "with_rows", "empty", "failed"]],
        F.lit(1).alias("records"), zero.alias("left"),
    )
    present = stored_pairs(chart).unionByName(stored_pairs(appended)).distinct()
    left = spine.join(present, PAIR, "left_anti").select(
        *[zero.alias(c) for c in ["attempted", "with_rows", "empty", "failed", "records"]],
        F.lit(1).alias("left"),
    )
    parts = outcome.unionByName(records).unionByName(left)
    cols = ["attempted", "with_rows", "empty", "failed", "records", "left"]
    return parts.agg(*[F.coalesce(F.sum(c), zero).cast("long").alias(c) for c in cols])


def repeated_chart_appends(chart: DataFrame) -> DataFrame:
    """Charts stored by more than one append run (distinct ``loaded_at``)."""
    agg = chart.groupBy("areaCd", F.trim("date").alias("target_dt")).agg(
        F.count_distinct("loaded_at").alias("appends"),
        F.count(F.lit(1)).alias("rows"),
        F.min("line_no").alias("first_line_no"),
        F.min("loaded_at").alias("first_loaded"),
    )
    return agg.where(F.col("appends") > 1)


def chart_load_latency(chart: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per area and year: charts, mean and max delay to first storage, late charts."""
    charts = chart.select("areaCd", valid_day("date").alias("day"), "loaded_at").where(
        F.col("day").isNotNull()
    ).groupBy("areaCd", "day").agg(F.min("loaded_at").alias("first_loaded"))
    delays = charts.select(
        "areaCd", F.year("day").cast("int").alias("year"),
        F.datediff(F.to_date("first_loaded"), F.col("day")).alias("delay"),
    )
    return delays.groupBy("areaCd", "year").agg(
        F.count(F.lit(1)).alias("charts"),
        F.avg("delay").alias("mean_delay"),
        F.max("delay").cast("int").alias("max_delay"),
        F.count_if(F.col("delay") > late_after_days).alias("late_charts"),
    )
