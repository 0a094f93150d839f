"""Early-window features derived row-wise from the wide window table or a request.

Every feature is a column expression over one row, so the derivation is a single
projection that Spark compiles into the same codegen stage as its input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchcast.functions.parsing import valid_day
from launchcast.functions.rounding import half_even
from launchcast.spec import FEATURES, REQUEST_DEFAULTS, WINDOW_DAYS

FEATURE_TABLE_COLUMNS = ["movieCd", "movieNm", "openDt", *FEATURES, "target_audience"]


def _day(d: int, suffix: str) -> Column:
    return F.col(f"day{d}_{suffix}")


def week1_total_expr(n_days: int = WINDOW_DAYS) -> Column:
    total = F.coalesce(_day(1, "audience"), F.lit(0))
    for d in range(2, n_days + 1):
        total = total + F.coalesce(_day(d, "audience"), F.lit(0))
    return total.cast("long")


def window_mean_expr(suffix: str, n_days: int = WINDOW_DAYS) -> Column:
    """Mean over the window days, missing days already 0, to two decimals."""
    total = F.coalesce(_day(1, suffix), F.lit(0))
    for d in range(2, n_days + 1):
        total = total + F.coalesce(_day(d, suffix), F.lit(0))
    return half_even(total.cast("double") / F.lit(float(n_days)), 2)


def retention_expr(n_days: int = WINDOW_DAYS) -> Column:
    """Last window day over first, to four decimals; 0.0 unless day 1 is positive."""
    first, last = _day(1, "audience"), _day(n_days, "audience")
    return F.when(first > 0, half_even(last.cast("double") / first.cast("double"), 4)).otherwise(
        F.lit(0.0)
    )


def weekend_expr(launch: Column, total: Column, n_days: int = WINDOW_DAYS) -> Column:
    """Share of the window total that fell on Saturdays and Sundays, to four decimals."""
    weekend = F.lit(0).cast("long")
    for d in range(1, n_days + 1):
        dow = F.dayofweek(F.date_add(launch, d - 1))
        on_weekend = dow.isin(1, 7)
        weekend = weekend + F.when(on_weekend, F.coalesce(_day(d, "audience"), F.lit(0))).otherwise(0)
    ratio = half_even(weekend.cast("double") / total.cast("double"), 4)
    return F.when(launch.isNotNull() & (total > 0), ratio).otherwise(F.lit(0.0))


def window_total(wide: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    return wide.select("movieCd", week1_total_expr(n_days).alias("week1_total"))


def window_means(wide: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    return wide.select(
        "movieCd",
        window_mean_expr("scrnCnt", n_days).alias("avg_screen_count"),
        window_mean_expr("showCnt", n_days).alias("avg_show_count"),
        window_mean_expr("rank", n_days).alias("avg_rank"),
        window_mean_expr("rankInten", n_days).alias("rank_trend"),
    )


def retention_ratio(wide: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    return wide.select("movieCd", retention_expr(n_days).alias("day_over_day_ratio"))


def weekend_share(wide: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    launch = valid_day("openDt")
    return wide.select(
        "movieCd", weekend_expr(launch, week1_total_expr(n_days), n_days).alias("weekend_ratio")
    )


def derive_features(wide: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    """The ordered 20-column feature table from the 41-column wide window table."""
    total = week1_total_expr(n_days)
    launch = valid_day("openDt")
    days = [F.col(f"day{d}_audience") for d in range(1, n_days + 1)]
    return wide.select(
        "movieCd", "movieNm", "openDt", *days, "open_year", "open_month",
        total.alias("week1_total"),
        window_mean_expr("scrnCnt", n_days).alias("avg_screen_count"),
        window_mean_expr("showCnt", n_days).alias("avg_show_count"),
        window_mean_expr("rank", n_days).alias("avg_rank"),
        window_mean_expr("rankInten", n_days).alias("rank_trend"),
        retention_expr(n_days).alias("day_over_day_ratio"),
        weekend_expr(launch, total, n_days).alias("weekend_ratio"),
        "target_audience",
    )


def _earliest_copy(requests: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: every column from the copy with the lowest ``order``."""
    others = [c for c in requests.columns if c not in (key, order)]
    return requests.groupBy(key).agg(
        F.min(order).alias(order), *[F.min_by(c, order).alias(c) for c in others]
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Forecast requests without client retries: the earliest received copy of each id."""
    return _earliest_copy(requests, "request_id", "received_at")


def request_launch(as_of: str) -> tuple[Column, Column]:
    """(launch date, date is acceptable) of a request; missing means ``as_of``."""
    raw = F.col("open_date")
    missing = raw.isNull() | (raw == "")
    parsed = valid_day(raw)
    launch = F.when(missing, F.to_date(F.lit(as_of))).otherwise(parsed)
    return launch, missing | parsed.isNotNull()


def request_features_of(requests: DataFrame, as_of: str, n_days: int = WINDOW_DAYS) -> DataFrame:
    """The 16 model inputs of each request row (retries not removed), plus validity."""
    launch, date_ok = request_launch(as_of)
    days_ok = F.lit(True)
    for d in range(1, n_days + 1):
        days_ok = days_ok & F.col(f"day{d}").isNotNull()
    valid = days_ok & date_ok
    staged = requests.select(
        "*", valid.alias("valid"), launch.alias("_launch"),
        *[F.col(f"day{d}").cast("long").alias(f"day{d}_audience") for d in range(1, n_days + 1)],
    )
    total = week1_total_expr(n_days)

    def guarded(value: Column, name: str) -> Column:
        return F.when(F.col("valid"), value).alias(name)

    def with_default(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(REQUEST_DEFAULTS[name]))

    return staged.select(
        *[c for c in requests.columns if c not in FEATURES],
        "valid",
        *[guarded(F.col(f"day{d}_audience"), f"day{d}_audience") for d in range(1, n_days + 1)],
        guarded(F.year("_launch").cast("int"), "open_year"),
        guarded(F.month("_launch").cast("int"), "open_month"),
        guarded(total, "week1_total"),
        guarded(with_default("avg_screen"), "avg_screen_count"),
        guarded(with_default("avg_show"), "avg_show_count"),
        guarded(with_default("avg_rank"), "avg_rank"),
        guarded(with_default("rank_trend"), "rank_trend"),
        guarded(retention_expr(n_days), "day_over_day_ratio"),
        guarded(weekend_expr(F.col("_launch"), total, n_days), "weekend_ratio"),
    )


def request_features(requests: DataFrame, as_of: str, n_days: int = WINDOW_DAYS) -> DataFrame:
    """The same 16 inputs as the feature table, for each distinct forecast request."""
    feats = request_features_of(distinct_requests(requests), as_of, n_days)
    return feats.select("request_id", "valid", *FEATURES)
