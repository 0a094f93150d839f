"""Column roles, window length, feature order and search pools shared by every job."""

from __future__ import annotations

# Raw chart columns as stored, in append-log order.
RAW_COLUMNS = [
    "line_no", "date", "movieNm", "openDt", "audiCnt", "audiAcc", "scrnCnt",
    "showCnt", "rank", "rankInten", "movieCd", "areaCd", "loaded_at",
]

# The nine item fields a chart response carries into the raw table.
ITEM_FIELDS = [
    "movieNm", "openDt", "audiCnt", "audiAcc", "scrnCnt", "showCnt", "rank",
    "rankInten", "movieCd",
]

# The six text measures that are parsed as numbers.
MEASURES = ["audiCnt", "audiAcc", "scrnCnt", "showCnt", "rank", "rankInten"]

# Measures pivoted per window day, and their wide-table suffixes.
PIVOT_MEASURES = [
    ("audiCnt", "audience"),
    ("scrnCnt", "scrnCnt"),
    ("showCnt", "showCnt"),
    ("rank", "rank"),
    ("rankInten", "rankInten"),
]

WINDOW_DAYS = 7

# Model inputs in their fixed order.
FEATURES = [
    "day1_audience", "day2_audience", "day3_audience", "day4_audience",
    "day5_audience", "day6_audience", "day7_audience", "open_year", "open_month",
    "week1_total", "avg_screen_count", "avg_show_count", "avg_rank", "rank_trend",
    "day_over_day_ratio", "weekend_ratio",
]

# Derived columns summarised after a feature build, label first.
SUMMARY_COLUMNS = [
    "target_audience", "week1_total", "avg_screen_count", "avg_show_count",
    "avg_rank", "rank_trend", "day_over_day_ratio", "weekend_ratio",
]

# Defaults of a forecast request's optional seven-day averages.
REQUEST_DEFAULTS = {
    "avg_screen": 600.0,
    "avg_show": 2500.0,
    "avg_rank": 3.0,
    "rank_trend": 0.0,
}

# Hyperparameters in search order (slowest-varying first) and their value pools.
PARAMETERS = ["learning_rate", "num_layers", "hidden_units", "dropout_rate", "batch_size"]
POOLS = {
    "learning_rate": [0.0001, 0.0005, 0.001, 0.005, 0.01],
    "num_layers": [2, 3, 4, 5],
    "hidden_units": [64, 128, 256, 512],
    "dropout_rate": [0.0, 0.1, 0.2, 0.3, 0.5],
    "batch_size": [16, 32, 64, 128],
}
INTEGER_PARAMETERS = {"num_layers", "hidden_units", "batch_size"}

# Stage-2 learning rates must stay inside this range.
LR_RANGE = (0.00009, 0.011)

STAGE1_TRIALS = 200
TOP_K = 3
MAX_EPOCHS = 100
PATIENCE = 10
SPLIT_FRACTIONS = (0.7, 0.15)
SEED = 42

# Collection range of the daily chart and the per-run fetch budget.
COLLECT_START = "2010-01-01"
COLLECT_END = "2025-12-31"
FETCH_BUDGET = 3000

# Batch normalisation epsilon of the network in inference form.
BN_EPS = 1e-5
# A constant training column is scaled with this standard deviation.
STD_FLOOR = 1e-8
