"""Refreshing a stored feature table after new raw rows are appended.

Only films that appear in the appended rows can change: a window may become complete, the first copy
of a day may change, and the label (a maximum) may grow. Their stored summaries are merged with the new
rows, so neither the raw chart nor any other film is read or written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchcast.plans.film_states import FilmStates, changed_features
from launchcast.streaming.versioned import VersionedTable


def refresh_feature_table(spark: SparkSession, chart: DataFrame, states_root: str, table_root: str) -> DataFrame:
    """The feature table of ``chart``, updated with the rows appended since the last call.

    ``states_root`` holds the film summaries and ``table_root`` the feature rows, in one version per
    call with new rows; the first call builds both. A rerun after a stop leaves the same table.
    """
    states, table = FilmStates(spark, states_root), VersionedTable(spark, table_root)
    states.add(chart)
    states.bring_up(table, lambda version: changed_features(states.table, version))
    return table.newest("movieCd")
