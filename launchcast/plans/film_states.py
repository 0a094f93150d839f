"""Stored per-film summaries, so that new chart rows update films without a rescan of the raw chart.

Each landing adds one version: the summary of its own rows. Summaries merge by film (the lowest
line number wins, labels are maxima), so a film's present state is the merge of its versions, and the days
seen before and after a version tell which opening weeks it completed. Only films that a landing
touches are read or written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcast.operators import features, window
from launchcast.streaming.versioned import VersionedTable


class FilmStates:
    """The summaries under ``root`` of everything that was appended to one raw chart table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = VersionedTable(spark, root)

    def add(self, chart: DataFrame) -> None:
        """Summarise the rows of ``chart`` behind the last line number covered so far, if there are any."""
        versions = self.table.versions()
        covered = self.table.all_versions().agg(F.max("through")).first()[0] if versions else None
        new = chart if covered is None else chart.where(F.col("line_no") > covered)
        through = new.agg(F.max("line_no")).first()[0]
        if through is not None:
            # A row without a film keeps the progress of landings in which no row was clean.
            progress = self.spark.createDataFrame([(through,)], "through long")
            summary = window.film_state(new.where(F.col("line_no") <= through))
            self.table.write(versions[-1] + 1 if versions else 0, summary.unionByName(progress, allowMissingColumns=True))

    def touched(self, version: int) -> DataFrame:
        return self.table.read(version).where("movieCd IS NOT NULL").select("movieCd")

    def merged(self, version: int, films: DataFrame) -> DataFrame:
        """The state of the given films after ``version``."""
        return merged_states(self.table, version, films)

    def completed(self, version: int) -> DataFrame:
        """States of the films whose opening week had a gap before ``version`` and has none since."""
        films = self.touched(version)
        after = window.complete_states(self.merged(version, films))
        if version == self.table.versions()[0]:
            return after
        return after.join(window.complete_states(self.merged(version - 1, films)), "movieCd", "left_anti")

    def bring_up(self, results: VersionedTable, make: Callable[[int], DataFrame], first: int = 0) -> list[int]:
        """Write what ``make`` gives for every version from ``first`` on that ``results`` lacks; returns these.

        A run that stopped between a summary and its results is thus made up for by the next one.
        """
        missing = [version for version in self.table.versions() if version >= first and not results.has(version)]
        for version in missing:
            results.write(version, make(version))
        return missing


def merged_states(table: VersionedTable, version: int, films: DataFrame) -> DataFrame:
    return window.merge_film_states(table.all_versions(version).join(films, "movieCd", "left_semi"))


def changed_features(table: VersionedTable, version: int) -> DataFrame:
    """Feature rows of the labelled films with full opening weeks that ``version`` touched."""
    films = table.read(version).where("movieCd IS NOT NULL").select("movieCd")
    return features.derive_features(window.wide_from_state(merged_states(table, version, films)))
