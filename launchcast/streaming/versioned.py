"""A table kept as numbered, immutable versions in a shared folder.

Each micro-batch writes the next version once; a batch replayed after a failure finds
its version already complete and leaves it alone. Readers take the newest complete
version, so a half-written one is never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, version: int) -> str:
        return f"{self.root}/v={version:010d}"

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(conf), jvm

    def versions(self) -> list[int]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        done = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(int(name[2:]))
        return sorted(done)

    def has(self, version: int) -> bool:
        return version in self.versions()

    def latest(self) -> DataFrame | None:
        done = self.versions()
        return self.spark.read.parquet(self._path(done[-1])) if done else None

    def latest_before(self, version: int) -> DataFrame | None:
        done = [v for v in self.versions() if v < version]
        return self.spark.read.parquet(self._path(done[-1])) if done else None

    def write(self, version: int, df: DataFrame) -> None:
        if not self.has(version):
            df.write.mode("overwrite").parquet(self._path(version))

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self._path(version))

    def all_versions(self, last: int | None = None) -> DataFrame | None:
        """Every complete version (up to ``last``) stacked, for tables written as slices."""
        done = [v for v in self.versions() if last is None or v <= last]
        return self.spark.read.parquet(*[self._path(v) for v in done]) if done else None

    def newest(self, key: str) -> DataFrame | None:
        """The newest row of each ``key``, for tables whose versions hold only changed rows."""
        done = self.versions()
        if len(done) < 2:
            return self.latest()
        rows = self.spark.read.option("basePath", self.root).parquet(*map(self._path, done))
        others = [c for c in rows.columns if c not in (key, "v")]
        return rows.groupBy(key).agg(F.max_by(F.struct(*others), "v").alias("_row")).select(key, "_row.*")


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
